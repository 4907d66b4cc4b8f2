"""Ticket lines and the sales outlet dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.numbers import scaled_quantity
from tillmark.functions.sql import select_columns
from tillmark.operators.changes import conform_to_schema, update_from
from tillmark.operators.joins import skew_join
from tillmark.operators.keys import (
    count_duplicates,
    deduplicate_strict,
    prepare_lookup_table,
    with_uniqueness_check,
)
from tillmark.plans.retail.payments import get_customer_payments
from tillmark.plans.retail.scope import (
    TICKET_LINE_KEY,
    PAYMENT_KEY,
    STORE_KEY,
    TICKET_KEY,
    Scope,
)
from tillmark.runtime import resolve_output_folder
from tillmark.sources.published import StoredTable
from tillmark.sources.tables import Tables

OUTLET_KEY = ["db_key", "cp_store_id", "cp_category"]
OUTLET_COLUMNS = ["sales_outlet_key", "sales_outlet_type"]
LINE_OUTLET_SCHEMA = """db_key int, bus_dat date, doc_id bigint, lin_seq_no int, str_id string, max_category string,
    sales_outlet_key bigint, sales_outlet_type string"""
LINE_OUTLET_DEFAULTS = {"sales_outlet_type": "Unassigned"}


def join_outlet_tables(tables: Tables) -> DataFrame:
    """Join the outlet lookup to the sales outlet and store tables."""
    outlets = tables["outlet_lookup"].join(tables["sales_outlets"], "sales_outlet_key")
    columns = [
        *OUTLET_KEY,
        "sales_outlet_key",
        "sales_outlet_name",
        "sales_outlet_type",
        "store_location",
    ]
    return select_columns(outlets.join(tables["stores"], "store_key"), columns)


def build_outlet_lookup(tables: Tables, category_column: str = "category") -> DataFrame:
    """Build a lookup of outlet key and type by store and category, with join keys renamed to match the ticket lines."""
    join_keys = [*STORE_KEY, category_column]
    outlets = select_columns(
        join_outlet_tables(tables), [*OUTLET_KEY, *OUTLET_COLUMNS]
    ).toDF(*join_keys, *OUTLET_COLUMNS)
    return prepare_lookup_table(outlets, join_keys, "outlet_dimension")


def get_store_lines(tables: Tables, scope: Scope) -> DataFrame:
    """Return the store's lines in the load window, with columns renamed for analysis. Does not deduplicate."""
    lines = tables["ticket_lines"].where(scope.in_store() & scope.is_loaded())
    return lines.withColumn(
        "stock_qty", scaled_quantity("qty_sold", "qty_numer", "qty_denom")
    ).selectExpr(
        *TICKET_LINE_KEY,
        "lin_typ",
        "str_id",
        "item_no AS sku",
        "max_category AS category",
        "subcat_cod AS subcategory",
        "stock_qty",
        "gross_ext_prc AS gross_amount",
        "ext_prc AS net_amount",
    )


def outlet_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlet, outlet type and location for each store and category. Fails on duplicate keys."""
    return with_uniqueness_check(
        join_outlet_tables(Tables(spark, data_dir)), OUTLET_KEY, "outlet_dimension"
    )


def payment_lines(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return one row per ticket line and card payment, with stocking quantity, discount and outlet.

    Fails if two different lines have the same key.
    """
    tables = Tables(spark, data_dir)
    lines = deduplicate_strict(
        get_store_lines(tables, scope), TICKET_LINE_KEY, "ticket_lines"
    )
    payments = select_columns(get_customer_payments(tables, scope), PAYMENT_KEY)
    joined = skew_join(lines, payments, TICKET_KEY).join(
        build_outlet_lookup(tables), [*STORE_KEY, "category"], "left"
    )
    return joined.selectExpr(
        *PAYMENT_KEY,
        *(name for name in lines.columns if name not in TICKET_KEY),
        "CAST(gross_amount - net_amount AS decimal(18,2)) AS discount_amount",
        *OUTLET_COLUMNS,
    )


def update_line_outlets(lines: StoredTable, tables: Tables) -> None:
    """Update the outlet columns of stored lines that match the outlet lookup, leaving unmatched lines unchanged."""
    outlets = build_outlet_lookup(tables, "max_category")
    lines.replace(
        update_from(lines.read(), outlets, [*STORE_KEY, "max_category"], OUTLET_COLUMNS)
    )


def line_outlet_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lines of all stores with an 'Unassigned' outlet, then update them from the outlet dimension."""
    tables = Tables(spark, data_dir)
    lines = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/line_outlets",
        LINE_OUTLET_SCHEMA,
        TICKET_LINE_KEY,
    )
    deduplicated = count_duplicates(
        select_columns(
            tables["ticket_lines"], [*TICKET_LINE_KEY, "str_id", "max_category"]
        ),
        TICKET_LINE_KEY,
    ).drop("copies")
    lines.replace(conform_to_schema(deduplicated, lines.schema, LINE_OUTLET_DEFAULTS))
    update_line_outlets(lines, tables)
    return lines.read()
