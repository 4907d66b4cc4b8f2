"""Build and store the customer visit table, and export it as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.functions.sql import select_columns
from tillmark.operators.keys import check_unique
from tillmark.plans.retail import baskets
from tillmark.plans.retail.payments import with_station_group
from tillmark.plans.retail.scope import PAYMENT_KEY, Scope
from tillmark.plans.retail.visits import scale_partitions_for_history
from tillmark.runtime import resolve_output_folder, scratch_space
from tillmark.sources.csv_files import read_csv, write_numbered_csv
from tillmark.sources.published import Output, StoredTable
from tillmark.sources.tables import Tables

VISIT_TABLE_SCHEMA = """db_key int, bus_dat date, doc_id bigint, pmt_seq_no int, customer_key bigint,
    visit_number int, visit_count int, ticket_date date, ticket_time string, prior_visits int, sale_lines int,
    return_lines int, gift_card_lines int, produce_lines int, meat_lines int, fish_lines int, oil_lines int,
    fresh_pasta_lines int, safo_lines int, rotisserie_lines int, net_amount decimal(18,2),
    net_retail_amount decimal(18,2), net_qsr_amount decimal(18,2), discount_amount decimal(18,2),
    station_group string, unique_items int, unique_categories int, returned_bags boolean, top_item_lines int,
    repeat_products int, will_return boolean"""
# The payment key has no predictive value, and the total visit count would leak future information into a model.
EXPORT_EXCLUDED_COLUMNS = [*PAYMENT_KEY, "visit_count"]
EXPORT_ROWS_PER_FILE = 50_000


def build_enriched_visits(tables: Tables, scope: Scope) -> DataFrame:
    """Return enriched visits in the analysis window. Features are computed over the loaded window before filtering."""
    visits = baskets.build_visits_with_baskets(tables, scope)
    with scale_partitions_for_history(tables):
        visits_with_top_items = baskets.with_top_item_lines(
            visits, baskets.rank_best_sellers(visits, scope.top_items)
        )
    enriched_visits = baskets.with_repeat_products(visits_with_top_items).where(
        scope.is_analysed()
    )
    return with_station_group(enriched_visits, tables["pos_stations"])


def build_visit_table(tables: Tables, scope: Scope) -> DataFrame:
    """Build the enriched visits and select the columns of the visit table schema."""
    return select_columns(
        build_enriched_visits(tables, scope),
        StructType.fromDDL(VISIT_TABLE_SCHEMA).names,
    )


def get_visit_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the stored visit table under `output_dir`."""
    return StoredTable(
        spark, f"{output_dir}/customer_visit_table", VISIT_TABLE_SCHEMA, PAYMENT_KEY
    )


def get_visit_export(spark: SparkSession, output_dir: str) -> Output:
    """Return the versioned CSV export of the visit table under `output_dir`."""
    return Output(spark, f"{output_dir}/visit_extract_export")


def store_visit_table(
    tables: Tables, scope: Scope, target: StoredTable, label: str = "run"
) -> None:
    """Build and publish the visit table. Fail without publishing if it contains duplicate keys."""
    with scale_partitions_for_history(tables), scratch_space():
        target.replace(build_visit_table(tables, scope), label, check=_check_unique_key)


def export_visits(source: StoredTable, target: Output, label: str = "run") -> None:
    """Publish the stored visits as numbered CSV files in a dedicated folder."""
    export_df = source.read().drop(*EXPORT_EXCLUDED_COLUMNS)
    target.publish(
        lambda folder: write_numbered_csv(export_df, folder, EXPORT_ROWS_PER_FILE),
        label,
    )


def read_visit_export(export: Output) -> DataFrame:
    """Read all exported CSV files into one DataFrame."""
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(VISIT_TABLE_SCHEMA)
            if field.name not in EXPORT_EXCLUDED_COLUMNS
        ]
    )
    return read_csv(export.spark, export.folder(), schema)


def customer_visit_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Build and store one row per visit: customer, visit order, basket features and the 90-day return label."""
    table = get_visit_table(spark, resolve_output_folder(spark, output_dir))
    store_visit_table(Tables(spark, data_dir), scope, table)
    return table.read()


def visit_extract_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Store the visit table, export it as 50,000-row CSV files, and return the exported rows with their `file_name`."""
    output_dir = resolve_output_folder(spark, output_dir)
    table = get_visit_table(spark, output_dir)
    export = get_visit_export(spark, output_dir)
    store_visit_table(Tables(spark, data_dir), scope, table)
    export_visits(table, export)
    return read_visit_export(export).selectExpr("_metadata.file_name AS file_name", "*")


def _check_unique_key(visits: DataFrame) -> None:
    check_unique(visits, PAYMENT_KEY, "customer_visit_table")
