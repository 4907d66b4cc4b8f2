"""Data quality checks for the point-of-sale feed, run before a build or to diagnose its results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillmark.functions.sql import alias_expressions, select_columns
from tillmark.operators.joins import with_match_flag
from tillmark.operators.keys import count_duplicates
from tillmark.operators.profiling import column_profile, head, tail
from tillmark.operators.stacking import union_with_source
from tillmark.plans.retail.baskets import MAX_PACKED_LINE_NO
from tillmark.plans.retail.lines import build_outlet_lookup
from tillmark.plans.retail.payments import (
    HAS_CARD,
    STATION_KEY,
    is_employee,
    get_ticket_keys_with_lines,
)
from tillmark.plans.retail.scope import (
    TICKET_LINE_KEY,
    PAYMENT_KEY,
    STORE_KEY,
    TICKET_KEY,
    Scope,
)
from tillmark.runtime import materialize, resolve_output_folder
from tillmark.sources.published import store
from tillmark.sources.tables import Tables, read_table, table_path

HISTORY_TABLES = ["tickets", "card_payments", "ticket_lines"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three history tables as stored: row count, and each column's position, type and populated count."""
    raw_tables = {
        name: spark.read.parquet(table_path(data_dir, name)) for name in HISTORY_TABLES
    }
    return union_with_source(
        {name: column_profile(df) for name, df in raw_tables.items()}, "table_name"
    )


def head_tail_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first and last `count` ticket lines in key order.

    They fall within the first and last `count` business days, so the second scan is filtered to those days.
    """
    day_key = ["db_key", "bus_dat"]
    lines = select_columns(
        read_table(spark, data_dir, "ticket_lines"),
        [*TICKET_LINE_KEY, "item_no", "ext_prc"],
    )
    days = materialize(select_columns(lines, day_key).distinct())
    boundary_days = (
        head(days, count, day_key).union(tail(days, count, day_key)).collect()
    )
    boundary_filter = " OR ".join(
        f"db_key = {row.db_key} AND bus_dat = DATE '{row.bus_dat}'"
        for row in boundary_days
    )
    candidates = materialize(lines.where(boundary_filter or "false").distinct())
    return union_with_source(
        {
            "head": head(candidates, count, TICKET_LINE_KEY),
            "tail": tail(candidates, count, TICKET_LINE_KEY),
        },
        "side",
    )


def pos_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, missing dates, late postings and referential integrity violations across all stores."""
    tables = Tables(spark, data_dir)
    ticket_keys = select_columns(tables["tickets"], TICKET_KEY)
    outlets = select_columns(
        build_outlet_lookup(tables, "max_category"), [*STORE_KEY, "max_category"]
    )
    references = {
        "tickets": {
            "no_lines": select_columns(tables["ticket_lines"], TICKET_KEY),
            "no_station": select_columns(tables["station_lookup"], STATION_KEY),
        },
        "card_payments": {"no_ticket": ticket_keys},
        "ticket_lines": {"no_ticket": ticket_keys, "no_outlet": outlets},
    }
    primary_keys = {
        "tickets": TICKET_KEY,
        "card_payments": PAYMENT_KEY,
        "ticket_lines": TICKET_LINE_KEY,
    }
    return union_with_source(
        {
            name: _audit_table(tables[name], primary_keys[name], references[name])
            for name in HISTORY_TABLES
        },
        "table_name",
    )


def payment_exclusion_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Label each card payment with its first visit table exclusion reason, or 'kept', and write the excluded ones."""
    tables = Tables(spark, data_dir)
    payment_exclusion_reason = (
        when(~scope.in_store(), "other_store")
        .when(~scope.is_loaded().eqNullSafe(True), "outside_window")
        .when(~F.expr(HAS_CARD), "no_card")
    )
    default_outcome = when(scope.is_analysed("ticket_date_calc"), "kept").otherwise(
        "history_only"
    )
    payments = tables["card_payments"].select(
        *PAYMENT_KEY,
        payment_exclusion_reason.alias("own_fault"),
        default_outcome.alias("otherwise"),
    )

    tickets = tables["tickets"].where(col("db_key") == scope.db_key)
    tickets = tickets.select(
        *TICKET_KEY, "str_id", "sta_id", is_employee().alias("employee")
    ).distinct()
    tickets = with_match_flag(
        tickets, select_columns(tables["station_lookup"], STATION_KEY), "has_station"
    )
    tickets = with_match_flag(
        tickets, get_ticket_keys_with_lines(tables, scope), "has_lines"
    )
    ticket_exclusion_reason = """CASE WHEN sta_id IS NULL THEN 'no_ticket' WHEN employee IS NULL THEN 'no_account'
        WHEN employee THEN 'employee' WHEN NOT has_station THEN 'no_station'
        WHEN NOT has_lines THEN 'no_lines' END"""
    joined = payments.distinct().join(tickets, TICKET_KEY, "left")
    outcomes = materialize(
        joined.selectExpr(
            *PAYMENT_KEY,
            f"coalesce(own_fault, {ticket_exclusion_reason}, otherwise) AS outcome",
        )
    )
    store(
        outcomes.where("outcome != 'kept'"),
        f"{resolve_output_folder(spark, output_dir)}/dropped_payments",
    )
    return outcomes


def _audit_table(
    table: DataFrame, primary_key: list[str], references: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per check; `references` maps each referential check's name to the keys that rows must match.

    Checks on the ticket key join two large tables, so rows are first pre-aggregated by ticket. Rows numbered above
    `MAX_PACKED_LINE_NO`, as in a skewed ticket, stay in separate groups so they can be distributed across tasks.
    """
    required_cols = dict.fromkeys(
        [
            *primary_key,
            "ticket_date_calc",
            *(name for ref_df in references.values() for name in ref_df.columns),
        ]
    )
    salt_expr = (
        "0"
        if primary_key == TICKET_KEY
        else f"if({primary_key[-1]} BETWEEN 0 AND {MAX_PACKED_LINE_NO}, 0, {primary_key[-1]})"
    )
    df = count_duplicates(
        table.selectExpr(*required_cols, f"{salt_expr} AS apart"),
        [*TICKET_KEY, "apart"],
    )
    agg_exprs = {
        "distinct_rows": "count(1)",
        "repeated": "sum(copies - 1)",
        "no_date": "count_if(ticket_date_calc IS NULL)",
        "late": "count_if(bus_dat > ticket_date_calc)",
    }
    for name, ref_df in references.items():
        if ref_df.columns != TICKET_KEY:
            df = with_match_flag(df, ref_df, f"passes_{name}")
            agg_exprs[name] = f"count_if(NOT passes_{name})"
    df = df.groupBy(*TICKET_KEY, "apart").agg(*alias_expressions(agg_exprs))
    total_exprs = {name: name for name in agg_exprs}
    for name, ref_df in references.items():
        if ref_df.columns == TICKET_KEY:
            df = with_match_flag(df, ref_df, f"passes_{name}")
            total_exprs[name] = f"if(passes_{name}, 0, distinct_rows)"
    counts = df.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in total_exprs.items())
    )
    unpivoted = counts.unpivot(
        "distinct_rows", counts.columns[1:], "check_name", "failed_rows"
    )
    return select_columns(unpivoted, ["check_name", "failed_rows", "distinct_rows"])
