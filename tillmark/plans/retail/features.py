"""Visit-level features for the customer return models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillmark.functions.calendar import parse_hour_minute
from tillmark.functions.sql import alias_expressions, select_columns, with_expressions
from tillmark.operators.sampling import with_test_flag
from tillmark.plans.retail.baskets import (
    FOOD_LINE_CONDITIONS,
    OUTLET_TYPES,
    build_visits_with_baskets,
)
from tillmark.plans.retail.scope import VISIT_KEY, Scope
from tillmark.plans.retail.traffic import (
    HOUR,
    OFF_HOURS,
    count_hourly_tickets,
    read_hourly_counts,
    with_calendar_features,
)
from tillmark.plans.retail.visit_table import build_visit_table, read_visit_export
from tillmark.plans.retail.visits import scale_partitions_for_history
from tillmark.runtime import materialize_evenly, materialize_result, scratch_space
from tillmark.sources.csv_files import read_csv, write_numbered_csv
from tillmark.sources.published import Output
from tillmark.sources.tables import Tables

LABEL = "will_return"
# Seed for all random sampling in the study.
SEED = 7
FEATURE_TYPES = {
    "ticket_time": "double",
    "prior_visits": "int",
    "gift_card_lines": "int",
    **dict.fromkeys(FOOD_LINE_CONDITIONS, "int"),
    "net_amount": "decimal(18,2)",
    "discount_amount": "decimal(18,2)",
    "unique_items": "int",
    "unique_categories": "int",
    "returned_bags": "boolean",
    "top_item_lines": "int",
    "repeat_products": "int",
    "bought_produce": "boolean",
    "ticket_month_decimal": "double",
    "weekday_number": "int",
    "is_front_end": "boolean",
    "retail_spend_cnt": "double",
    "qsr_spend_cnt": "double",
    "ticket_count": "bigint",
    "total_lines": "int",
    "product_variety": "double",
    "biz_hours": "boolean",
}
FEATURES = list(FEATURE_TYPES)
FILE_TYPES = {
    "customer_key": "bigint",
    "visit_number": "int",
    **FEATURE_TYPES,
    LABEL: "boolean",
}
FEATURE_ROWS_PER_FILE = 25_000

MONTH = {"ticket_year": "year(ticket_date)", "ticket_month": "month(ticket_date)"}
SPEND_KINDS = ("retail", "qsr")
# Features derived from a single visit row. 'Front End' is the station group of the checkout lanes.
ROW_FEATURES = {
    "is_front_end": "station_group <=> 'Front End'",
    "bought_produce": "produce_lines > 0",
    "total_lines": "sale_lines + return_lines",
    "product_variety": "try_divide(unique_items, sale_lines + return_lines)",
}


def mean_monthly_spend(visits: DataFrame) -> DataFrame:
    """Compute the count and mean spend of visits with non-zero spend, per month and spend type."""
    agg_exprs = {}
    for kind in SPEND_KINDS:
        count_expr = f"count_if(net_{kind}_amount != 0)"
        agg_exprs[f"{kind}_visits"] = count_expr
        agg_exprs[f"avg_{kind}"] = (
            f"try_divide(double(sum(net_{kind}_amount)), {count_expr})"
        )
    return (
        visits.groupBy(*alias_expressions(MONTH))
        .agg(*alias_expressions(agg_exprs))
        .where("retail_visits + qsr_visits > 0")
    )


def filter_opening_hours(visits: DataFrame) -> DataFrame:
    """Add calendar features and drop visits timestamped outside opening hours, which are data errors."""
    return with_calendar_features(
        visits, "ticket_date", *parse_hour_minute("ticket_time")
    ).where("open_hours")


def with_row_features(visits: DataFrame, *names: str) -> DataFrame:
    """Add the named features from `ROW_FEATURES`."""
    return with_expressions(visits, {name: ROW_FEATURES[name] for name in names})


def with_relative_spend(visits: DataFrame) -> DataFrame:
    """Add each spend type's ratio to its monthly mean. Scans `visits` twice and broadcasts one row per month."""
    ratios = {
        f"{kind}_spend_cnt": f"try_divide(double(net_{kind}_amount), avg_{kind})"
        for kind in SPEND_KINDS
    }
    with_means = with_expressions(visits, MONTH).join(
        broadcast(mean_monthly_spend(visits)), list(MONTH), "left"
    )
    return with_expressions(with_means, ratios)


def build_features(
    visits: DataFrame, hourly_counts: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return the key, `FEATURES`, label and `also` columns for visits within opening hours, without shuffling them.

    `hourly_counts` is broadcast because it has at most 24 rows per analysed day, regardless of ticket volume.
    """
    features = with_row_features(
        filter_opening_hours(with_relative_spend(visits)), *ROW_FEATURES
    )
    return select_columns(
        features.join(broadcast(hourly_counts), HOUR, "left"), [*FILE_TYPES, *also]
    )


def build_features_from_history(
    spark: SparkSession, data_dir: str, scope: Scope, also: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table directly from the source tables, skipping the intermediate exports."""
    tables = Tables(spark, data_dir)
    with scale_partitions_for_history(tables):
        visits = materialize_result(lambda: build_visit_table(tables, scope))
    return build_features(visits, count_hourly_tickets(tables["tickets"], scope), also)


def build_visits_with_totals(
    spark: SparkSession, data_dir: str, scope: Scope, columns: list[str]
) -> DataFrame:
    """Build the analysed visits with the given basket `columns`; a fast path for reports without product history."""
    return build_visits_with_baskets(Tables(spark, data_dir), scope, columns).where(
        scope.is_analysed()
    )


def export_features(
    visit_export: Output, hourly_export: Output, target: Output, label: str = "run"
) -> None:
    """Publish the features of the exported visits as numbered CSV files, with `LABEL` as the last column."""
    features = build_features(
        read_visit_export(visit_export), read_hourly_counts(hourly_export)
    )
    target.publish(
        lambda folder: write_numbered_csv(features, folder, FEATURE_ROWS_PER_FILE),
        label,
    )


def read_features(export: Output) -> DataFrame:
    """Read all published feature files into one DataFrame."""
    return read_csv(
        export.spark,
        export.folder(),
        ", ".join(f"{name} {dtype}" for name, dtype in FILE_TYPES.items()),
    )


def select_off_hours_inputs(
    features: DataFrame, columns: Sequence[str] = FEATURES, also: Sequence[str] = ()
) -> DataFrame:
    """Select the key, `columns` as doubles (nulls filled with 0) and `also` columns for evening and Sunday visits."""
    numeric_exprs = [f"coalesce(double({name}), 0D) AS {name}" for name in columns]
    return features.where(OFF_HOURS).selectExpr(*VISIT_KEY, *numeric_exprs, *also)


def build_model_set(
    features: DataFrame, columns: list[str] = FEATURES, seed: int = SEED
) -> DataFrame:
    """Materialize the labelled rows from `select_off_hours_inputs` and flag 25% of them as `is_test`."""
    inputs = materialize_evenly(
        select_off_hours_inputs(features, columns, [LABEL]), VISIT_KEY
    )
    return select_columns(
        with_test_flag(inputs, VISIT_KEY, seed=seed),
        [*VISIT_KEY, "is_test", *columns, LABEL],
    )


def monthly_spend_means(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute mean retail and quick-service spend per month, over visits with non-zero spend of that type."""
    return mean_monthly_spend(
        build_visits_with_totals(spark, data_dir, scope, list(OUTLET_TYPES))
    )


def off_hours_model_set(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Build the return models' dataset: evening and Sunday visits with numeric features and a 25% holdout."""
    with scale_partitions_for_history(Tables(spark, data_dir)), scratch_space():
        return build_model_set(build_features_from_history(spark, data_dir, scope))
