"""Reports on repeat business and on the features that might explain it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillmark.functions.numbers import percent, rounded_percent
from tillmark.functions.sql import alias_expressions, select_columns
from tillmark.operators.correlation import (
    correlation_matrix,
    filter_strong_correlations,
)
from tillmark.operators.profiling import describe, transpose_head
from tillmark.operators.rates import BinSpec, binned_rates, build_rate_table
from tillmark.operators.sampling import sample_rows
from tillmark.plans.retail.features import (
    FEATURES,
    LABEL,
    build_features_from_history,
    filter_opening_hours,
    monthly_spend_means,
    build_visits_with_totals,
    with_row_features,
)
from tillmark.plans.retail.payments import identify_cardholders
from tillmark.plans.retail.scope import (
    CUSTOMER_NATURAL_KEY,
    STORE_KEY,
    VISIT_KEY,
    Scope,
)
from tillmark.plans.retail.visit_table import build_visit_table
from tillmark.plans.retail.visits import build_visits
from tillmark.runtime import materialize
from tillmark.sources.tables import Tables, read_table

SEGMENT_FILTERS = {"all": "true", "business": "biz_hours", "other": "NOT biz_hours"}
# Segment and feature of each rate table.
RATE_TABLES = [
    ("business", "weekday_number"),
    ("other", "weekday_number"),
    ("business", "bought_produce"),
    ("other", "bought_produce"),
    ("all", "returned_bags"),
]
# Segment, feature and number of bins of each binned table.
BINNED_TABLES = [
    ("all", "top_item_lines", 7),
    ("all", "product_variety", 15),
    ("business", "ticket_month_decimal", 12),
    ("other", "ticket_month_decimal", 12),
    ("business", "ticket_time", 6),
    ("other", "ticket_time", 6),
]
# Exclusive bounds on net amount: roughly the interquartile range, and the full range without outliers.
SPEND_RANGES = {"middle": (8, 36), "wide": (0, 250)}
SPEND_BINS = 10
REPEAT_COLUMN_ALIASES = {
    "positives": "repeat_count",
    "negatives": "non_repeat_count",
    "rate": "repeat_rate",
}


def overall_repeat_rates(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute the percentage of visits followed by a return visit: overall, in business hours and outside them."""
    visits = filter_opening_hours(
        build_visits(Tables(spark, data_dir), scope).where(scope.is_analysed())
    )
    struct_exprs = (
        f"struct('{segment}', count_if({predicate}), count_if({predicate} AND {LABEL}))"
        for segment, predicate in SEGMENT_FILTERS.items()
    )
    segments = visits.selectExpr(f"array({', '.join(struct_exprs)}) AS segments")
    counts = segments.selectExpr(
        "inline(segments) AS (segment, visit_count, repeat_count)"
    )
    return counts.withColumn(
        "repeat_pct", rounded_percent("repeat_count", "visit_count")
    )


def repeat_business_report(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute return rates by weekday and by produce purchase (in and outside business hours), and by returned bags."""
    visits = filter_opening_hours(
        build_visits_with_totals(
            spark, data_dir, scope, ["produce_lines", "returned_bags"]
        )
    )
    visits = with_row_features(visits, "bought_produce")
    struct_exprs = (
        f"struct('{segment}', '{feature}', if({SEGMENT_FILTERS[segment]}, int({feature}), NULL))"
        for segment, feature in RATE_TABLES
    )
    unpivoted = visits.selectExpr(
        LABEL,
        f"inline(array({', '.join(struct_exprs)})) AS (segment, feature, feature_value)",
    )
    return build_rate_table(
        unpivoted, ["feature_value"], LABEL, within=["segment", "feature"]
    ).selectExpr(
        "segment",
        "feature",
        "feature_value",
        "positives AS repeat_count",
        "negatives AS non_repeat_count",
        "total AS cust_count",
        "pct_of_total AS cust_dist",
        "rate AS repeat_rate",
        "pct_of_positives AS repeat_dist",
    )


def repeat_rate_by_bin(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute return rates over equal-width bins of best-seller lines, basket variety, season and time of day."""
    visit_table = build_visit_table(Tables(spark, data_dir), scope)
    features = with_row_features(filter_opening_hours(visit_table), "product_variety")
    visits = materialize(
        select_columns(
            features,
            [
                LABEL,
                "biz_hours",
                *dict.fromkeys(feature for _, feature, _ in BINNED_TABLES),
            ],
        )
    )
    bin_specs = [
        BinSpec(
            (segment, feature),
            expr(f"if({SEGMENT_FILTERS[segment]}, {feature}, NULL)"),
            num_bins,
        )
        for segment, feature, num_bins in BINNED_TABLES
    ]
    return binned_rates(
        visits, bin_specs, LABEL, ["segment", "feature"]
    ).withColumnsRenamed(REPEAT_COLUMN_ALIASES)


def repeat_rate_by_spend(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute return rates over ten bins of net spend, for the middle range and for a wide range without outliers."""
    features = filter_opening_hours(
        build_visits_with_totals(spark, data_dir, scope, ["net_amount"])
    )
    visits = materialize(select_columns(features, [LABEL, "net_amount"]))
    bin_specs = [
        BinSpec(
            (range_name,),
            expr(
                f"if(net_amount > {lower} AND net_amount < {upper}, net_amount, NULL)"
            ),
            SPEND_BINS,
        )
        for range_name, (lower, upper) in SPEND_RANGES.items()
    ]
    return binned_rates(visits, bin_specs, LABEL, ["spend_range"]).withColumnsRenamed(
        REPEAT_COLUMN_ALIASES
    )


def visit_feature_describe(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every feature and the label."""
    return describe(
        materialize(build_features_from_history(spark, data_dir, scope)),
        [*FEATURES, LABEL],
    )


def visit_sample_transposed(
    spark: SparkSession, data_dir: str, scope: Scope = Scope(), count: int = 7
) -> DataFrame:
    """Return a reproducible random sample of `count` visits, transposed to one row per feature, booleans as 0 or 1."""
    columns = [*FEATURES, LABEL]
    sampled = sample_rows(
        build_features_from_history(spark, data_dir, scope), count, VISIT_KEY
    )
    numeric = sampled.selectExpr(
        "draw", *(f"double({name}) AS {name}" for name in columns)
    )
    return transpose_head(numeric, count, ["draw"], columns)


def monthly_spend_describe(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute summary statistics of monthly mean retail and quick-service spend.

    These means vary between months, which is why spend features are relative to the monthly mean.
    """
    return describe(
        materialize(monthly_spend_means(spark, data_dir, scope)),
        ["avg_retail", "avg_qsr"],
    )


def strong_feature_correlations(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the correlation matrix of the features whose correlation with another feature exceeds 0.5."""
    features = materialize(build_features_from_history(spark, data_dir, scope))
    strong_correlations = filter_strong_correlations(
        correlation_matrix(features, FEATURES)
    )
    return strong_correlations.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )


def store_monthly_return_rates(
    spark: SparkSession, data_dir: str, return_days: int = 90
) -> DataFrame:
    """Compute visits, customers and return rate per store and month, counting each customer ticket as a visit.

    Every visit except a customer's last of the day has a same-day return. Visits are therefore pre-aggregated
    by day, which limits each customer's window partition to one row per calendar day.
    """
    customer_columns = [*STORE_KEY, *CUSTOMER_NATURAL_KEY]
    payments = identify_cardholders(read_table(spark, data_dir, "card_payments"))
    visits = payments.groupBy(*customer_columns, "bus_dat", "doc_id").agg(
        F.min("ticket_date").alias("day")
    )
    daily_visits = visits.groupBy(*customer_columns, "day").count()
    daily_visits = daily_visits.selectExpr(
        *STORE_KEY,
        "day",
        "count",
        "trunc(day, 'month') AS month_start",
        f"lead(day) OVER (PARTITION BY {', '.join(customer_columns)} ORDER BY day) AS next_day",
    )
    agg_exprs = {
        "visits": "sum(count)",
        "customers": "count_if(NOT trunc(next_day, 'month') <=> month_start)",
        "followed_visits": f"sum(count - 1) + count_if(datediff(next_day, day) < {return_days})",
    }
    monthly_totals = daily_visits.groupBy(*STORE_KEY, "month_start").agg(
        *alias_expressions(agg_exprs)
    )
    return monthly_totals.withColumn("return_pct", percent("followed_visits", "visits"))
