"""Sales statistics over the history of all stores, computed exactly or estimated with fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from tillmark.functions.sql import alias_expressions, select_columns
from tillmark.operators.profiling import QUARTILES
from tillmark.operators.quantiles import approx_quantiles_expr, group_median
from tillmark.plans.retail.payments import identify_cardholders
from tillmark.plans.retail.scope import CUSTOMER_NATURAL_KEY, TICKET_LINE_KEY, STORE_KEY
from tillmark.sources.tables import read_table

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and use less memory at low cardinality.
SKETCH_BITS = 14


def item_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line count and exact median line amount per product."""
    lines = read_table(spark, data_dir, "ticket_lines")
    amounts = select_columns(lines, [*TICKET_LINE_KEY, "item_no", "ext_prc"]).distinct()
    return group_median(amounts, ["item_no"], "ext_prc").selectExpr(
        "item_no", "n AS line_count", "CAST(median AS decimal(19,3)) AS median_amount"
    )


def approx_line_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of line amounts per category, without deduplicating."""
    lines = read_table(spark, data_dir, "ticket_lines").where(
        "max_category IS NOT NULL"
    )
    quartiles = approx_quantiles_expr("ext_prc", list(QUARTILES.values()))
    summary = lines.groupBy("max_category").agg(
        *alias_expressions(
            {
                "n": "count(1)",
                "min_value": "min(ext_prc)",
                "max_value": "max(ext_prc)",
                "quartiles": quartiles,
            }
        )
    )
    quartile_exprs = (
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return summary.selectExpr(
        "max_category", "n", "min_value", *quartile_exprs, "max_value"
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return each store's top `count` products by approximate distinct ticket count.

    Spark applies the rank limit map-side before the shuffle, so no single task has to sort all of a store's products.
    """
    ticket_count = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("bus_dat", "doc_id"), SKETCH_BITS)
    )
    items = (
        read_table(spark, data_dir, "ticket_lines")
        .groupBy(*STORE_KEY, "item_no")
        .agg(ticket_count.alias("ticket_count"))
    )
    rank = expr(
        f"row_number() OVER (PARTITION BY {', '.join(STORE_KEY)} ORDER BY ticket_count DESC, item_no)"
    )
    top_items = items.withColumn("sales_rank", rank).where(f"sales_rank <= {count}")
    return select_columns(
        top_items, [*STORE_KEY, "sales_rank", "item_no", "ticket_count"]
    )


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct card customers per store and month, merging the sketches for each store's all-time total."""
    payments = identify_cardholders(read_table(spark, data_dir, "card_payments"))
    month = expr("left(string(ticket_date), 7) AS month")
    monthly_sketches = payments.groupBy(*STORE_KEY, month).agg(
        hll_sketch_agg(xxhash64(*CUSTOMER_NATURAL_KEY), SKETCH_BITS).alias("sketch")
    )
    period_sketches = monthly_sketches.withColumn(
        "period", expr("explode(array(month, 'all'))")
    )
    return period_sketches.groupBy(*STORE_KEY, "period").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers")
    )
