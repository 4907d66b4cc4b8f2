"""Basket features per visit: basket totals, best sellers, and products repeated from the previous visit.

Ticket lines are by far the largest table, so they are shuffled only once and collected into one row per ticket.
All downstream steps run at ticket or visit grain, which avoids a join fan-out between lines and payments.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    collect_set,
    isnull,
    lit,
    negative,
    sort_array,
    struct,
    when,
    zip_with,
)

from tillmark.functions.sql import alias_expressions, select_columns, with_expressions
from tillmark.operators.profiling import head
from tillmark.plans.retail.lines import build_outlet_lookup, get_store_lines
from tillmark.plans.retail.scope import (
    PAYMENT_KEY,
    STORE_KEY,
    TICKET_KEY,
    VISIT_KEY,
    Scope,
)
from tillmark.plans.retail.visits import build_visits, scale_partitions_for_history
from tillmark.sources.tables import Tables

# Point-of-sale codes used to derive the basket features.
BAG_REFUND_CODE = "BAGREUSE"
OUTLET_TYPES = {"net_retail_amount": "Retail", "net_qsr_amount": "QSR"}
LINE_TYPES = {"sale_lines": "S", "return_lines": "R"}
FOOD_LINE_CONDITIONS = {
    "produce_lines": "category IN ('FRUIT', 'VEGETABLE')",
    "meat_lines": "category = 'MEAT'",
    "fish_lines": "category = 'FISH'",
    "oil_lines": "category = 'CONDIMENTS' AND subcategory = 'OIL'",
    "fresh_pasta_lines": "category = 'FRESH PAST'",
    "safo_lines": "category IN ('SALUMI', 'CHEESE')",
    "rotisserie_lines": "category = 'ROTISSERIE'",
}

MONEY_TYPE = "decimal(18,2)"
# Lines with a higher line number are pre-aggregated per product before packing.
MAX_PACKED_LINE_NO = 1023
# Each customer's visits are compared in chunks of this size to avoid skewing a single task.
VISITS_PER_CHUNK = 1024
VISITS_PER_TASK = 1 << 17
PRODUCTS_PER_TASK = 1 << 20


def pack_lines(
    lines: DataFrame, outlets: DataFrame, max_line_no: int = MAX_PACKED_LINE_NO
) -> DataFrame:
    """Collect each ticket's lines into an `entries` array, sorted by line number.

    Each entry covers one product and stores its line count in `lines`. Duplicate lines produce identical
    entries and are deduplicated map-side. Row size stays bounded for any ticket size: lines above
    `max_line_no` first go through a regular distributed aggregation, which leaves a few entries per product.
    Most tables have no such lines, so Parquet statistics let that branch skip their data.
    """
    attributes = {
        "sku": "sku",
        "category": "category",
        "food": _first_match_index_expr(FOOD_LINE_CONDITIONS.values()),
        "line_type": _first_match_index_expr(
            f"lin_typ = '{code}'" for code in LINE_TYPES.values()
        ),
        "outlet_type": _first_match_index_expr(
            f"sales_outlet_type = '{code}'" for code in OUTLET_TYPES.values()
        ),
    }
    encoded = with_expressions(
        lines.join(outlets, [*STORE_KEY, "category"], "left"),
        {**attributes, "lines": "1"},
    )
    entry_fields = ["lin_seq_no", *attributes, "lines", "gross_amount", "net_amount"]
    encoded = select_columns(encoded, [*TICKET_KEY, *entry_fields])
    in_range = f"lin_seq_no BETWEEN 0 AND {max_line_no}"

    sums = {
        name: f"CAST(sum({name}) AS {MONEY_TYPE})"
        for name in ("gross_amount", "net_amount")
    }
    overflow_groups = (
        encoded.where(f"NOT {in_range}")
        .distinct()
        .groupBy(*TICKET_KEY, *attributes, isnull("gross_amount"))
    )
    overflow_entries = overflow_groups.agg(
        *alias_expressions(
            {"lin_seq_no": "min(lin_seq_no)", "lines": "int(count(1))", **sums}
        )
    )
    entries = encoded.where(in_range).union(
        select_columns(overflow_entries, encoded.columns)
    )
    return entries.groupBy(*TICKET_KEY).agg(
        sort_array(collect_set(struct(*entry_fields))).alias("entries")
    )


def summarize_baskets(packed_tickets: DataFrame) -> DataFrame:
    """Aggregate each ticket's entries into amounts, line counts, and parallel `skus` and `sku_lines` arrays."""

    def sum_amount_expr(value_expr: str) -> str:
        merge_expr = (
            f"(total, e) -> CAST(total + nvl({value_expr}, 0) AS decimal(28,2))"
        )
        return f"CAST(aggregate(entries, CAST(0 AS decimal(28,2)), {merge_expr}) AS {MONEY_TYPE})"

    def count_lines_expr(condition: str) -> str:
        return f"aggregate(entries, 0, (total, e) -> if({condition}, total + e.lines, total))"

    has_gross = "array_max(entries.gross_amount) IS NOT NULL"
    summary_exprs = {
        "gross_amount": f"if({has_gross}, {sum_amount_expr('e.gross_amount')}, NULL)",
        "net_amount": sum_amount_expr("e.net_amount"),
        "discount_amount": f"if({has_gross}, {sum_amount_expr('e.gross_amount - e.net_amount')}, NULL)",
        **{
            name: sum_amount_expr(f"if(e.outlet_type = {i}, e.net_amount, NULL)")
            for i, name in enumerate(OUTLET_TYPES)
        },
        "unique_items": "size(array_distinct(entries.sku))",
        "unique_categories": "size(array_except(entries.category, array(NULL)))",
        **{
            name: count_lines_expr(f"e.line_type = {i}")
            for i, name in enumerate(LINE_TYPES)
        },
        "returned_bags": f"array_contains(entries.category, '{BAG_REFUND_CODE}') IS TRUE",
        **{
            name: count_lines_expr(f"e.food = {i}")
            for i, name in enumerate(FOOD_LINE_CONDITIONS)
        },
        "skus": "entries.sku",
        "sku_lines": "entries.lines",
    }
    return with_expressions(packed_tickets, summary_exprs).drop("entries")


def build_baskets(tables: Tables, scope: Scope) -> DataFrame:
    """Build a basket summary for every ticket that has lines."""
    return summarize_baskets(
        pack_lines(get_store_lines(tables, scope), build_outlet_lookup(tables))
    )


def build_visits_with_baskets(
    tables: Tables, scope: Scope, columns: list[str] | None = None
) -> DataFrame:
    """Materialize the numbered visits joined to their baskets, optionally keeping only the given basket `columns`."""
    baskets = build_baskets(tables, scope)
    return build_visits(
        tables,
        scope,
        select_columns(baskets, [*TICKET_KEY, *columns]) if columns else baskets,
    )


def get_ticket_skus(tables: Tables, scope: Scope) -> DataFrame:
    """Collect the distinct `skus` of each ticket. The array size is bounded by the store's product count."""
    return (
        get_store_lines(tables, scope)
        .groupBy(*TICKET_KEY)
        .agg(sort_array(collect_set("sku")).alias("skus"))
    )


def rank_best_sellers(visits: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` SKUs by ticket count among the `visits` labelled `will_return`.

    The ranking depends on the label. Pass only training visits to avoid leaking test data into model features.
    """
    tickets = select_columns(
        visits.where("will_return"), [*TICKET_KEY, "skus"]
    ).distinct()
    sku_counts = (
        tickets.selectExpr("explode(array_distinct(skus)) AS sku")
        .groupBy("sku")
        .count()
    )
    top_skus = head(
        sku_counts.withColumn("most_first", negative("count")),
        top_n,
        ["most_first", "sku"],
    )
    return top_skus.selectExpr("sku", "count AS ticket_count", "row_no AS sales_rank")


def with_top_item_lines(baskets: DataFrame, best_sellers: DataFrame) -> DataFrame:
    """Add `top_item_lines`, the best-seller line count, from `skus` and `sku_lines`. `best_sellers` must be small."""
    top_skus = [row.sku for row in best_sellers.collect()]
    top_lines = zip_with(
        "skus",
        "sku_lines",
        lambda sku, count: when(sku.isin(top_skus), count).otherwise(0),
    )
    return baskets.withColumn(
        "top_item_lines", aggregate(top_lines, lit(0), lambda acc, count: acc + count)
    )


def with_repeat_products(
    visits: DataFrame, chunk_size: int = VISITS_PER_CHUNK
) -> DataFrame:
    """Add `repeat_products`, the number of a visit's `skus` that also appear in the customer's previous visit.

    The last visit of each chunk is replicated into the next chunk, only as input to `lag`. The partition count for
    the sort scales with the number of visits and products, and is never lower than the input partition count.
    """
    num_visits, num_products = visits.selectExpr(
        "count(1)", "nvl(sum(array_size(skus)), 0)"
    ).first()
    num_partitions = math.ceil(
        max(
            1,
            visits.rdd.getNumPartitions(),
            num_visits / VISITS_PER_TASK,
            num_products / PRODUCTS_PER_TASK,
        )
    )
    chunk_id_expr = f"(visit_number - 1) div {chunk_size}"
    chunked = visits.selectExpr(
        "*", f"explode(sequence({chunk_id_expr}, visit_number div {chunk_size})) AS run"
    )
    chunked = chunked.repartition(num_partitions, "customer_key", "run")
    prev_skus_expr = "lag(skus, 1, array()) OVER (PARTITION BY customer_key, run ORDER BY visit_number)"
    with_repeats = chunked.selectExpr(
        "*", f"size(array_intersect(skus, {prev_skus_expr})) AS repeat_products"
    )
    return with_repeats.where(f"run = {chunk_id_expr}").drop("run")


def best_sellers(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the top products (100 by default) by ticket count among visits after which the customer returned."""
    tables = Tables(spark, data_dir)
    return rank_best_sellers(
        build_visits(tables, scope, get_ticket_skus(tables, scope)), scope.top_items
    )


def basket_features(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute basket features per payment: amounts, variety, and line counts by type, food category and best seller."""
    tables = Tables(spark, data_dir)
    baskets = build_baskets(tables, scope)
    visits = build_visits(tables, scope, baskets)
    with scale_partitions_for_history(tables):
        features = with_top_item_lines(
            visits, rank_best_sellers(visits, scope.top_items)
        )
    return select_columns(
        features,
        [
            *PAYMENT_KEY,
            *baskets.drop(*TICKET_KEY, "skus", "sku_lines").columns,
            "top_item_lines",
        ],
    )


def repeat_products(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Count the products in each visit that also appear in the customer's previous visit."""
    tables = Tables(spark, data_dir)
    visits = build_visits(tables, scope, get_ticket_skus(tables, scope))
    return select_columns(
        with_repeat_products(visits), [*PAYMENT_KEY, *VISIT_KEY, "repeat_products"]
    )


def _first_match_index_expr(conditions: Iterable[str]) -> str:
    """Build an expression for the index of the first true condition; integers are cheaper to shuffle than the codes."""
    return f"CASE {' '.join(f'WHEN {condition} THEN {i}' for i, condition in enumerate(conditions))} END"
