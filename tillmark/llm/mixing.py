"""Weighted source mixing with exact token budgets.

Documents within a source are ordered pseudo-randomly by a hash of their id. For a source with n documents, the hash
space is split into about sqrt(n) ranges; ranges are sorted in parallel, and their totals give the cumulative token
count. Each source's budget is a number of full epochs plus a partial epoch that ends at a cutoff in that order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillmark.functions.sql import quoted
from tillmark.llm.frames import (
    WORD_PATTERN,
    unique_column_name,
    settle,
    with_struct_fields,
    with_text,
    word_count,
)
from tillmark.runtime import create_local_df

MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def repeating_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles `pattern` over the sources in code point order, nulls last."""
    return lambda sources: dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(pattern))
    )


def allocate_by_weight(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: Fraction,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    positive_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for name in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        targets[name] = min(
            total * positive_weights[name] / remaining_weight,
            Fraction(max_epochs) * sizes[name],
        )
        total -= targets[name]
        remaining_weight -= positive_weights[name]
    return targets


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's token allocation for a mix `scale` times as large as the corpus, measured by `size`.

    Adds `size`, the per-source `source_size` and `target`, and `taken`, the tokens sampled across all epochs. Within
    a source, `taken` sums to the rounded target. The result depends on ids, sizes and `seed`, not on partitioning.

    A null size counts as 0, a null source is treated like any other, and sources without a weight get no tokens. The
    document at the budget cutoff is truncated. Rows with equal or null ids have the same sort key: at the cutoff they
    split the remaining budget proportionally, rounded down. Empty input gives empty output. Other columns are
    preserved unless an output column overwrites them.
    """
    plan_col = unique_column_name(docs, "plan")
    return with_struct_fields(
        _with_plan(docs, plan_col, size, weights, scale, max_epochs, seed),
        col(plan_col),
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    epoch: str = "epoch",
) -> DataFrame:
    """Build the `plan_mix` mix by word count, with one row per sampled document per epoch, numbered in `epoch`.

    The text at each source's cutoff is truncated after the last word within budget, and `n_chars` is updated to
    match. Documents without words contribute nothing and are dropped.
    """
    plan_col = unique_column_name(docs, "plan")
    plan = col(plan_col)
    sampled = _with_plan(
        docs, plan_col, word_count("text"), weights, scale, max_epochs, seed
    ).where(plan.taken > 0)
    exploded = sampled.withColumn(
        epoch, explode(sequence(lit(0), ((plan.taken - 1) / plan.size).cast("int")))
    )
    remaining_words = plan.taken - col(epoch) * plan.size
    words = regexp_extract_all("text", lit(rf"\G[\x20\x09-\x0D]*{WORD_PATTERN}"), 0)
    truncated = array_join(F.slice(words, 1, remaining_words.cast("int")), "")
    return with_text(
        exploded, when(remaining_words < plan.size, truncated).otherwise(col("text"))
    ).drop(plan_col)


def _with_plan(
    docs: DataFrame,
    name: str,
    size: Column,
    weights: Weights,
    scale: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Add the plan as struct column `name`. The per-source cutoffs are broadcast to avoid shuffling the documents."""
    size = coalesce(size.cast("long"), lit(0))
    sort_key = xxhash64(lit("mix"), lit(seed), "doc_id")
    source = col("source").cast("string")
    cutoffs = _compute_cutoffs(
        settle(docs.select(source, sort_key.alias("key"), size.alias("size"))),
        weights,
        scale,
        max_epochs,
    )

    size_col = unique_column_name(docs, "sized")
    cutoff_col = unique_column_name(docs, "cut")
    doc_size = col(size_col)
    cutoff = col(cutoff_col)
    joined = with_struct_fields(docs, struct(size.alias(size_col))).join(
        broadcast(cutoffs.select(struct("*").alias(cutoff_col))),
        source.eqNullSafe(cutoff.source),
    )
    prorated_size = call_function(
        "div", doc_size.cast("decimal(19,0)") * cutoff.left_at_cut, cutoff.size_at_cut
    )
    last_epoch_size = (
        when(sort_key < cutoff.key, doc_size)
        .when(sort_key == cutoff.key, prorated_size)
        .otherwise(0)
    )
    sampled_size = cutoff.epochs * doc_size + last_epoch_size
    plan = {
        "size": doc_size,
        "source_size": cutoff.source_size,
        "target": cutoff.target,
        "taken": sampled_size,
    }
    return joined.select(
        *map(quoted, docs.columns),
        struct(*(value.alias(field) for field, value in plan.items())).alias(name),
    )


def _compute_cutoffs(
    doc_sizes: DataFrame, weights: Weights, scale: float, max_epochs: float
) -> DataFrame:
    """Return one row per source with its budget and the `key` at which its final partial epoch ends, if any."""
    budgets = _compute_budgets(doc_sizes, weights, scale, max_epochs)
    joined = doc_sizes.join(
        broadcast(budgets.withColumnRenamed("source", "name")), expr("source <=> name")
    )
    joined = joined.withColumn(
        "range", expr("shiftright(shiftright(key, 32) * ranges, 32)")
    )
    key_totals = joined.groupBy("source_no", "remainder", "range", "key").agg(
        F.sum("size").alias("size")
    )

    def sum_preceding(*partition_cols: str, order: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - col("size")

    range_totals = joined.groupBy("source_no", "range").agg(F.sum("size").alias("size"))
    offsets = range_totals.select(
        "source_no", "range", sum_preceding("source_no", order="range").alias("offset")
    )
    cumulative = key_totals.withColumn(
        "before", sum_preceding("source_no", "range", order="key")
    ).join(offsets, ["source_no", "range"])
    remaining = cumulative.selectExpr(
        "source_no",
        "key",
        "remainder - offset - before AS left_at_cut",
        "size AS size_at_cut",
    )
    return settle(
        budgets.join(
            remaining.where("left_at_cut BETWEEN 1 AND size_at_cut"),
            "source_no",
            "left",
        )
    )


def _compute_budgets(
    doc_sizes: DataFrame, weights: Weights, scale: float, max_epochs: float
) -> DataFrame:
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    sizes = {source: size for source, size, _ in totals}
    resolved_weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_by_weight(
        sizes, resolved_weights, Fraction(scale) * sum(sizes.values()), max_epochs
    )
    rows = [
        (
            source,
            source_no,
            size,
            float(targets[source]),
            *divmod(round(targets[source]), size or 1),
            math.isqrt(count),
        )
        for source_no, (source, size, count) in enumerate(totals)
    ]
    schema = "source string, source_no int, source_size long, target double, epochs long, remainder long, ranges long"
    return create_local_df(doc_sizes.sparkSession, rows, schema)
