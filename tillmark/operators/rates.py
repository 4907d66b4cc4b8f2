"""Binary outcome rates: overall, by group and by equal-width bin."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr, lit, posexplode

from tillmark.functions.numbers import percent
from tillmark.functions.sql import double_literal, alias_expressions, quoted
from tillmark.operators.cleaning import nullify_missing_values
from tillmark.runtime import create_local_df

# Fraction of the range by which the first edge is lowered, so that the first bin includes the minimum.
EDGE_MARGIN = 0.001


class BinSpec(NamedTuple):
    """Specification of one `binned_rates` table: its labels, the value to bin (nulls are excluded) and the bin count."""

    labels: tuple[str, ...]
    value: Column
    bins: int


def count_outcomes(
    df: DataFrame, group_cols: Sequence[str], outcome_col: str
) -> DataFrame:
    """Return `positives`, `negatives`, `total` and the percentage `rate` per group, or overall without `group_cols`.

    The outcome is boolean or 0/1. Rows with any other outcome, or with a null group key, are excluded.
    """
    outcome_expr = f"double({quoted(outcome_col)})"
    valid_df = df.where(
        " AND ".join(
            [
                f"{outcome_expr} IN (0, 1)",
                *(f"{quoted(name)} IS NOT NULL" for name in group_cols),
            ]
        )
    )
    agg_exprs = {
        "positives": f"count_if({outcome_expr} = 1)",
        "negatives": f"count_if({outcome_expr} = 0)",
        "total": "count(1)",
    }
    return (
        valid_df.groupBy(*group_cols)
        .agg(*alias_expressions(agg_exprs))
        .withColumn("rate", percent("positives", "total"))
    )


def build_rate_table(
    df: DataFrame,
    group_cols: Sequence[str],
    outcome_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Extend `count_outcomes` with each group's `pct_of_total`, `pct_of_positives` and `pct_of_negatives`.

    The `within` columns identify subtables, which are counted in one aggregation but have separate totals.
    """
    counts_df = count_outcomes(df, [*within, *group_cols], outcome_col)
    totals_struct = expr(
        "struct(sum(positives) AS positives, sum(negatives) AS negatives, sum(total) AS total) AS _all"
    )
    totals_df = counts_df.groupBy(*within).agg(totals_struct)
    with_totals_df = (
        counts_df.join(totals_df, list(within))
        if within
        else counts_df.withColumn("_all", totals_df.scalar())
    )
    pct_cols = {
        f"pct_of_{name}": percent(name, f"_all.{name}")
        for name in ("total", "positives", "negatives")
    }
    return with_totals_df.withColumns(pct_cols).drop("_all")


def equal_width_edges(min_value: float, max_value: float, num_bins: int) -> list[float]:
    """Return the `num_bins + 1` edges of equal-width, right-closed bins covering `min_value` to `max_value`."""
    if min_value == max_value:
        margin = abs(min_value) * EDGE_MARGIN or EDGE_MARGIN
        first_edge = min_value = min_value - margin
        max_value += margin
    else:
        first_edge = min_value - (max_value - min_value) * EDGE_MARGIN
    width = (max_value - min_value) / num_bins
    return [first_edge, *(min_value + i * width for i in range(1, num_bins)), max_value]


def bin_number(column: str, edges: Sequence[float]) -> Column:
    """Return the 1-based number of the right-closed bin containing the value, or null if it is out of range."""
    cases = (
        f"WHEN {quoted(column)} <= {double_literal(edge)} THEN {bin_no or 'NULL'}"
        for bin_no, edge in enumerate(edges)
    )
    return expr(f"CASE {' '.join(cases)} END")


def binned_rates(
    df: DataFrame, specs: Sequence[BinSpec], outcome_col: str, label_cols: Sequence[str]
) -> DataFrame:
    """Return `positives`, `negatives` and the percentage `rate` per spec and `bin_no`, with edges `lo` and `hi`.

    Empty bins are kept with a null rate; a spec with no values produces no rows. All specs share two scans.
    """
    value_cols = [f"value_{i}" for i in range(len(specs))]
    values_df = nullify_missing_values(
        df.select(
            outcome_col,
            *(
                spec.value.cast("double").alias(name)
                for name, spec in zip(value_cols, specs)
            ),
        )
    )
    value_ranges = values_df.selectExpr(
        *(f"array(min({name}), max({name}))" for name in value_cols)
    ).first()
    edges_by_spec = [
        [] if lo is None else equal_width_edges(lo, hi, spec.bins)
        for spec, (lo, hi) in zip(specs, value_ranges)
    ]

    bin_numbers = array(
        *(
            bin_number(name, edges) if edges else lit(None).cast("int")
            for name, edges in zip(value_cols, edges_by_spec)
        )
    )
    bin_key = ["cut_no", "bin_no"]
    counts_df = count_outcomes(
        values_df.select(outcome_col, posexplode(bin_numbers).alias(*bin_key)),
        bin_key,
        outcome_col,
    )
    all_bins_df = create_local_df(
        df.sparkSession,
        (
            (spec_no, bin_no, edges[bin_no - 1], edges[bin_no], *spec.labels)
            for spec_no, (spec, edges) in enumerate(zip(specs, edges_by_spec))
            for bin_no in range(1, len(edges))
        ),
        ", ".join(
            [
                "cut_no int, bin_no int, lo double, hi double",
                *(f"{quoted(name)} string" for name in label_cols),
            ]
        ),
    )
    rates_df = all_bins_df.join(broadcast(counts_df), bin_key, "left").fillna(
        0, ["positives", "negatives"]
    )
    return rates_df.select(
        *label_cols, "bin_no", "lo", "hi", "positives", "negatives", "rate"
    )
