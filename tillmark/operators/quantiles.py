"""Exact quantiles that, unlike Spark's `percentile`, never hold all of a group's distinct values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmark.functions.sql import as_double, double_literal, alias_expressions, quoted
from tillmark.operators.ordering import with_sequence_numbers
from tillmark.operators.selection import OrderStatistic, order_statistics

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    exact: bool = True,
) -> dict[str, list[float | None]]:
    """Return each column's quantiles, linearly interpolated at probability * (n - 1); all None if it has no values.

    If `exact` is false, return approximate quantiles from a single-pass sketch, without interpolation.
    """
    null_quantiles = [None] * len(probabilities)
    if not exact:
        finite_exprs = (
            f"if(abs({value}) < double('inf'), {value}, NULL)"
            for value in map(as_double, columns)
        )
        approx_quantiles = df.selectExpr(
            *(approx_quantiles_expr(value, probabilities) for value in finite_exprs)
        ).first()
        return {
            name: values or null_quantiles
            for name, values in zip(columns, approx_quantiles)
        }

    def interpolate(
        probability: float, lower: OrderStatistic, upper: OrderStatistic
    ) -> float:
        weight = probability * (lower.n - 1) % 1
        return (
            lower.value
            if lower.value == upper.value
            else lower.value * (1 - weight) + upper.value * weight
        )

    rank_exprs = [
        f"{rounding}({double_literal(probability)} * (n - 1)) + 1"
        for probability in probabilities
        for rounding in ("floor", "ceil")
    ]
    return {
        name: list(map(interpolate, probabilities, stats[::2], stats[1::2]))
        or null_quantiles
        for name, stats in order_statistics(df, columns, rank_exprs).items()
    }


def column_medians(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> dict[str, float | None]:
    """Return each column's median, or None if it has no values. Exact medians average the middle pair if n is even."""
    return {
        name: median
        for name, (median,) in column_quantiles(df, columns, [0.5], exact).items()
    }


def group_median(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Return the count `n` and exact `median` for each group with non-null values. Decimals stay decimals.

    Scales to any number of groups. Rows are pre-aggregated into counts per value, and the running totals are
    computed over range partitions, so a skewed group is spread across tasks.
    """
    values_df = df.selectExpr(
        *map(quoted, group_cols), f"{quoted(column)} AS value"
    ).where("value IS NOT NULL")
    cumulative_df = with_sequence_numbers(
        values_df.groupBy(*group_cols, "value").count(),
        group_cols,
        ["value"],
        weight="count",
    )
    middle_df = cumulative_df.where(
        "2 * (position - count) <= group_size AND group_size <= 2 * position"
    )
    return middle_df.groupBy(*group_cols).agg(
        *alias_expressions(
            {"n": "max(group_size)", "median": "min(value) / 2 + max(value) / 2"}
        )
    )


def approx_quantiles_expr(value_expr: str, probabilities: Sequence[float]) -> str:
    """Return a SQL aggregate expression for an array of approximate quantiles."""
    return f"percentile_approx({value_expr}, array({', '.join(map(str, probabilities))}), {SKETCH_ACCURACY})"
