"""Count, mean, variance, minimum and maximum of many columns in a single scan.

The columns are unpivoted and grouped by their position. One aggregate per column and statistic would
generate code too large for the JVM to optimize once there are a few dozen columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillmark.functions.sql import alias_expressions, quoted, double_array

MAX_GROUPS = 256


class Moments(NamedTuple):
    """Statistics over non-null values, with one array entry per column. All are 0 for a column with no such values."""

    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def column_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of `columns` over the whole DataFrame, using population variance."""
    return group_moments(df, columns, []).get((), _empty_moments(len(columns)))


def group_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute the moments of each group. Intended for a few classes or clusters; raises above `MAX_GROUPS` groups."""
    agg_exprs = {
        "counts": "count(value)",
        # Return the exact value for a constant column, avoiding the rounding error accumulated in its sum.
        "means": "if(min(value) = max(value), min(value), avg(value))",
        "variances": "var_pop(value)",
        "lowest": "min(value)",
        "highest": "max(value)",
    }
    unpivoted_df = df.selectExpr(
        *map(quoted, by), f"posexplode({double_array(columns)}) AS (column_no, value)"
    )
    summary_df = (
        unpivoted_df.where("value IS NOT NULL")
        .groupBy(*by, "column_no")
        .agg(*alias_expressions(agg_exprs))
    )
    max_rows = MAX_GROUPS * len(columns)
    rows = summary_df.orderBy("column_no").take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"more than {MAX_GROUPS} groups by {', '.join(by)}")

    moments_by_group: dict[tuple, Moments] = {}
    for row in rows:
        moments = moments_by_group.setdefault(
            row[: len(by)], _empty_moments(len(columns))
        )
        for name, array in moments._asdict().items():
            array[row.column_no] = row[name]
    return moments_by_group


def _empty_moments(num_cols: int) -> Moments:
    return Moments(np.zeros(num_cols, int), *np.zeros((4, num_cols)))
