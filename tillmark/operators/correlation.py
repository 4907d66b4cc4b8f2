"""Pearson correlations of many columns with missing values, computed with matrix products on the executors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillmark.functions.sql import double_array
from tillmark.operators.blocks import to_matrix, sum_over_batches
from tillmark.operators.quantiles import column_medians
from tillmark.runtime import create_local_df

# Squared deviations this small relative to the sum of squares are rounding noise, so the column counts as constant.
VARIANCE_TOLERANCE = 1e-12


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n` and `r` for every ordered pair `column_a`, `column_b`, over the rows where both values are finite.

    `r` is null if either column is constant among those rows. Values are centred on their column's
    approximate median, which keeps the sums accurate despite large offsets and outliers. Scans `df` twice.
    """
    centre = np.array(
        [median or 0.0 for median in column_medians(df, columns, exact=False).values()]
    )
    num_cols = len(columns)
    points_df = df.selectExpr(f"{double_array(columns)} AS point")
    count, sum_x, sum_xx, sum_xy = sum_over_batches(
        points_df, partial(_compute_pairwise_sums, centre), (4, num_cols, num_cols)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev = sum_xx - sum_x**2 / count
        has_variance = sum_sq_dev > VARIANCE_TOLERANCE * sum_xx
        r = np.clip(
            (sum_xy - sum_x * sum_x.T / count)
            / (np.sqrt(sum_sq_dev) * np.sqrt(sum_sq_dev.T)),
            -1,
            1,
        )
    np.fill_diagonal(r, 1.0)
    pairs = (
        (
            a,
            b,
            int(count[i, j]),
            (
                float(r[min(i, j), max(i, j)])
                if has_variance[i, j] and has_variance[j, i]
                else None
            ),
        )
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    )
    return create_local_df(
        df.sparkSession, pairs, "column_a string, column_b string, n bigint, r double"
    )


def filter_strong_correlations(corr_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Set `r` to null unless it is strictly between `threshold` and 1, and keep the columns with any non-null `r`."""
    r = F.round("r", 9)
    masked_df = corr_df.select(
        "column_a", "column_b", when((r > threshold) & (r < 1), col("r")).alias("r")
    )
    strong_df = masked_df.where("r IS NOT NULL")
    filtered_df = masked_df.join(strong_df, "column_a", "left_semi").join(
        strong_df, "column_b", "left_semi"
    )
    return filtered_df.select("column_a", "column_b", "r")


def _compute_pairwise_sums(centre: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return four matrices whose [i, j] entries sum 1, x_i, x_i^2 and x_i * x_j where both columns are finite."""
    values = to_matrix(batch, "point", len(centre)) - centre
    is_finite = np.isfinite(values)
    values = np.where(is_finite, values, 0.0)
    present = is_finite.astype(float)
    return np.stack(
        [
            present.T @ present,
            values.T @ present,
            (values**2).T @ present,
            values.T @ values,
        ]
    )
