"""Principal component analysis with centring and whitening, neither of which MLlib's PCA applies to its scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.sql import (
    as_double,
    double_literal,
    double_array,
    with_expressions,
)
from tillmark.models.scaling import Scaler
from tillmark.operators.blocks import to_matrix, sum_over_batches
from tillmark.runtime import create_local_df

# Components with a standard deviation below this get a score of 0, so whitening does not amplify noise.
ZERO_VARIANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA model. Unit `axes` are sorted by descending population variance; each one's largest-magnitude entry is positive."""

    features: Sequence[str]
    means: Sequence[float]
    axes: Sequence[Sequence[float]]
    variances: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> PrincipalComponents:
        """Fit in two scans, for the means and the covariance matrix. Only that small matrix is decomposed."""
        means = Scaler.fit(df, features).means
        size = len(features) + 1
        scatter = sum_over_batches(
            df.selectExpr(f"{double_array(features)} AS point"),
            partial(_scatter_matrix, means),
            (size, size),
        )
        variances, eigenvectors = np.linalg.eigh(
            scatter[1:, 1:] / max(1.0, scatter[0, 0])
        )
        axes = [
            axis * np.sign(axis[np.abs(axis).round(12).argmax()])
            for axis in eigenvectors.T[::-1]
        ]
        return cls(
            list(features),
            means,
            np.array(axes).tolist(),
            variances[::-1].clip(min=0).tolist(),
        )

    def transform(self, df: DataFrame, num_components: int) -> DataFrame:
        """Add the whitened scores `pc1` to `pc<num_components>`."""
        centred = [
            f"({as_double(name)} - {double_literal(mean)})"
            for name, mean in zip(self.features, self.means)
        ]
        scores = {}
        for name, axis, stddev in zip(
            score_columns(num_components), self.axes, np.sqrt(self.variances)
        ):
            projection = " + ".join(
                f"{value} * {double_literal(weight)}"
                for value, weight in zip(centred, axis)
            )
            scores[name] = (
                f"({projection}) / {double_literal(stddev)}"
                if stddev >= ZERO_VARIANCE_TOLERANCE
                else double_literal(0)
            )
        return with_expressions(df, scores)

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        """Return each `component`'s variance, percentage of the total, and cumulative percentage with and without it."""
        cumulative = [0.0, *accumulate(self.variances)]

        def percent_of_total(value: float) -> float | None:
            return value / cumulative[-1] * 100 if cumulative[-1] else None

        rows = (
            (
                i,
                variance,
                percent_of_total(variance),
                percent_of_total(cumulative[i]),
                percent_of_total(cumulative[i - 1]),
            )
            for i, variance in enumerate(self.variances, 1)
        )
        schema = "component int, variance double, explained_pct double, cumulative_pct double, prior_pct double"
        return create_local_df(spark, rows, schema)


def score_columns(num_components: int) -> list[str]:
    """Return the names of the first `num_components` score columns."""
    return [f"pc{i}" for i in range(1, num_components + 1)]


def _scatter_matrix(means: Sequence[float], batch: pa.RecordBatch) -> np.ndarray:
    """Compute the scatter matrix of the centred features, prepending a column of ones to count the rows."""
    centred = np.column_stack(
        [np.ones(batch.num_rows), to_matrix(batch, "point", len(means)) - means]
    )
    return centred.T @ centred
