"""Feature standardization using the mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.sql import as_double, double_literal, with_expressions
from tillmark.operators.moments import column_moments
from tillmark.runtime import create_local_df


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that, unlike MLlib's, uses the population variance and treats a zero standard deviation as 1."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute the scaling statistics in one scan. Fit on the training set and reuse the scaler on the test set."""
        moments = column_moments(df, features)
        stddevs = np.where(moments.variances > 0, np.sqrt(moments.variances), 1.0)
        return cls(list(features), moments.means.tolist(), stddevs.tolist())

    def transform(
        self, df: DataFrame, output_columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Standardize the features in place, or write them to `output_columns` if given."""
        scaled = (
            f"({as_double(name)} - {double_literal(mean)}) / {double_literal(stddev)}"
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        )
        return with_expressions(df, dict(zip(output_columns or self.features, scaled)))

    def restore(self, point: Sequence[float]) -> list[float]:
        """Convert a standardized point, such as a cluster centre, back to the original units."""
        return [
            value * stddev + mean
            for value, mean, stddev in zip(point, self.means, self.deviations)
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `feature` with its `mean` and standard `deviation`."""
        rows = zip(self.features, self.means, self.deviations)
        return create_local_df(
            spark, rows, "feature string, mean double, deviation double"
        )
