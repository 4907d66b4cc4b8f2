"""Coresets: small weighted samples that approximate sums of distances over a table.

Each row's sampling probability is half uniform and half proportional to its squared distance from its
group's mean, and its weight is the inverse of that probability (Bachem, Lucic and Krause, 2018). The few
outliers that dominate a sum of distances are therefore almost always sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillmark.functions.sql import as_double, double_literal, quoted, double_array
from tillmark.operators.blocks import to_matrix
from tillmark.operators.moments import group_moments
from tillmark.operators.sampling import uniform


class Coreset(NamedTuple):
    """A weighted sample of one group, with the exact row count and mean of the full group."""

    rows: int
    mean: np.ndarray
    points: np.ndarray
    weights: np.ndarray


def squared_distance(features: Sequence[str], centre: Sequence[float]) -> str:
    """Build a SQL expression for a row's squared Euclidean distance to `centre`."""
    diffs = (
        f"({as_double(name)} - {double_literal(value)})"
        for name, value in zip(features, centre)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def sample_coresets(
    df: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    size: int,
    seed: int,
    group_col: str | None = None,
) -> dict[int, Coreset]:
    """Sample about `size` rows per value of the integer column `group_col`, or from the whole table as group 0."""
    grouped_df = df.withColumn(
        "_group", expr(f"bigint({quoted(group_col) if group_col else 0})")
    ).where("_group IS NOT NULL")
    moments_by_group = {
        group_id: moments
        for (group_id,), moments in group_moments(
            grouped_df, features, ["_group"]
        ).items()
    }
    if not moments_by_group:
        return {}

    cases = []
    for group_id, moments in moments_by_group.items():
        variance = moments.variances.sum()
        scaled_distance = (
            f"({squared_distance(features, moments.means)}) / {double_literal(variance)}"
            if variance
            else "1"
        )
        cases.append(
            f"WHEN {group_id} THEN {double_literal(size / moments.counts[0] / 2)} * (1 + {scaled_distance})"
        )
    candidates_df = grouped_df.select(
        "_group",
        expr(f"{double_array(features)} AS point"),
        expr(f"least(1D, CASE _group {' '.join(cases)} END) AS chance"),
        uniform(key, f"coreset:{seed}").alias("draw"),
    )
    sample = candidates_df.where("draw < chance").toArrow().sort_by("draw")

    coresets = {}
    for group_id, moments in moments_by_group.items():
        group_sample = sample.filter(sample["_group"].to_numpy() == group_id)
        points = to_matrix(group_sample, "point", len(features))
        weights = 1 / group_sample["chance"].to_numpy()
        coresets[group_id] = Coreset(
            int(moments.counts[0]), moments.means, points, weights
        )
    return coresets
