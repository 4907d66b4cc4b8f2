"""Tests for the models on edge-case inputs."""

import numpy as np
import pytest

from tests import brute_force as brute
from tillmark.models import forest
from tillmark.models.kmeans import KMeans, RestartConfig
from tillmark.models.metrics import confusion_counts, with_scores
from tillmark.models.pca import PrincipalComponents
from tillmark.models.scaling import Scaler
from tillmark.runtime import materialize, create_local_df

FEATURE_COLUMNS = ["x", "y", "z"]


def create_points_df(spark, points, labels=None):
    labels = np.zeros(len(points), int) if labels is None else labels
    rows = (
        (i, *map(float, point), int(label))
        for i, (point, label) in enumerate(zip(points, labels))
    )
    return materialize(
        create_local_df(
            spark, rows, "id int, x double, y double, z double, label int"
        ).coalesce(3)
    )


def test_scaler_uses_population_stddev_and_scales_constant_column_to_zero(spark):
    df = create_points_df(spark, [[1, 0.1, 1e9], [3, 0.1, 1e9 + 4]] * 5)
    scaled = Scaler.fit(df, FEATURE_COLUMNS).transform(df).collect()
    assert {(row.x, row.y) for row in scaled} == {(-1, 0), (1, 0)}
    assert all(abs(row.z - row.x) < np.spacing(1e9) for row in scaled)


def test_scores_round_half_up_and_are_zero_when_denominator_is_zero(spark):
    predictions = [("a", 1, 1)] + [("a", 0, 1)] * 31 + [("b", 0, 0)]
    counts = confusion_counts(
        create_local_df(spark, predictions, "model string, label int, prediction int"),
        "label",
        ["model"],
    )
    assert [row[-4:] for row in sorted(with_scores(counts).collect())] == [
        (3.13, 3.13, 100, 6.06),
        (100, 0, 0, 0),
    ]


def test_pca_scores_are_zero_for_zero_variance_components(spark):
    df = create_points_df(spark, [[n, 2 * n, 7] for n in range(5)])
    scores = np.array(
        PrincipalComponents.fit(df, FEATURE_COLUMNS)
        .transform(df, 3)
        .orderBy("id")
        .select("pc1", "pc2", "pc3")
        .collect()
    )
    assert scores == pytest.approx(np.outer(np.arange(-2, 3) / 2**0.5, [1, 0, 0]))
    variance_row = PrincipalComponents.fit(df, ["z"]).explained_variance(spark).first()
    assert tuple(variance_row) == (1, 0, None, None, None)


@pytest.mark.parametrize("starts", [RestartConfig(5), RestartConfig(5, batch_rows=100)])
def test_kmeans_finds_small_outlier_cluster(spark, starts):
    rng = np.random.default_rng(3)
    centroids = np.repeat([[0, 0, 0], [5, 0, 0], [0, 900, 0]], [4000, 2000, 3], axis=0)
    points = 1e6 + rng.normal(size=centroids.shape) + centroids
    df = create_points_df(spark, points)
    model = KMeans.fit(df, FEATURE_COLUMNS, ["id"], 3, starts)
    assert model.inertia == pytest.approx(brute.inertia(points, model.centres))
    assert model.inertia <= 1.001 * brute.best_inertia(points, 3)
    repartitioned_model = KMeans.fit(
        materialize(df.repartition(5)), FEATURE_COLUMNS, ["id"], 3, starts
    )
    assert np.array(repartitioned_model.centres) == pytest.approx(
        np.array(model.centres), abs=1e-6
    )


def test_kmeans_on_large_input_matches_best_converged_reference_run(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(20_000, 3)) * [1, 2, 0.5] + 3 * rng.integers(
        0, 2, (20_000, 3)
    )
    for model in KMeans.sweep(
        create_points_df(spark, points),
        FEATURE_COLUMNS,
        ["id"],
        [2, 4, 7],
        RestartConfig(10),
    ):
        centroids = np.array(model.centres)
        assignments = brute.pairwise_distances(centroids, points).argmin(axis=0)
        assert model.inertia <= 1.02 * brute.best_inertia(
            points, len(centroids), starts=3
        )
        assert all(
            np.linalg.norm(points[assignments == i].mean(axis=0) - centroid) < 0.05
            for i, centroid in enumerate(centroids)
        )


@pytest.mark.parametrize("starts", [RestartConfig(2), RestartConfig(2, batch_rows=20)])
def test_kmeans_has_no_more_centroids_than_distinct_points(spark, starts):
    df = create_points_df(spark, [[0, 0, 0]] * 500 + [[9, 0, 0]] * 500 + [[4, 0, 0]])
    models = KMeans.sweep(df, FEATURE_COLUMNS, ["id"], range(1, 6), starts)
    assert [len(model.centres) for model in models] == [1, 2, 3] and models[
        -1
    ].inertia == 0
    assert KMeans.fit(df.limit(0), FEATURE_COLUMNS, ["id"], 3, starts).centres == []
