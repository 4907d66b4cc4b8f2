import numpy as np
import pyarrow as pa
import pytest

from tillmark.models import kmeans

RNG = np.random.default_rng(0)
SCATTERED_POINTS = RNG.normal(size=(5000, 4)) + 100
TIED_POINTS = RNG.integers(0, 3, (500, 4)).astype(float)
TIGHT_CLUSTERS = RNG.normal(size=(500, 4)) * 1e-3 + 1e6 * (np.arange(500) % 2)[:, None]


def compute_reference_sums(points, centroid_sets):
    return np.vstack(
        [
            kmeans._nearest_sums(points, np.ones(len(points)), centroids)
            for centroids in centroid_sets
        ]
    )


def compute_batched_sums(points, centroid_sets):
    return kmeans._batch_sums(centroid_sets, pa.record_batch({"point": list(points)}))


def test_batched_sums_use_only_moments_for_well_conditioned_points(monkeypatch):
    centroid_sets = [SCATTERED_POINTS[:k] for k in (1, 2, 29)]
    expected = compute_reference_sums(SCATTERED_POINTS, centroid_sets)
    monkeypatch.delattr(kmeans, "_nearest_sums")
    np.testing.assert_allclose(
        compute_batched_sums(SCATTERED_POINTS, centroid_sets),
        expected,
        rtol=1e-10,
        atol=1e-10,
    )


@pytest.mark.parametrize("points", [TIED_POINTS, TIGHT_CLUSTERS, np.ones((9, 4))])
def test_batched_sums_match_reference_for_ties_and_tight_clusters(points):
    centroid_sets = [points[:k] for k in (1, 2, 7)]
    np.testing.assert_allclose(
        compute_batched_sums(points, centroid_sets),
        compute_reference_sums(points, centroid_sets),
        rtol=1e-10,
        atol=1e-10,
    )
