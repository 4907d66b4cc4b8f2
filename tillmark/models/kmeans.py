"""k-means that shares scans across multiple restarts and values of k.

MLlib would fit each restart of each k separately, at about twenty scans each. Here all runs share every scan:
first to sample each restart's next k-means++ seed, then to apply one Lloyd iteration to each unconverged run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, broadcast, expr, lit, min_by, xxhash64

from tillmark.functions.numbers import percent
from tillmark.functions.sql import (
    double_literal,
    alias_expressions,
    quoted,
    double_array,
)
from tillmark.models.coreset import sample_coresets, squared_distance
from tillmark.models.scaling import Scaler
from tillmark.operators.blocks import to_matrix, iter_row_slices, sum_over_batches
from tillmark.runtime import create_local_df

MAX_STEPS = 1000
# A run has converged when no centre would move by more than this fraction of the within-cluster standard deviation.
TOLERANCE = 0.02
# Tolerances relative to the squared norms: distances this close may be tied, and an inertia this small is imprecise.
NEAR_TIE, CANCELLED = 1e-12, 1e-4
CACHED_ROWS = 2048

# Centres paired with their `cluster_sums`.
Run = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RestartConfig:
    """Restart settings. By default, each of the `count` runs is initialized and fitted to convergence on all rows.

    If `batch_rows` is set, runs train on a weighted sample of about that size instead, which suits a large number of
    restarts. They are still compared on all rows, and the best is then fitted to convergence on all rows.
    """

    count: int
    seed: int = 0
    batch_rows: int | None = None


@dataclass(frozen=True)
class KMeans:
    """Fitted centres and their training inertia. Centres are sorted ascending to keep cluster IDs stable on reruns."""

    features: Sequence[str]
    centres: Sequence[Sequence[float]]
    inertia: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        key: Sequence[str],
        k: int,
        starts: RestartConfig,
    ) -> KMeans:
        """Return the best model across restarts. It has fewer than k centres only with fewer than k distinct points."""
        models = _fit_all(df, features, key, [k], starts)
        return models[0] if models else cls(list(features), [], 0.0)

    @classmethod
    def sweep(
        cls,
        df: DataFrame,
        features: Sequence[str],
        key: Sequence[str],
        k_values: Sequence[int],
        starts: RestartConfig,
    ) -> list[KMeans]:
        """Fit one model for each k that does not exceed the number of distinct points."""
        return [
            model
            for model in _fit_all(df, features, key, k_values, starts)
            if len(model.centres) in k_values
        ]

    def transform(self, df: DataFrame, name: str) -> DataFrame:
        """Add the nearest centre's zero-based index as `name` (lowest on ties) and the `squared_distance` to it."""
        distances = ", ".join(
            squared_distance(self.features, centre) for centre in self.centres
        ) or double_literal(0)
        assignment_columns = {
            name: expr("int(array_position(_distances, array_min(_distances)) - 1)"),
            "squared_distance": array_min("_distances"),
        }
        return (
            df.withColumn("_distances", expr(f"array({distances})"))
            .withColumns(assignment_columns)
            .drop("_distances")
        )

    def profile(
        self, assigned_df: DataFrame, name: str, label: str, scaler: Scaler
    ) -> DataFrame:
        """Summarize each cluster: `members`, `positives`, `positive_pct`, `inertia` and its centre in original units."""
        schema = ", ".join(
            [
                f"{quoted(name)} int",
                *(f"{quoted(feature)} double" for feature in scaler.features),
            ]
        )
        rows = (
            (cluster_id, *scaler.restore(centre))
            for cluster_id, centre in enumerate(self.centres)
        )
        count_exprs = {
            "members": "count(1)",
            "positives": f"count_if(boolean({quoted(label)}))",
        }
        clusters = assigned_df.groupBy(name).agg(
            *alias_expressions({**count_exprs, "inertia": "sum(squared_distance)"})
        )
        summary_df = clusters.select(
            name,
            *count_exprs,
            percent("positives", "members").alias("positive_pct"),
            "inertia",
        )
        return summary_df.join(
            broadcast(create_local_df(assigned_df.sparkSession, rows, schema)), name
        )


def elbow_table(
    df: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    k_values: Sequence[int],
    starts: RestartConfig,
) -> DataFrame:
    """Return `k`, `inertia` and `centres` for each number of clusters."""
    rows = (
        (len(m.centres), m.inertia, m.centres)
        for m in KMeans.sweep(df, features, key, k_values, starts)
    )
    return create_local_df(
        df.sparkSession, rows, "k int, inertia double, centres array<array<double>>"
    )


def cluster_sums(
    df: DataFrame, features: Sequence[str], candidates: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute the row count, inertia and summed offsets per centre, for multiple sets of centres in one scan."""
    return _cluster_sums(
        df.selectExpr(f"{double_array(features)} AS point"), candidates
    )


def _cluster_sums(
    points: DataFrame, candidates: Sequence[np.ndarray]
) -> list[np.ndarray]:
    sizes = [len(centres) for centres in candidates]
    sums = sum_over_batches(
        points,
        partial(_batch_sums, candidates),
        (sum(sizes), candidates[0].shape[1] + 2),
    )
    return np.split(sums, np.cumsum(sizes)[:-1])


def _fit_all(
    df: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    k_values: Sequence[int],
    starts: RestartConfig,
) -> list[KMeans]:
    compute_sums = partial(
        _cluster_sums, df.selectExpr(f"{double_array(features)} AS point")
    )
    if starts.batch_rows is None:
        candidates = _init_seeds_from_all_rows(df, features, key, k_values, starts)
    elif candidates := _fit_centres_on_coreset(df, features, key, k_values, starts):
        candidates = [
            centres
            for centres, _ in _select_best_per_k(
                zip(candidates, compute_sums(candidates))
            )
        ]
    best = _select_best_per_k(_run_lloyd(candidates, compute_sums))
    return [
        KMeans(list(features), _sort_centres(centres).tolist(), float(sums[:, 1].sum()))
        for centres, sums in best
    ]


def _run_lloyd(candidates: list[np.ndarray], compute_sums: Callable) -> Iterator[Run]:
    """Run Lloyd iterations for all candidates together, yielding each as it converges."""
    for _ in range(MAX_STEPS):
        if not candidates:
            return
        runs = zip(candidates, compute_sums(candidates))
        candidates = []
        for centres, sums in runs:
            if (new_centres := _lloyd_step(centres, sums)) is None:
                yield centres, sums
            else:
                candidates.append(new_centres)
    if candidates:
        raise ArithmeticError(
            f"{len(candidates)} k-means runs have not converged after {MAX_STEPS} steps"
        )


def _select_best_per_k(runs: Iterable[Run]) -> list[Run]:
    """Return the lowest-inertia run for each k in ascending order, always preferring runs with no empty clusters."""
    ranked = sorted(
        runs, key=lambda run: (len(run[0]), not run[1][:, 0].all(), run[1][:, 1].sum())
    )
    return [next(group) for _, group in groupby(ranked, key=lambda run: len(run[0]))]


def _init_seeds_from_all_rows(
    df: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    k_values: Sequence[int],
    starts: RestartConfig,
) -> list[np.ndarray]:
    """Run k-means++: each scan samples every restart's next seed, weighted by squared distance to its nearest seed.

    Each k uses the first k seeds of a restart. Sampling stops early once every row coincides with a seed.
    """
    draws = f"transform(sequence(1, {starts.count}), start -> xxhash64(_row, start))"
    seeds = np.empty((starts.count, 0, len(features)))
    for step in range(max(k_values)):
        rows = df.withColumn("_row", xxhash64(lit(starts.seed), lit(step), *key))
        rows = rows.selectExpr(
            f"{double_array(features)} AS point", f"{draws} AS draws"
        )
        candidates = rows.mapInArrow(
            partial(_sample_next_seeds, seeds),
            "start long, time double, point array<double>",
        )
        next_seeds = sorted(
            candidates.groupBy("start").agg(min_by("point", "time")).collect()
        )
        if not next_seeds:
            break
        seeds = np.concatenate(
            [seeds, np.array([[point] for _, point in next_seeds])], axis=1
        )
    sizes = {min(k, seeds.shape[1]) for k in k_values} - {0}
    return [
        run_seeds[:k]
        for k in sorted(sizes)
        for run_seeds in (seeds if k > 1 else seeds[:1])
    ]


def _sample_next_seeds(
    seeds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample one row per batch and restart by taking the smallest exponential variate, with row weight as the rate."""
    for batch in filter(len, batches):
        points = to_matrix(batch, "point", seeds.shape[2])
        times = -np.log(
            (to_matrix(batch, "draws", len(seeds)).T.view(np.uint64) + 0.5) / 2.0**64
        )
        for restart, run_seeds in enumerate(seeds):
            distances = (
                np.einsum("ij,ij->i", offsets, offsets)
                for offsets in (points - seed for seed in run_seeds)
            )
            with np.errstate(divide="ignore"):
                times[restart] /= reduce(np.minimum, distances) if len(run_seeds) else 1
        samples = {
            "start": range(len(seeds)),
            "time": times.min(axis=1),
            "point": list(points[times.argmin(axis=1)]),
        }
        yield pa.record_batch(samples).filter(np.isfinite(samples["time"]))


def _fit_centres_on_coreset(
    df: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    k_values: Sequence[int],
    starts: RestartConfig,
) -> list[np.ndarray]:
    """Fit all restarts on a coreset and deduplicate the results, capping k at the number of distinct points."""
    coreset = sample_coresets(df, features, key, starts.batch_rows, starts.seed).get(0)
    if coreset is None:
        return []
    points, weights = coreset.points, coreset.weights
    if len(np.unique(points, axis=0)) < max(k_values):
        extra_points = (
            df.selectExpr(f"{double_array(features)} AS point")
            .distinct()
            .orderBy("point")
            .limit(max(k_values))
            .toArrow()
        )
        points = np.vstack([points, to_matrix(extra_points, "point", len(features))])
        weights = np.append(weights, np.ones(extra_points.num_rows))
    points, inverse_indices = np.unique(points, axis=0, return_inverse=True)
    weights = np.bincount(inverse_indices, weights)

    k_values = sorted({min(k, len(points)) for k in k_values})
    runs = [
        (k, starts.seed, restart)
        for restart in range(starts.count)
        for k in k_values
        if k > 1
    ]
    spark = df.sparkSession
    run_ids = spark.range(
        len(runs),
        numPartitions=max(1, min(len(runs), spark.sparkContext.defaultParallelism)),
    )
    results = run_ids.mapInArrow(
        partial(_run_starts, points, weights, runs), "centres array<double>"
    ).collect()
    solutions = (np.reshape(row.centres, (-1, len(features))) for row in results)
    unique_solutions = {
        centres.astype(np.float32).tobytes(): centres for centres in solutions
    }
    return [coreset.mean[None]] * (1 in k_values) + list(unique_solutions.values())


def _run_starts(
    points: np.ndarray,
    weights: np.ndarray,
    runs: list[tuple],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fit this partition's `runs` to convergence on the coreset. Each run is a (k, seed, restart index) tuple."""
    task_runs = (
        runs[run_id] for batch in batches for run_id in batch["id"].to_pylist()
    )
    seeds = [
        _greedy_kmeans_plus_plus(points, weights, run[0], np.random.default_rng(run))
        for run in task_runs
    ]
    for centres, _ in _run_lloyd(
        seeds,
        lambda candidates: [_nearest_sums(points, weights, c) for c in candidates],
    ):
        yield pa.record_batch({"centres": [_sort_centres(centres).ravel()]})


def _greedy_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: sample a few points by squared distance to the seeds and keep the one minimizing inertia."""
    seed_indices = []
    min_distances = np.inf
    sampling_weights = weights
    for _ in range(k):
        candidates = rng.choice(
            len(points),
            2 + int(np.log(k)) if seed_indices else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        offsets = points - points[candidates, None]
        distances = np.minimum(
            min_distances, np.einsum("cij,cij->ci", offsets, offsets)
        )
        best = np.argmin(distances @ weights)
        seed_indices.append(candidates[best])
        min_distances = distances[best]
        sampling_weights = distances[best] * weights
    return points[seed_indices]


def _batch_sums(candidates: Sequence[np.ndarray], batch: pa.RecordBatch) -> np.ndarray:
    """Compute a batch's `cluster_sums` for all candidates, using two matrix products each.

    The first product derives squared distances from the rows' moments, and the second sums the moments per cluster.
    Falls back to `_nearest_sums` where rounding error could matter: on ties or in very tight clusters.
    """
    points = to_matrix(batch, "point", candidates[0].shape[1])
    centres = np.vstack(candidates)
    origin = points.mean(axis=0)
    boundaries = np.cumsum([0, *map(len, candidates)])
    centred_points = points - origin
    centres = centres - origin
    moments = np.column_stack(
        [np.ones(len(centred_points)), (centred_points**2).sum(axis=1), centred_points]
    )
    factors = np.column_stack(
        [(centres**2).sum(axis=1), np.ones(len(centres)), -2 * centres]
    )
    margins = NEAR_TIE * (moments[:, 1] + factors[:, 0].max())
    sums = np.zeros(factors.shape)
    candidate_spans = [slice(*bounds) for bounds in pairwise(boundaries.tolist())]
    for chunk in iter_row_slices(len(points), 1, CACHED_ROWS):
        rows = moments[chunk]
        columns = np.ascontiguousarray(moments[chunk].T)
        margin = margins[chunk]
        for span in candidate_spans:
            distances = factors[span] @ columns
            sums[span] += (
                np.less_equal(distances, distances.min(axis=0) + margin, out=distances)
                @ rows
            )

    result = np.column_stack(
        [sums[:, 0], (sums * factors).sum(axis=1), sums[:, 2:] - sums[:, :1] * centres]
    )
    for span, candidate in zip(candidate_spans, candidates):
        if (
            sums[span, 0].sum() != len(points)
            or result[span, 1].sum() <= CANCELLED * sums[span, 1].sum()
        ):
            result[span] = _nearest_sums(points, np.ones(len(points)), candidate)
    return result


def _nearest_sums(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Compute weighted `cluster_sums`, measuring from the first centre to avoid cancellation on large offsets."""
    shifted = centres - centres[0]
    bias = (shifted**2).sum(axis=1) / 2 + shifted @ centres[0]
    sums = np.zeros((len(centres), centres.shape[1] + 2))
    for chunk in iter_row_slices(len(points), len(centres)):
        nearest = np.argmax(points[chunk] @ shifted.T - bias, axis=1)
        offsets = points[chunk] - centres[nearest]
        member_weights = (nearest == np.arange(len(centres))[:, None]) * weights[chunk]
        sq_distances = np.einsum("ij,ij->i", offsets, offsets)
        sums += np.column_stack(
            [
                member_weights.sum(axis=1),
                member_weights @ sq_distances,
                member_weights @ offsets,
            ]
        )
    return sums


def _lloyd_step(centres: np.ndarray, sums: np.ndarray) -> np.ndarray | None:
    """Return the centres updated to their cluster means, or None if they have converged."""
    shifts = sums[:, 2:] / np.maximum(sums[:, :1], 1)
    variance = sums[:, 1].sum() / sums[:, 0].sum() / centres.shape[1]
    return (
        centres + shifts
        if (shifts**2).sum(axis=1).max() > TOLERANCE**2 * variance
        else None
    )


def _sort_centres(centres: np.ndarray) -> np.ndarray:
    return centres[np.lexsort(centres.round(9).T[::-1])]
