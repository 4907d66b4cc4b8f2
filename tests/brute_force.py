"""Brute-force NumPy reference implementations of the models, sharing no code with the library."""

import hashlib
import math
from typing import NamedTuple

import numpy as np

from tests.support import run_sql


class Rows(NamedTuple):
    """Keys, feature vectors and binary labels, sorted by key."""

    keys: np.ndarray
    points: np.ndarray
    labels: np.ndarray

    def where(self, selector) -> "Rows":
        return Rows(*(array[selector] for array in self))


def load(data_dir, query, key, features, label) -> tuple[Rows, np.ndarray]:
    """Run a query and return its rows and their `is_test` mask."""
    table = run_sql(data_dir, f"FROM ({query}) ORDER BY {', '.join(key)}").to_pandas()
    rows = Rows(
        table[key].to_numpy(),
        table[features].to_numpy(float),
        table[label].to_numpy(int),
    )
    return rows, table["is_test"].to_numpy(bool)


def validation_splits(rows: Rows, seed: int):
    """Yield the validation indices and shuffled training indices for each of ten splits."""
    for split in range(10):
        digests = [
            hashlib.md5(":".join(map(str, (seed, split, *key))).encode()).hexdigest()
            for key in rows.keys
        ]
        yield np.split(np.argsort(digests), [math.ceil(len(digests) / 4)])


def pairwise_distances(points, other_points, p=2):
    return np.array(
        [np.linalg.norm(other_points - point, ord=p, axis=1) for point in points]
    )


def find_nearest_neighbors(points, train_points, k, p=2):
    """Return the indices and rounded distances of the k nearest training points, breaking ties by lowest index."""
    distances = pairwise_distances(points, train_points, p).round(9)
    neighbor_indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return neighbor_indices, np.take_along_axis(distances, neighbor_indices, axis=1)


def predict_by_vote(labels, distances, weights="uniform"):
    predictions = []
    for neighbor_labels, neighbor_distances in zip(labels, distances):
        vote_weights = np.ones(len(neighbor_distances))
        if weights == "distance":
            vote_weights = (
                1 / neighbor_distances
                if neighbor_distances.all()
                else 1.0 * (neighbor_distances == 0)
            )
        predictions.append(
            vote_weights[neighbor_labels == 1].sum()
            - vote_weights[neighbor_labels == 0].sum()
            > 1e-9
        )
    return np.array(predictions)


def predict_knn(train: Rows, points, k=9, p=2, weights="uniform"):
    neighbor_indices, distances = find_nearest_neighbors(points, train.points, k, p)
    return predict_by_vote(train.labels[neighbor_indices], distances, weights)


def predict_naive_bayes(train: Rows, points):
    scores = np.full((2, len(points)), -np.inf)
    for label in np.unique(train.labels):
        class_points = train.points[train.labels == label]
        variance = class_points.var(axis=0) + 1e-9 * (
            train.points.var(axis=0).max() or 1
        )
        deviance = (
            np.log(variance) + (points - class_points.mean(axis=0)) ** 2 / variance
        )
        scores[label] = np.log(len(class_points)) - deviance.sum(axis=1) / 2
    return scores[1] > scores[0]


def _sample_weights(labels, params):
    return params.c * (
        len(labels) / (2 * np.bincount(labels))[labels]
        if params.class_weight == "balanced"
        else 1.0
    )


def logistic_objective(train: Rows, params, coefs):
    margins = (2 * train.labels - 1) * (coefs[0] + train.points @ coefs[1:])
    penalty = (
        np.abs(coefs[1:]).sum()
        if params.penalty == "lasso"
        else (coefs[1:] ** 2).sum() / 2
    )
    return (
        _sample_weights(train.labels, params) * np.logaddexp(0, -margins)
    ).sum() + penalty


def fit_logistic_regression(train: Rows, params):
    """Fit the intercept and coefficients by iteratively reweighted least squares with coordinate descent."""
    means = train.points.mean(axis=0)
    design = np.column_stack([np.ones(len(train.labels)), train.points - means])
    weights = _sample_weights(train.labels, params)
    coefs = np.zeros(design.shape[1])
    for _ in range(60):
        probabilities = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (weights * probabilities * (1 - probabilities)) @ design
        rhs = hessian @ coefs + design.T @ (weights * (train.labels - probabilities))
        prev_outer_coefs = coefs.copy()
        for _ in range(150):
            prev_inner_coefs = coefs.copy()
            for j in np.flatnonzero(np.diag(hessian) > 1e-12):
                partial_residual = (
                    rhs[j] - hessian[j] @ coefs + hessian[j, j] * coefs[j]
                )
                if j and params.penalty == "lasso":
                    partial_residual = math.copysign(
                        max(abs(partial_residual) - 1, 0), partial_residual
                    )
                coefs[j] = partial_residual / (
                    hessian[j, j] + (j > 0 and params.penalty == "ridge")
                )
            if np.abs(coefs - prev_inner_coefs).max() < 1e-12:
                break
        if np.abs(coefs - prev_outer_coefs).max() < 1e-9:
            break
    return np.append(coefs[0] - coefs[1:] @ means, coefs[1:])


def predict_probabilities(coefs, points):
    return (1 + np.tanh((coefs[0] + points @ coefs[1:]) / 2)) / 2


def fit_predict_forest(train: Rows, points, trees=40, max_depth=30, min_leaf_rows=1):
    """Fit a standard random forest and return its predicted probabilities and feature importances.

    Uses exact split thresholds and a random number generator independent of the library's.
    """
    rng = np.random.default_rng(0)
    n_features = train.points.shape[1]
    probabilities = np.zeros(len(points))
    importances = np.zeros(n_features)

    def weighted_gini(n_positive, n_rows):
        return 2 * n_positive * (n_rows - n_positive) / n_rows

    def grow_tree(train_indices, query_indices, depth, gains):
        x = train.points[train_indices]
        y = train.labels[train_indices]
        best_split = None
        if depth < max_depth and 0 < y.sum() < len(y):
            for feature in rng.permutation(np.flatnonzero(np.ptp(x, axis=0)))[
                : int(n_features**0.5)
            ]:
                order = np.argsort(x[:, feature])
                values = x[order, feature]
                left_positives = y[order].cumsum()[:-1]
                left_sizes = np.arange(1, len(y))
                split_impurity = weighted_gini(
                    left_positives, left_sizes
                ) + weighted_gini(y.sum() - left_positives, len(y) - left_sizes)
                split_impurity[
                    (values[1:] == values[:-1])
                    | (np.minimum(left_sizes, len(y) - left_sizes) < min_leaf_rows)
                ] = np.inf
                if split_impurity.min() < (best_split[0] if best_split else np.inf):
                    best_split = (
                        split_impurity.min(),
                        feature,
                        values[split_impurity.argmin() :][:2].mean(),
                    )
        if best_split is None:
            probabilities[query_indices] += y.mean() / trees
            return
        split_impurity, feature, threshold = best_split
        gains[feature] += weighted_gini(y.sum(), len(y)) - split_impurity
        for compare in (np.less_equal, np.greater):
            masks = compare(x[:, feature], threshold), compare(
                points[query_indices, feature], threshold
            )
            grow_tree(
                train_indices[masks[0]], query_indices[masks[1]], depth + 1, gains
            )

    for _ in range(trees):
        gains = np.zeros(n_features)
        grow_tree(
            rng.integers(len(train.labels), size=len(train.labels)),
            np.arange(len(points)),
            0,
            gains,
        )
        importances += gains / (gains.sum() or 1) / trees
    return probabilities, importances


def inertia(points, centroids):
    return (pairwise_distances(np.array(centroids), points).min(axis=0) ** 2).sum()


def best_inertia(points, k, starts=10):
    """Run Lloyd's algorithm to convergence from `starts` k-means++ initializations and return the lowest inertia."""
    rng, inertias = np.random.default_rng(5), []
    for _ in range(starts):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < k:
            squared_distances = pairwise_distances(centroids, points).min(axis=0) ** 2
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=squared_distances / squared_distances.sum()
                        )
                    ],
                ]
            )
        assignments = None
        while not np.array_equal(
            assignments,
            assignments := pairwise_distances(centroids, points).argmin(axis=0),
        ):
            centroids = np.array(
                [points[assignments == c].mean(axis=0) for c in np.unique(assignments)]
            )
        inertias.append(inertia(points, centroids))
    return min(inertias)


def silhouette_scores(points, clusters):
    scores = []
    for distances, cluster in zip(pairwise_distances(points, points), clusters):
        intra_distances = distances[clusters == cluster]
        inter_means = [
            distances[clusters == other].mean() for other in set(clusters) - {cluster}
        ]
        a, b = (
            (intra_distances.sum() / (len(intra_distances) - 1), min(inter_means))
            if len(intra_distances) > 1 and inter_means
            else (0, 0)
        )
        scores.append((b - a) / max(a, b) if a or b else 0.0)
    return np.array(scores)


def pca_whiten(train_points, points):
    """Fit PCA on `train_points` and return the whitened projection of `points` and the variance of each component."""
    mean = train_points.mean(axis=0)
    _, singular_values, components = np.linalg.svd(
        train_points - mean, full_matrices=False
    )
    components *= np.sign(
        components[np.arange(len(components)), np.abs(components).argmax(axis=1)]
    )[:, None]
    variances = singular_values**2 / len(train_points)
    return (points - mean) @ components.T / np.sqrt(variances), variances


def confusion_counts(labels, predictions):
    cases = (1, 1), (1, 0), (0, 1), (0, 0)
    return tuple(
        int(((predictions == prediction) & (labels == label)).sum())
        for prediction, label in cases
    )


def score(metric, labels, predictions):
    tp, fp, fn, tn = confusion_counts(labels, predictions)
    fractions = {
        "accuracy": (tp + tn, len(labels)),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    numerator, denominator = fractions[metric]
    return numerator / denominator if denominator else 0.0
