"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. `ridge` is the L2 penalty on leaf values; each feature gets at most `bins` quantile bins."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_leaf_rows: int = 3
    bins: int = 128


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. The children of node i are 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorized over samples and trees, one level per step."""
        n_trees, n_internal_nodes = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return sigmoid(
            self.base + self.leaves[tree, node - n_internal_nodes].sum(axis=1)
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit an ensemble by minimizing log loss, one Newton step per tree. With no training data, it predicts 0.5."""
    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.array(
        [edges.searchsorted(column) for edges, column in zip(bin_edges, samples.T)]
    )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), base_margin)
    trees = []
    for _ in range(params.trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        features, split_bins, leaf_ids = _grow_tree(binned, residuals, hessians, params)
        residual_sum, hessian_sum = (
            np.bincount(leaf_ids, weights, 2**params.depth)
            for weights in (residuals, hessians)
        )
        leaf_values = params.learning_rate * residual_sum / (hessian_sum + params.ridge)
        margins += leaf_values[leaf_ids]
        trees.append((features, bin_edges[features, split_bins], leaf_values))
    return BoostedTrees(base_margin, *map(np.array, zip(*trees)))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each bin's upper edge, the midpoint of two adjacent observed values. Unused bins end at infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    first_bin = (np.cumsum(counts) - counts) * n_bins // max(len(values), 1)
    cuts = np.flatnonzero(np.diff(first_bin))
    return np.concatenate(
        [(distinct[cuts] + distinct[cuts + 1]) / 2, np.full(n_bins - len(cuts), np.inf)]
    )


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise. Return each node's split feature and last left-side bin, and each sample's leaf."""
    row = np.arange(len(residuals))
    node = np.zeros_like(row)
    features = []
    split_bins = []
    for level in range(params.depth):
        histogram_indices = node * params.bins + binned
        histograms = [
            [
                np.bincount(indices, weights, params.bins << level)
                for indices in histogram_indices
            ]
            for weights in (residuals, hessians, None)
        ]
        left_sums = (
            np.array(histograms, float)
            .reshape(3, len(binned), -1, params.bins)
            .swapaxes(1, 2)
            .cumsum(axis=-1)
        )
        feature, split_bin = _find_best_splits(left_sums, params)
        node = 2 * node + (binned[feature[node], row] > split_bin[node])
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), node


def _find_best_splits(
    left_sums: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin of the highest-gain split for each node.

    `left_sums` holds cumulative residuals, hessians and row counts, indexed by node, feature and bin.
    """

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.ridge)

    totals = left_sums[..., -1:]
    right_sums = totals - left_sums
    is_valid = np.minimum(left_sums[2], right_sums[2]) >= params.min_leaf_rows
    gains = np.where(
        is_valid, score(left_sums) + score(right_sums) - score(totals), 0
    ).reshape(left_sums.shape[1], -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, params.bins - 1)
