"""Task-local training and traversal of classification trees.

Node n has children 2n and 2n + 1; the root is 1. A split depends only on the tree, the node and integer statistics
of the node's rows. It is therefore the same whether it is computed from those rows or from their histogram.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BINS = 256
# A row's weight-label code is 2 * bootstrap weight + label. `WEIGHT_LABEL_STATS` maps it to the three node statistics.
WEIGHT_LABEL_BITS = 5
NUM_WEIGHT_LABEL_CODES = 1 << WEIGHT_LABEL_BITS
WEIGHT_LABEL_STATS = np.array(
    [(1, code // 2, code // 2 * (code % 2)) for code in range(NUM_WEIGHT_LABEL_CODES)]
).T
LEAF = -1
NODE_SCHEMA = "tree long, node long, feature long, last_bin long, threshold double, probability double, gain double"


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of up to `BINS` quantile bins, midway between observed values; inf for unused bins."""
    distinct, counts = np.unique(values, return_counts=True)
    first_bin = (
        (np.cumsum(counts) - counts) * BINS // len(values)
        if len(distinct) > BINS
        else range(len(distinct))
    )
    cuts = np.flatnonzero(np.diff(first_bin))
    return np.concatenate(
        [distinct[cuts] / 2 + distinct[cuts + 1] / 2, np.full(BINS - len(cuts), np.inf)]
    )


@dataclass(frozen=True)
class TreeBuilder:
    """Builds trees by splitting on Gini impurity. `edges` has one row of `bin_edges` per feature.

    Node statistics are always a triple: row count, total bootstrap weight, and weight of the rows with label 1.
    """

    edges: np.ndarray
    seed: int
    max_depth: int
    min_leaf_rows: int

    def histogram(
        self, tree: int, node: int, bins: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Compute a statistics x features x bins histogram of the candidate features for a subset of a node's rows.

        The candidates are the first non-constant features in the node's random order. A feature that varies in this
        subset also varies in the node, so once enough are found, later ones cannot be candidates and are left at 0.
        """
        num_features = len(self.edges)
        hist = np.zeros((3, num_features, BINS), int)
        offsets = codes.astype(int) * BINS
        num_non_constant = 0
        code_stats = WEIGHT_LABEL_STATS[:, : int(codes.max(initial=0)) + 1].astype(
            float
        )
        for feature in np.argsort(self._draws(tree, np.array([node]))[0]):
            counts = np.bincount(
                offsets + bins[:, feature], minlength=code_stats.shape[1] * BINS
            )
            hist[:, feature] = code_stats @ counts.reshape(-1, BINS)
            num_non_constant += np.count_nonzero(hist[0, feature]) > 1
            if num_non_constant == math.isqrt(num_features):
                break
        return hist

    def split_node(self, tree: int, node: int, hist: np.ndarray) -> pa.Table:
        """Build a single node from the sum of the partial `histogram` results for its rows."""
        nodes = np.array([node])
        candidates = self._features_to_try(
            tree, nodes, np.count_nonzero(hist[0], axis=1)[None] > 1
        )
        candidate_hist = hist[:, candidates[0]].reshape(3, -1)
        cells = np.flatnonzero(candidate_hist[0])
        totals = hist[:, candidates[0, 0]].sum(axis=1, keepdims=True)
        level = self._leaves(tree, nodes, totals)
        if self._may_split(nodes, totals)[0]:
            self._split(
                level,
                np.arange(1),
                totals,
                candidates,
                cells,
                candidate_hist[:, cells].cumsum(axis=1),
            )
        return pa.table(level)

    def grow_subtree(
        self, tree: int, root: int, bins: np.ndarray, codes: np.ndarray
    ) -> pa.Table:
        """Grow the subtree at `root` level by level. `rows` always holds the active nodes' rows, grouped by node."""
        packed_bins = np.ascontiguousarray(
            np.pad(bins, ((0, 0), (0, -bins.shape[1] % 8)))
        ).view(np.uint64)
        nodes = np.array([root])
        totals = (
            WEIGHT_LABEL_STATS
            @ np.bincount(codes, minlength=NUM_WEIGHT_LABEL_CODES)[:, None]
        )
        levels = [self._leaves(tree, nodes, totals)]
        is_active = self._may_split(nodes, totals)
        rows = np.arange(len(bins))
        while is_active.any():
            node_idx, nodes, totals = (
                np.flatnonzero(is_active),
                nodes[is_active],
                totals[:, is_active],
            )
            counts, offsets = totals[0], rows * bins.shape[1]
            candidates = self._features_to_try(
                tree,
                nodes,
                _find_non_constant_features(packed_bins.take(rows, axis=0), counts)[
                    :, : bins.shape[1]
                ],
            )
            candidate_bins = [
                bins.take(offsets + feature.repeat(counts)) for feature in candidates.T
            ]
            cells, cum_stats = _compute_cumulative_sums(
                candidate_bins, codes.take(rows), counts
            )
            split_idx, left_stats = self._split(
                levels[-1], node_idx, totals, candidates, cells, cum_stats
            )

            feature, last_bin = (
                levels[-1][name][node_idx] for name in ("feature", "last_bin")
            )
            goes_right = bins.take(offsets + feature.repeat(counts)) > last_bin.astype(
                np.uint8
            ).repeat(counts)
            nodes = np.concatenate([2 * nodes[split_idx], 2 * nodes[split_idx] + 1])
            totals = np.hstack([left_stats, totals[:, split_idx] - left_stats])
            levels.append(self._leaves(tree, nodes, totals))
            is_active = self._may_split(nodes, totals)
            child_is_active = np.zeros((2, len(counts)), bool)
            child_is_active[:, split_idx] = is_active.reshape(2, -1)
            branches = zip((~goes_right, goes_right), child_is_active)
            rows = np.concatenate(
                [
                    rows.compress(in_branch & active.repeat(counts))
                    for in_branch, active in branches
                ]
            )
        return pa.table(
            {
                name: np.concatenate([level[name] for level in levels])
                for name in levels[0]
            }
        )

    def _features_to_try(
        self, tree: int, nodes: np.ndarray, is_non_constant: np.ndarray
    ) -> np.ndarray:
        """Sample sqrt(number of features) candidates per node by hash, with non-constant features first."""
        return np.argsort(self._draws(tree, nodes) - 2 * is_non_constant, axis=1)[
            :, : math.isqrt(len(self.edges))
        ]

    def _draws(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        """Return a deterministic pseudorandom number between 0 and 1 for each node and feature."""
        hashes = _murmur3_finalize(
            _murmur3_finalize(np.array([self.seed << 32 | tree], np.uint64))
            + nodes.astype(np.uint64)
        )
        return (
            _murmur3_finalize(
                hashes[:, None] + np.arange(len(self.edges), dtype=np.uint64)
            )
            / 2.0**64
        )

    def _may_split(self, nodes: np.ndarray, totals: np.ndarray) -> np.ndarray:
        is_impure = (totals[2] > 0) & (totals[2] < totals[1])
        return (
            is_impure
            & (nodes < 1 << self.max_depth)
            & (totals[0] >= 2 * self.min_leaf_rows)
        )

    def _leaves(
        self, tree: int, nodes: np.ndarray, totals: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the `NODE_SCHEMA` columns for `nodes`, initialized as leaves."""
        return {
            "tree": np.full(len(nodes), tree),
            "node": nodes,
            "feature": np.full(len(nodes), LEAF),
            "last_bin": np.zeros(len(nodes), int),
            "threshold": np.full(len(nodes), self.edges[LEAF, 0]),
            "probability": totals[2] / totals[1],
            "gain": np.zeros(len(nodes)),
        }

    def _split(
        self, level, node_idx, totals, candidates, cells, cum_stats
    ) -> tuple[np.ndarray, np.ndarray]:
        """Write the best split of each node at `node_idx` into `level`.

        Returns the indices of the nodes that were split and their left-child statistics. `cells` is sorted, and each
        entry encodes a node, a candidate feature and a non-empty bin; `cum_stats` holds the cumulative sums up to it.
        """
        num_candidates = candidates.shape[1]
        run_ids = cells // BINS
        run_ends = np.flatnonzero(np.append(run_ids[1:] != run_ids[:-1], True))
        run_lengths = np.diff(run_ends, prepend=-1)
        cells_per_node = run_lengths.reshape(-1, num_candidates).sum(axis=1)
        left = [
            sums - np.append(0, sums[run_ends[:-1]]).repeat(run_lengths)
            for sums in cum_stats
        ]
        parent = [total.repeat(cells_per_node) for total in totals]
        right = [total - left_sum for total, left_sum in zip(parent, left)]

        with np.errstate(invalid="ignore"):
            gains = (
                2
                * (left[2] / left[1] - right[2] / right[1]) ** 2
                * left[1]
                * (right[1] / parent[1])
            )
        gains = np.where(np.minimum(left[0], right[0]) >= self.min_leaf_rows, gains, -1)
        starts = np.cumsum(cells_per_node) - cells_per_node
        best_gain = np.maximum.reduceat(gains, starts)
        max_idx = np.flatnonzero(gains == best_gain.repeat(cells_per_node))
        split_idx = np.flatnonzero(best_gain >= 0)
        best = max_idx[max_idx.searchsorted(starts[split_idx])]

        feature = candidates.ravel()[run_ids[best]]
        last_bin = (cells[best] % BINS + cells[best + 1] % BINS - 1) // 2
        split_columns = (
            feature,
            last_bin,
            self.edges[feature, last_bin],
            best_gain[split_idx],
        )
        for name, values in zip(
            ("feature", "last_bin", "threshold", "gain"), split_columns
        ):
            level[name][node_idx[split_idx]] = values
        return split_idx, np.array([sums[best] for sums in left])


class FlatTree:
    """Array representation of a tree, or a connected part of one, for traversal inside a task."""

    def __init__(self, nodes: pa.Table):
        order = np.argsort(nodes["node"].to_numpy())
        self.node, self.feature, self.last_bin, self.threshold, self.probability = (
            nodes[name].to_numpy()[order]
            for name in ("node", "feature", "last_bin", "threshold", "probability")
        )
        self.left_child = self.node.searchsorted(2 * self.node)
        self.has_children = (
            self.node.take(self.left_child, mode="clip") == 2 * self.node
        )
        self.node, self.feature = self.node.astype(np.int32), self.feature.astype(
            np.int32
        )
        self.last_bin = self.last_bin.astype(np.uint8)

    def descend(self, values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the index of each row's terminal node. A row goes right if its value exceeds the node's threshold."""
        values, terminal_idx = np.ascontiguousarray(values), np.zeros(len(values), int)
        rows = np.arange(len(values))
        node_idx = terminal_idx.copy()
        while len(rows):
            if not (is_internal := self.has_children.take(node_idx)).all():
                terminal_idx[rows] = node_idx
                rows = rows.compress(is_internal)
                node_idx = node_idx.compress(is_internal)
            goes_right = values.take(
                rows * values.shape[1] + self.feature.take(node_idx)
            ) > thresholds.take(node_idx)
            node_idx = self.left_child.take(node_idx) + goes_right
        return terminal_idx

    def cut_at(self, depth: int) -> np.ndarray:
        """Return the probability predicted for each node's rows if the tree were truncated at `depth`."""
        excess_depth = np.maximum(np.frexp(self.node)[1] - 1 - depth, 0)
        return self.probability[self.node.searchsorted(self.node >> excess_depth)]


def to_bins(edges: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Convert each feature value to its one-byte bin index."""
    return np.column_stack(
        [
            bounds[:-1].searchsorted(values).astype(np.uint8)
            for bounds, values in zip(edges, points.T)
        ]
    )


def average_tree_predictions(predictions: np.ndarray) -> np.ndarray:
    """Average a trees x rows matrix over the trees, returning 0 if there are none.

    The summation order is the same regardless of where the predictions were computed.
    """
    return np.ascontiguousarray(predictions.T).sum(axis=1) / max(len(predictions), 1)


def _find_non_constant_features(
    packed_bins: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Flag the features that vary within each run of `counts` rows. Each word packs the bins of eight features."""
    starts = np.cumsum(counts) - counts
    diff_bits = [
        np.bitwise_or.reduceat(word ^ word[starts].repeat(counts), starts)
        for word in packed_bins.T
    ]
    return np.column_stack(diff_bits).view(np.uint8) > 0


def _compute_cumulative_sums(
    candidate_bins: list[np.ndarray], codes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, list]:
    """Compute the histogram cells and cumulative statistics for `_split`.

    Each key embeds its row's weight-label code, so only the keys need to be sorted.
    """
    keys_per_node = len(candidate_bins) * BINS * NUM_WEIGHT_LABEL_CODES
    dtype = np.int32 if len(counts) * keys_per_node < 1 << 31 else np.int64
    base_keys = (np.arange(len(counts), dtype=dtype) * keys_per_node).repeat(
        counts
    ) + codes
    keys = np.concatenate(
        [
            base_keys + (bins.astype(dtype) + i * BINS) * NUM_WEIGHT_LABEL_CODES
            for i, bins in enumerate(candidate_bins)
        ]
    )
    keys.sort()
    cells = keys >> WEIGHT_LABEL_BITS
    ends = np.flatnonzero(np.append(cells[1:] != cells[:-1], True))
    packed_sums = (
        (WEIGHT_LABEL_STATS[1] << 32 | WEIGHT_LABEL_STATS[2])
        .take(keys & (NUM_WEIGHT_LABEL_CODES - 1))
        .cumsum()
        .take(ends)
    )
    return cells.take(ends), [ends + 1, packed_sums >> 32, packed_sums & 0xFFFFFFFF]


def _murmur3_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the 64-bit MurmurHash3 finalizer."""
    values = (values ^ values >> 33) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ values >> 33) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ values >> 33
