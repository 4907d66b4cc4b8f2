import numpy as np

from tillmark.models.trees import BINS, TreeBuilder

GROWER = TreeBuilder(
    np.tile(np.arange(BINS, dtype=float), (25, 1)),
    seed=7,
    max_depth=30,
    min_leaf_rows=1,
)


def rows(count):
    rng = np.random.default_rng(0)
    return rng.integers(0, 9, (count, 25), np.uint8), rng.integers(
        2, 8, count, np.uint8
    )


def test_histogram_aggregates_only_candidate_features():
    assert GROWER.histogram(0, 1, *rows(200))[0].any(axis=1).sum() == 5


def test_merged_histograms_match_global_split_when_constant_features_differ_by_partition():
    bins, weighted_labels = rows(200)
    bins[:, :8], bins[:100, 8:16], bins[100:, 8:20] = 3, 1, 2
    for tree in range(20):
        partitions = slice(1), slice(1, 100), slice(100, None)
        merged_histogram = sum(
            GROWER.histogram(tree, 5, bins[partition], weighted_labels[partition])
            for partition in partitions
        )
        assert GROWER.split_node(tree, 5, merged_histogram) == GROWER.grow_subtree(
            tree, 5, bins, weighted_labels
        ).slice(0, 1)
