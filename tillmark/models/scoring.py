"""Distributed scoring for forests that are too large to broadcast.

Each tree is partitioned by subtree, with its top levels replicated to every partition. Points are shuffled as
serialized payloads to the partition of each tree that holds their leaf, and predictions are then regrouped by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillmark.models.growth import pack_blocks
from tillmark.models.trees import LEAF, FlatTree, average_tree_predictions
from tillmark.operators.joins import skew_join
from tillmark.operators.parcels import (
    addressed,
    iter_rows,
    apply_cogrouped,
    group_indices_by_value,
    deserialize_tables,
)

# In a tree of depth 30, subtrees rooted at this depth have at most two million nodes.
TOP_DEPTH = 10
# Approximate amount a task processes at once: nodes per tree partition, and blocks of points scored against them.
PART_NODES, BLOCKS_PER_PART = 1 << 19, 32
READ_COLUMNS = ["tree", "node", "feature", "last_bin", "threshold", "probability"]


def flatten_trees(nodes: DataFrame) -> dict[int, FlatTree]:
    """Collect nodes to the driver as one `FlatTree` per tree. The number of nodes must be bounded."""
    table = nodes.select(READ_COLUMNS).toArrow().combine_chunks()
    return {
        tree: FlatTree(table.take(indices))
        for tree, indices in group_indices_by_value(table["tree"].to_numpy())
    }


def score_distributed(
    df: DataFrame, point: Column, num_features: int, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Add the mean `probability` across trees for each row's `point`.

    Each value is encoded for the shuffle as its rank among the forest's thresholds for that feature, in one byte.
    """
    splits = (
        nodes.where(f"feature != {LEAF}")
        .select("feature", "threshold")
        .distinct()
        .toArrow()
    )
    thresholds = [
        np.unique(splits["threshold"].to_numpy()[splits["feature"].to_numpy() == i])
        for i in range(num_features)
    ]
    top_trees = flatten_trees(nodes.where(f"node < {2 << TOP_DEPTH}"))
    top_threshold_ranks = {
        tree: _get_threshold_ranks(top, thresholds) for tree, top in top_trees.items()
    }
    num_trees = len(top_trees)
    num_parts = math.ceil(node_count / len(top_trees) / PART_NODES)

    def encode_ranks(points: pa.Array) -> pa.Array:
        columns = (
            points.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_features).T
        )
        ranks = [
            np.where(np.isnan(values), 0, edges.searchsorted(values))
            for edges, values in zip(thresholds, columns)
        ]
        buffer = pa.py_buffer(np.column_stack(ranks).astype(np.uint8).tobytes())
        return pa.Array.from_buffers(
            pa.binary(num_features), len(points), [None, buffer]
        ).cast(pa.binary())

    def route_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            points = deserialize_tables(block["parcel"])
            for tree in top_trees:
                for part, indices in group_by_partition(tree, points):
                    yield addressed(
                        points.take(indices), tree=tree, part=part, block=block["block"]
                    )

    def group_by_partition(
        tree: int, points: pa.Table
    ) -> Iterator[tuple[int, np.ndarray]]:
        node_indices = (
            top_trees[tree].descend(_ranks(points), top_threshold_ranks[tree])
            if num_parts > 1
            else np.zeros(len(points), int)
        )
        return group_indices_by_value(
            (top_trees[tree].node % num_parts).astype(np.uint16)[node_indices]
        )

    def predict_partition(payloads: pa.Table, part_nodes: pa.Table) -> pa.Table:
        predictions = []
        if len(payloads):
            tree = FlatTree(part_nodes)
            threshold_ranks = _get_threshold_ranks(tree, thresholds)
            for row in iter_rows(payloads.to_batches()):
                scores = pa.table(
                    {
                        "vote": tree.probability[
                            tree.descend(
                                _ranks(deserialize_tables(row["parcel"])),
                                threshold_ranks,
                            )
                        ]
                    }
                )
                predictions.append(
                    addressed(
                        scores, tree=row["tree"], part=row["part"], block=row["block"]
                    )
                )
        return (
            pa.Table.from_batches(predictions)
            if predictions
            else payloads.select(["tree", "part", "block", "parcel"])
        )

    def average_predictions(block: pa.Table, predictions: pa.Table) -> pa.Table:
        points = deserialize_tables(block["parcel"][0].as_py())
        payloads = {
            (row["tree"], row["part"]): row["parcel"] for row in predictions.to_pylist()
        }
        tree_scores = np.zeros((num_trees, len(points)))
        for scores, tree in zip(tree_scores, top_trees):
            for part, indices in group_by_partition(tree, points):
                scores[indices] = deserialize_tables(payloads[tree, part])[
                    "vote"
                ].to_numpy()
        return pa.table(
            {
                "_ranks": points["_ranks"].cast(pa.binary()),
                "probability": average_tree_predictions(tree_scores),
            }
        )

    encoded_df = df.withColumn("_ranks", arrow_udf(encode_ranks, "binary")(point))
    fixed_width_schema = pa.schema({"_ranks": pa.binary(num_features)})
    blocks = pack_blocks(
        encoded_df.select("_ranks").distinct(),
        lambda batch: batch.cast(fixed_width_schema),
    )
    block_count = blocks.count()
    schema = "tree long, part long, block long, parcel binary"
    num_shards = max(1, math.ceil(block_count / num_parts / BLOCKS_PER_PART))

    subtree_expr = f"shiftright(node, length(bin(node)) - {TOP_DEPTH + 1})"
    parts_expr = f"if(node < {2 << TOP_DEPTH}, sequence(0L, {num_parts - 1}), array({subtree_expr} % {num_parts}))"
    partitioned_nodes = nodes.selectExpr(
        *READ_COLUMNS, f"explode({parts_expr}) AS part"
    )
    partitioned_nodes = partitioned_nodes.selectExpr(
        "*", f"explode(sequence(0L, {num_shards - 1})) AS shard"
    )
    routed_points = blocks.mapInArrow(route_points, schema).selectExpr(
        "*", f"pmod(xxhash64(block), {num_shards}) AS shard"
    )
    cogroup_key = f"(tree * {num_parts} + part) * {num_shards} + shard"
    predictions = apply_cogrouped(
        routed_points,
        partitioned_nodes,
        cogroup_key,
        num_trees * num_parts * num_shards,
        predict_partition,
        schema,
    )
    scores_df = apply_cogrouped(
        blocks,
        predictions,
        "xxhash64(block)",
        block_count,
        average_predictions,
        "_ranks binary, probability double",
    )
    # Force a sort-merge join: Spark estimates a few payload rows as a small table and would broadcast their full output.
    return skew_join(encoded_df, scores_df.hint("merge"), ["_ranks"], "left").drop(
        "_ranks"
    )


def _get_threshold_ranks(tree: FlatTree, thresholds: list[np.ndarray]) -> np.ndarray:
    """Return the rank of each node's threshold among the thresholds for its feature."""
    ranks = np.zeros(len(tree.node), np.uint8)
    for feature, edges in enumerate(thresholds):
        indices = np.flatnonzero(tree.feature == feature)
        ranks[indices] = edges.searchsorted(tree.threshold[indices])
    return ranks


def _ranks(points: pa.Table) -> np.ndarray:
    values = points["_ranks"].combine_chunks()
    width = values.type.byte_width
    return np.frombuffer(
        values.buffers()[1], np.uint8, len(values) * width, values.offset * width
    ).reshape(-1, width)
