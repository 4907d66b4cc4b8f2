"""Distributed random forest training.

Each row is stored once, in a block, using one byte per feature and one byte per tree. Nodes too large for a single
task form the top of a tree (`crown`). They are split one level per scan of the blocks, shuffling only histograms.
Rows are then shuffled as serialized payloads to the subtrees below the top nodes, and each is built by a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, monotonically_increasing_id

from tillmark.models.metrics import count_outcomes
from tillmark.models.trees import (
    BINS,
    LEAF,
    NODE_SCHEMA,
    FlatTree,
    TreeBuilder,
    average_tree_predictions,
    to_bins,
)
from tillmark.models.validation import FITTED, is_in_trial
from tillmark.operators.blocks import to_matrix
from tillmark.operators.parcels import (
    addressed,
    iter_rows,
    rebatch,
    apply_cogrouped,
    deserialize_tables,
)
from tillmark.operators.sampling import uniform
from tillmark.runtime import collect_and_release, materialize

BLOCK_ROWS = 1 << 16
# Maximum number of histograms a task buffers before flushing them.
OPEN_HISTOGRAMS = 512
SUBTREES_PER_TASK = 8
PAYLOAD_SCHEMA = "tree long, node long, block long, parcel binary"
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def bootstrap_blocks(
    rows: DataFrame, seed: int, num_trees: int, grower: TreeBuilder | None = None
) -> DataFrame:
    """Pack rows into numbered blocks, adding a Poisson bootstrap weight per tree keyed on the `row` column.

    If `grower` is given, each `point` is stored as `bins`. Otherwise the blocks can be reused with any binning.
    """

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        draws = to_matrix(batch, "draws", num_trees)
        weights = sum((draws >= threshold).view(np.uint8) for threshold in POISSON_CDF)
        columns = {
            name: batch[name]
            for name in batch.schema.names
            if name not in ("draws", "point")
        }
        columns |= (
            {"bins": _bin_features(batch, grower)}
            if grower
            else {"point": batch["point"]}
        )
        return pa.record_batch(
            columns
            | {f"weight_{tree}": values for tree, values in enumerate(weights.T)}
        )

    draws = array(
        *(uniform(["row", expr(f"{tree}L")], seed) for tree in range(num_trees))
    )
    return pack_blocks(rows.withColumn("draws", draws).drop("row"), encode_batch)


def trial_rows(
    trial: int, sides: Sequence[str], grower: TreeBuilder, block: pa.Table
) -> pa.Table:
    """Select and bin a trial's rows from a block. Non-training rows get weight 0; `side` is the evaluation split."""
    is_train, split_ids = is_in_trial(block[FITTED].to_numpy(), trial), np.full(
        len(block), -1, np.int8
    )
    for i, name in reversed(list(enumerate(sides))):
        split_ids[is_in_trial(block[name].to_numpy(), trial)] = i
    indices = np.flatnonzero(is_train | (split_ids >= 0))
    rows, is_train = block.select(["point", "label"]).take(indices), is_train[indices]
    weight_columns = (name for name in block.column_names if name.startswith("weight_"))
    weights = {
        name: block[name].to_numpy().take(indices) * is_train for name in weight_columns
    }
    return pa.table(
        {
            "bins": _bin_features(rows, grower),
            "label": rows["label"],
            "side": split_ids[indices],
            **weights,
        }
    )


def pack_blocks(
    rows: DataFrame, convert: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Convert rows and serialize them into one `parcel` per `block`, materialized to keep row positions stable."""
    payloads = rows.mapInArrow(
        lambda batches: map(addressed, rebatch(map(convert, batches), BLOCK_ROWS)),
        "parcel binary",
    )
    return materialize(payloads.withColumn("block", monotonically_increasing_id()))


@dataclass(frozen=True)
class ForestBuilder:
    """Training state of a forest. `crown` holds the top nodes (those with over `task_rows` rows) split so far.

    When several fits share the same blocks, `view` selects this fit's rows from a block.
    """

    grower: TreeBuilder
    trees: int
    task_rows: int
    view: Callable[[pa.Table], pa.Table] | None = None
    crown: pa.Table | None = None

    def with_crown(self, blocks: DataFrame, row_count: int) -> ForestBuilder:
        """Return a builder with the top nodes split, for trees bootstrapped from `row_count` rows."""
        builder = self
        large_nodes = {
            tree: {1} for tree in range(self.trees) if row_count > self.task_rows
        }
        while large_nodes:
            level = builder._split_level(blocks, large_nodes)
            large_nodes = {}
            for split in level.to_pylist():
                for side, child_rows in enumerate(split["child_rows"]):
                    if split["feature"] != LEAF and child_rows > self.task_rows:
                        large_nodes.setdefault(split["tree"], set()).add(
                            2 * split["node"] + side
                        )
            upper_levels = [builder.crown] if builder.crown else []
            builder = replace(
                builder,
                crown=pa.concat_tables(
                    [*upper_levels, level.drop_columns("child_rows")]
                ),
            )
        return builder

    def subtrees(self, blocks: DataFrame, row_count: int) -> DataFrame:
        """Build the subtrees below the top nodes and return all their nodes."""

        def build_subtree(payloads: pa.Table) -> pa.Table:
            rows = deserialize_tables(*payloads["parcel"].to_pylist())
            tree, root = (payloads[name][0].as_py() for name in ("tree", "node"))
            return self.grower.grow_subtree(
                tree, root, self._bins(rows), rows["tally"].to_numpy()
            )

        return self._per_subtree(
            blocks, row_count, _in_bag_indices, build_subtree, NODE_SCHEMA
        )

    def outcomes(
        self, blocks: DataFrame, row_count: int, depths: Sequence[int], sides: int
    ) -> np.ndarray:
        """Return confusion counts for all rows, shape (sides, depths, 4), with trees truncated at each of `depths`.

        The task that builds a subtree also receives its out-of-bag rows and scores all rows, so no nodes are stored.
        """

        def fit_and_predict(payloads: pa.Table) -> pa.Table:
            tables = [
                deserialize_tables(payload)
                for payload in payloads["parcel"].to_pylist()
            ]
            rows, (tree, root) = pa.concat_tables(tables), (
                payloads[name][0].as_py() for name in ("tree", "node")
            )
            bins = self._bins(rows)
            weighted_labels = rows["tally"].to_numpy()
            if not (in_bag := weighted_labels > 1).any():
                return payloads.drop_columns("task").slice(0, 0)
            subtree = FlatTree(
                self.grower.grow_subtree(
                    tree, root, bins.compress(in_bag, axis=0), weighted_labels[in_bag]
                )
            )
            leaves = subtree.descend(bins, subtree.last_bin)
            predictions = pa.table(
                {
                    str(depth): subtree.cut_at(depth)[leaves]
                    for depth in depths
                    if root < 2 << depth
                }
            )
            spans = zip(
                payloads["block"].to_pylist(),
                accumulate(map(len, tables), initial=0),
                map(len, tables),
            )
            return pa.Table.from_batches(
                [
                    addressed(
                        predictions.slice(*span), tree=tree, node=root, block=block
                    )
                    for block, *span in spans
                ]
            )

        def evaluate_block(block: pa.Table, predictions: pa.Table) -> pa.Table:
            rows = self._rows(block["parcel"][0].as_py())
            payloads = {
                (row["tree"], row["node"]): row["parcel"]
                for row in predictions.to_pylist()
            }
            fitted_trees = [
                tree
                for tree in range(self.trees)
                if (tree, 1) in payloads or self._crown_of(tree)
            ]
            tree_scores = np.zeros((len(depths), len(fitted_trees), len(rows)))
            for i, tree in enumerate(fitted_trees):
                tree_scores[:, i] = self._votes_of(tree, rows, payloads, depths)
            y_pred = np.column_stack(
                [average_tree_predictions(scores) > 0.5 for scores in tree_scores]
            )
            y_true = rows["label"].to_numpy()
            split_ids = rows["side"].to_numpy()
            counts = [
                count_outcomes(y_true[split_ids == i], y_pred[split_ids == i])
                for i in range(sides)
            ]
            return pa.table({"counts": [np.ravel(counts).astype(int)]})

        predictions = self._per_subtree(
            blocks,
            row_count,
            lambda rows, _: np.arange(len(rows)),
            fit_and_predict,
            PAYLOAD_SCHEMA,
        )
        num_groups = math.ceil(row_count / BLOCK_ROWS)
        counts_df = apply_cogrouped(
            blocks,
            predictions,
            "xxhash64(block)",
            num_groups,
            evaluate_block,
            "counts array<long>",
        )
        shape = (sides, len(depths), 4)
        return sum(
            (np.reshape(row.counts, shape) for row in collect_and_release(counts_df)),
            np.zeros(shape),
        )

    def _votes_of(
        self, tree: int, rows: pa.Table, payloads: dict, depths: Sequence[int]
    ) -> np.ndarray:
        """Return a tree's predictions for a block, shape (depths, rows).

        A path that ends at a top node uses that node's probability; the rest are read from the subtree `payloads`.
        """
        predictions = np.zeros((len(depths), len(rows)))
        top_nodes = self._crown_of(tree)
        for node, indices in self._through_crown(top_nodes, rows, np.arange(len(rows))):
            subtree_scores = (
                None if node in top_nodes else deserialize_tables(payloads[tree, node])
            )
            for scores, depth in zip(predictions, depths):
                ancestor = node >> max(0, node.bit_length() - 1 - depth)
                scores[indices] = (
                    top_nodes[ancestor]["probability"]
                    if ancestor in top_nodes
                    else subtree_scores[str(depth)].to_numpy()
                )
        return predictions

    def _per_subtree(
        self,
        blocks: DataFrame,
        row_count: int,
        select_rows: Callable,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        """Group the rows that `select_rows` picks for each tree by subtree and apply `func` to each group's payloads."""

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                rows = self._rows(block["parcel"])
                for tree in range(self.trees):
                    tree_rows = pa.table(
                        {
                            "bins": rows["bins"],
                            "tally": _encode_weights_and_labels(rows, tree),
                        }
                    )
                    top_nodes = self._crown_of(tree)
                    for node, indices in self._through_crown(
                        top_nodes, rows, select_rows(rows, tree)
                    ):
                        if node not in top_nodes:
                            yield addressed(
                                tree_rows.take(indices),
                                tree=tree,
                                node=node,
                                block=block["block"],
                            )

        parallelism = blocks.sparkSession.sparkContext.defaultParallelism
        num_waves = math.ceil(
            row_count * self.trees / self.task_rows / SUBTREES_PER_TASK / parallelism
        )
        num_tasks = max(
            1,
            min(
                parallelism * num_waves, math.ceil(row_count * self.trees / BLOCK_ROWS)
            ),
        )
        payloads = blocks.mapInArrow(route_rows, PAYLOAD_SCHEMA)
        assigned_df = payloads.withColumn(
            "task", expr(f"int(pmod(tree + hash(node), {num_tasks}))")
        )
        grouped = assigned_df.repartitionById(num_tasks, "task").groupBy(
            "task", "tree", "node"
        )
        return grouped.applyInArrow(lambda group: func(group), schema)

    def _split_level(
        self, blocks: DataFrame, large_nodes: dict[int, set[int]]
    ) -> pa.Table:
        """Split each tree's `large_nodes` and return them with their left and right row counts in `child_rows`."""

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for block in iter_rows(batches):
                rows = self._rows(block["parcel"])
                for tree, nodes in large_nodes.items():
                    bins = self._bins(rows)
                    weighted_labels = _encode_weights_and_labels(rows, tree)
                    for node, indices in self._through_crown(
                        self._crown_of(tree), rows, _in_bag_indices(rows, tree)
                    ):
                        if node in nodes:
                            histogram = self.grower.histogram(
                                tree,
                                node,
                                bins.take(indices, axis=0),
                                weighted_labels.take(indices),
                            )
                            sums[tree, node] = sums.get((tree, node), 0) + histogram
                        if len(sums) > OPEN_HISTOGRAMS:
                            yield from _flush_histograms(sums)
            yield from _flush_histograms(sums)

        def merge_and_split(partials: pa.Table) -> pa.Table:
            sums = sum(
                deserialize_tables(payload)["sums"].to_numpy()
                for payload in partials["parcel"].to_pylist()
            ).reshape(3, -1, BINS)
            node = self.grower.split_node(
                partials["tree"][0].as_py(), partials["node"][0].as_py(), sums
            )
            child_counts = np.split(
                sums[0, node["feature"][0].as_py()], [node["last_bin"][0].as_py() + 1]
            )
            return node.append_column(
                "child_rows", pa.array([[counts.sum() for counts in child_counts]])
            )

        histograms = blocks.mapInArrow(
            build_histograms, "tree long, node long, parcel binary"
        ).groupBy("tree", "node")
        return histograms.applyInArrow(
            lambda group: merge_and_split(group),
            f"{NODE_SCHEMA}, child_rows array<long>",
        ).toArrow()

    def _through_crown(
        self, top_nodes: dict, rows: pa.Table, indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route the rows at `indices` through the top nodes, yielding each leaf or subtree root with its row indices."""
        bins, stack = self._bins(rows), [(1, indices)]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if (split := top_nodes.get(node)) and split["feature"] != LEAF:
                goes_right = (
                    bins.take(indices * bins.shape[1] + split["feature"])
                    > split["last_bin"]
                )
                stack += [
                    (2 * node, indices.compress(~goes_right)),
                    (2 * node + 1, indices.compress(goes_right)),
                ]
            else:
                yield node, indices

    def _crown_of(self, tree: int) -> dict[int, dict]:
        nodes = (
            self.crown.filter(self.crown["tree"].to_numpy() == tree).to_pylist()
            if self.crown
            else []
        )
        return {node["node"]: node for node in nodes}

    def _rows(self, block: bytes) -> pa.Table:
        return (
            self.view(deserialize_tables(block))
            if self.view
            else deserialize_tables(block)
        )

    def _bins(self, rows: pa.Table) -> np.ndarray:
        return to_matrix(rows, "bins", len(self.grower.edges))


def _bin_features(rows: pa.RecordBatch | pa.Table, grower: TreeBuilder) -> pa.Array:
    num_features = len(grower.edges)
    return pa.FixedSizeListArray.from_arrays(
        to_bins(grower.edges, to_matrix(rows, "point", num_features)).ravel(),
        num_features,
    )


def _in_bag_indices(rows: pa.Table, tree: int) -> np.ndarray:
    return np.flatnonzero(rows[f"weight_{tree}"].to_numpy() > 0)


def _encode_weights_and_labels(rows: pa.Table, tree: int) -> np.ndarray:
    return 2 * rows[f"weight_{tree}"].to_numpy() + rows["label"].to_numpy()


def _flush_histograms(
    histograms: dict[tuple[int, int], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    while histograms:
        (tree, node), histogram = histograms.popitem()
        yield addressed(pa.table({"sums": histogram.ravel()}), tree=tree, node=node)
