"""Random forests of fully grown trees.

These trees are as large as their training data, so the forest is stored as a DataFrame of nodes and never has to fit
on one machine. Nodes with too many rows for one task are split using histograms aggregated by Spark. Each smaller
node is then grown into a full subtree in its own task. Both strategies give the same splits, and all randomness comes
from hashes of row keys and node ids, so the forest is independent of partitioning and cluster size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from tillmark.functions.sql import alias_expressions, quoted, double_array
from tillmark.models.growth import ForestBuilder, bootstrap_blocks, trial_rows
from tillmark.models.scoring import flatten_trees, score_distributed
from tillmark.models.trees import (
    NODE_SCHEMA,
    FlatTree,
    TreeBuilder,
    bin_edges,
    average_tree_predictions,
)
from tillmark.models.validation import FITTED, HELD_OUT, ValidationTrials
from tillmark.operators.blocks import to_matrix
from tillmark.operators.sampling import uniform
from tillmark.runtime import run_concurrently, materialize, create_local_df

# Maximum depth at which node ids fit in 31 bits.
FULL_DEPTH = 30
# These thresholds affect the execution plan but not the result: the maximum rows in a subtree built by a single task,
# and the maximum nodes in a forest that is broadcast for scoring rather than partitioned.
TASK_ROWS = 1 << 18
MAX_BROADCAST_NODES = 1 << 18


@dataclass(frozen=True)
class Setting:
    """Forest hyperparameters. Trees grow until their leaves are pure, unless limited by `max_depth` or `min_leaf_rows`.

    Each split is evaluated on all rows of its node, with 255 quantiles per feature as candidate thresholds. The
    quantiles are estimated from a deterministic sample of about `quantile_rows` rows.
    """

    trees: int
    seed: int = 0
    max_depth: int = FULL_DEPTH
    min_leaf_rows: int = 1
    quantile_rows: int = 50_000

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.min_leaf_rows, self.quantile_rows) < 1
            or not 0 <= self.max_depth <= FULL_DEPTH
        ):
            raise ValueError(f"not a valid setting: {self}")

    def fit(
        self, df: DataFrame, features: Sequence[str], label: str, key: Sequence[str]
    ) -> Forest:
        """Fit each tree on its own bootstrap sample, using Gini impurity and sqrt(n_features) features per split."""
        count = df.count()
        train_df = df.select(
            *alias_expressions(
                {
                    "point": double_array(features),
                    "label": f"int({quoted(label)}) <=> 1",
                }
            ),
            *_draws(key),
        )
        tree_builder = self.grower(train_df, count, len(features))
        blocks = bootstrap_blocks(
            train_df.drop("quantile_draw"), self.seed, self.trees, tree_builder
        )
        forest_builder = ForestBuilder(tree_builder, self.trees, TASK_ROWS).with_crown(
            blocks, count
        )
        nodes_df = forest_builder.subtrees(blocks, count)
        if forest_builder.crown:
            nodes_df = nodes_df.union(
                df.sparkSession.createDataFrame(
                    forest_builder.crown, NODE_SCHEMA
                ).coalesce(1)
            )
        return Forest(list(features), materialize(nodes_df))

    def grower(self, train_df: DataFrame, count: int, n_features: int) -> TreeBuilder:
        """Create a `TreeBuilder` with bin edges estimated from `train_df`, which has `count` rows."""
        sample_df = train_df.where(
            col("quantile_draw") < self.quantile_rows / max(count, 1)
        )
        points = to_matrix(sample_df.select("point").toArrow(), "point", n_features)
        return TreeBuilder(
            np.array([*map(bin_edges, points.T)]),
            self.seed,
            self.max_depth,
            self.min_leaf_rows,
        )


@dataclass(frozen=True)
class Forest:
    """A fitted forest, stored as a DataFrame of `nodes` whose `feature` column indexes into `features`."""

    features: Sequence[str]
    nodes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str, features: Sequence[str]) -> Forest:
        return cls(list(features), spark.read.schema(NODE_SCHEMA).parquet(folder))

    def save(self, folder: str) -> None:
        self.nodes.write.parquet(folder)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the trees' mean `probability` of label 1, and the `prediction`, which is 1 if that exceeds 0.5.

        A forest fitted on empty input always predicts 0, consistent with the other classifiers.
        """
        if self._node_count <= MAX_BROADCAST_NODES:
            score = _apply_batch_udf(
                partial(_predict_probabilities, self._flat), "double", self.features
            )
            scored_df = df.withColumn("probability", score)
        else:
            scored_df = score_distributed(
                df,
                expr(double_array(self.features)),
                len(self.features),
                self.nodes,
                self._node_count,
            )
        return scored_df.withColumn("prediction", expr("int(probability > 0.5)"))

    def importances(self) -> DataFrame:
        """Return each `feature`'s mean decrease in impurity, normalized per tree, with a 1-based `importance_rank`."""
        gain_totals = (
            self.nodes.where("gain > 0")
            .groupBy("tree", "feature")
            .agg(F.sum("gain"))
            .collect()
        )
        gains = np.zeros(
            (1 + max((row.tree for row in gain_totals), default=0), len(self.features))
        )
        for tree, feature, gain in gain_totals:
            gains[tree, feature] = gain
        gains = gains[gains.any(axis=1)]
        means = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(gains), 1
        )
        ranked = sorted(
            zip(self.features, means.round(14).tolist()),
            key=lambda item: (-item[1], item[0]),
        )
        rows = (
            (name, importance, rank)
            for rank, (name, importance) in enumerate(ranked, 1)
        )
        return create_local_df(
            self.nodes.sparkSession,
            rows,
            "feature string, importance double, importance_rank int",
        )

    @cached_property
    def _node_count(self) -> int:
        return self.nodes.count()

    @cached_property
    def _flat(self) -> list[FlatTree]:
        return list(flatten_trees(self.nodes).values())


def evaluate_trials(
    trials: ValidationTrials,
    settings: Sequence[Setting],
    eval_sets: Sequence[str] = (HELD_OUT,),
) -> np.ndarray:
    """Compute confusion counts for every setting and trial, in the same format as `ValidationTrials.outcomes`.

    A shallower tree is a truncation of the deeper one, so settings that differ only in depth are trained once.
    A row's bootstrap weights are the same in every trial, so they are sampled and stored once, then reused.
    """
    counts = np.zeros((len(eval_sets), len(trials), len(settings), 4))
    setting_groups = {}
    for i, setting in enumerate(settings):
        setting_groups.setdefault(replace(setting, max_depth=0), []).append(i)
    df = trials.rows.select(
        "point",
        *alias_expressions({"label": "label IS TRUE"}),
        FITTED,
        HELD_OUT,
        *_draws(trials.key),
    )
    bootstrap_configs = {(setting.seed, setting.trees) for setting in settings}
    blocks_by_config = {
        config: bootstrap_blocks(df.drop("quantile_draw"), *config)
        for config in bootstrap_configs
    }

    def evaluate_group(trial: int, setting_indices: list[int]) -> None:
        depths = [settings[i].max_depth for i in setting_indices]
        deepest = replace(settings[setting_indices[0]], max_depth=max(depths))
        n_train = trials.rows_fitted(trial)
        tree_builder = deepest.grower(
            df.where(f"bit_get({FITTED}, {trial}) = 1"), n_train, len(trials.features)
        )
        forest_builder = ForestBuilder(
            tree_builder,
            deepest.trees,
            TASK_ROWS,
            partial(trial_rows, trial, eval_sets, tree_builder),
        )
        blocks = blocks_by_config[deepest.seed, deepest.trees]
        counts[:, trial, setting_indices] = forest_builder.with_crown(
            blocks, n_train
        ).outcomes(blocks, n_train, depths, len(eval_sets))

    jobs = product(range(len(trials)), setting_groups.values())
    run_concurrently(
        trials.rows.sparkSession, *(partial(evaluate_group, *job) for job in jobs)
    )
    return counts


def _draws(key: Sequence[str]) -> list[Column]:
    return [
        xxhash64(*key).alias("row"),
        uniform(key, "quantiles").alias("quantile_draw"),
    ]


def _predict_probabilities(trees: Sequence[FlatTree], points: np.ndarray) -> pa.Array:
    """Return each point's leaf probability averaged over the trees, or 0 if there are no trees."""
    tree_probabilities = [
        tree.probability[tree.descend(points, tree.threshold)] for tree in trees
    ]
    return pa.array(
        average_tree_predictions(
            np.reshape(tree_probabilities, (len(trees), len(points)))
        )
    )


def _apply_batch_udf(
    batch_fn: Callable[[np.ndarray], pa.Array], kind: str, features: Sequence[str]
) -> Column:
    """Apply `batch_fn` to batches of feature rows through an Arrow UDF with return type `kind`."""

    def apply(points: pa.Array) -> pa.Array:
        return batch_fn(
            points.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(features))
        )

    return arrow_udf(apply, kind)(expr(double_array(features)))
