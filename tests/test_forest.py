import numpy as np
import pytest

from tests.support import (
    assert_tables_equal,
    track_checkpoint_row_counts,
    get_executed_plan,
)
from tests.test_models import FEATURE_COLUMNS, create_points_df
from tillmark.models import forest, scoring
from tillmark.runtime import materialize


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(0)
    points = np.column_stack([rng.normal(size=(900, 2)), rng.integers(0, 3, 900)])
    points[:300] = points[0]
    return create_points_df(
        spark, points, points[:, 0] * points[:, 1] + rng.normal(0, 0.3, 900) > 0
    )


def accuracy(model, df):
    return model.transform(df).selectExpr("avg(int(prediction = label))").first()[0]


def test_trees_grow_until_leaves_are_pure_or_max_depth_is_reached(spark):
    points = np.random.default_rng(1).integers(0, 8, (6000, 3))
    df = create_points_df(spark, points, points.sum(axis=1) % 2)
    deep_model, shallow_model = (
        forest.Setting(15, max_depth=depth).fit(df, FEATURE_COLUMNS, "label", ["id"])
        for depth in (30, 8)
    )
    assert accuracy(deep_model, df) == 1 and accuracy(shallow_model, df) < 0.85
    assert shallow_model.nodes.where("node >= 512").isEmpty()
    assert deep_model.nodes.where("feature < 0 AND probability NOT IN (0, 1)").isEmpty()


def test_leaves_respect_min_leaf_rows(spark):
    df = create_points_df(spark, [[i, 0, 0] for i in range(200)], np.arange(200) % 2)
    leaves_df = (
        forest.Setting(5, min_leaf_rows=25)
        .fit(df, FEATURE_COLUMNS, "label", ["id"])
        .nodes.where("feature < 0")
    )
    assert {count for _, count in leaves_df.groupBy("tree").count().collect()} <= {
        3,
        4,
        5,
    }


def test_forest_is_independent_of_partitioning_and_parallelism(
    spark, noisy, monkeypatch
):
    def fit_nodes(df, parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        return forest.Setting(6, seed=3).fit(df, FEATURE_COLUMNS, "label", ["id"]).nodes

    assert_tables_equal(
        fit_nodes(noisy.coalesce(1), 2),
        fit_nodes(materialize(noisy.repartition(7)), 4),
        tolerance=0,
    )


def test_distributed_training_and_scoring_match_single_task_results(noisy, monkeypatch):
    estimator = forest.Setting(3, max_depth=7, min_leaf_rows=2)
    single_task_model = estimator.fit(noisy, FEATURE_COLUMNS, "label", ["id"])
    expected = single_task_model.transform(noisy).toArrow()
    monkeypatch.setattr(forest, "TASK_ROWS", 100)
    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", 10)
    distributed_model = estimator.fit(noisy, FEATURE_COLUMNS, "label", ["id"])
    assert_tables_equal(distributed_model.nodes, single_task_model.nodes, tolerance=0)
    assert_tables_equal(distributed_model.transform(noisy), expected)


def test_large_forest_trains_and_scores_without_checkpointing_rows_per_tree(
    noisy, monkeypatch
):
    estimator = forest.Setting(12, max_depth=5)
    expected = (
        estimator.fit(noisy, FEATURE_COLUMNS, "label", ["id"])
        .transform(noisy)
        .toArrow()
    )
    monkeypatch.setattr(forest, "TASK_ROWS", 400)
    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", 10)
    monkeypatch.setattr(scoring, "TOP_DEPTH", 2)
    monkeypatch.setattr(scoring, "PART_NODES", 15)
    monkeypatch.setattr(scoring, "BLOCKS_PER_PART", 0.2)
    checkpoint_row_counts = track_checkpoint_row_counts(noisy, monkeypatch)
    model = estimator.fit(noisy, FEATURE_COLUMNS, "label", ["id"])
    scored_df = model.transform(noisy)
    assert_tables_equal(scored_df, expected, tolerance=0)
    assert sum(checkpoint_row_counts) < 900 and "Broadcast" not in get_executed_plan(
        scored_df
    )
    assert model.transform(noisy.limit(0)).isEmpty()


def test_forest_trained_on_empty_input_predicts_zero(noisy):
    model = forest.Setting(3).fit(noisy.limit(0), FEATURE_COLUMNS, "label", ["id"])
    assert model.transform(noisy).where("probability != 0").isEmpty()
    assert [row.importance for row in model.importances().collect()] == [0, 0, 0]
