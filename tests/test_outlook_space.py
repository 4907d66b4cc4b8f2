from tests.support import track_checkpoint_row_counts, get_temp_file_sizes
from tillmark.models import forest
from tillmark.plans.retail import outlook


def test_return_model_without_leak_does_not_persist_all_visits(
    spark, small_dir, monkeypatch
):
    checkpoint_row_counts = track_checkpoint_row_counts(spark.range(0), monkeypatch)
    files_before = get_temp_file_sizes(spark)
    scored_df = outlook.return_model_without_leak(
        spark, small_dir, trees=forest.Setting(2)
    )
    assert max(checkpoint_row_counts) == scored_df.count()
    assert not [
        file
        for file in get_temp_file_sizes(spark).keys() - files_before.keys()
        if file.suffix == ".parquet"
    ]


def test_large_forest_is_not_collected_to_driver(spark, monkeypatch):
    num_trees, depth = 4, 16
    nodes_df = spark.range(1, 2 << depth).selectExpr(
        f"explode(sequence(0L, {num_trees - 1})) AS tree", "id AS node"
    )
    split_exprs = (
        f"if(node < {1 << depth}, 0L, -1L) AS feature",
        "0L AS last_bin",
        "0.5D AS threshold",
    )
    model = forest.Forest(
        ["id"],
        nodes_df.selectExpr(
            "*", *split_exprs, "double(node % 2) AS probability", "0D AS gain"
        ),
    )
    collected = []
    original_to_arrow = type(nodes_df).toArrow
    monkeypatch.setattr(
        type(nodes_df),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    assert model.transform(spark.range(2)).where("probability = id").count() == 2
    assert sum(map(len, collected)) < 10_000
