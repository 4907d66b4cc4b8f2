from tillmark.operators import ordering
from tillmark.plans.retail.baskets import with_repeat_products


def test_wide_rows_use_more_partitions_than_narrow_rows(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)

    def count_partitions(sku_length):
        df = spark.range(0, 800, 1, 2).selectExpr(
            "id", f"array_repeat(lpad(string(id), {sku_length}, 'x'), 10) AS skus"
        )
        numbered_df = ordering.with_sequence_numbers(df, [], ["id"])
        assert (
            numbered_df.where("position = id + 1 AND group_size = 800").count() == 800
        )
        return numbered_df.rdd.getNumPartitions()

    assert count_partitions(5) == 1 and count_partitions(10_000) == 3


def test_with_repeat_products_preserves_partition_count(spark):
    columns = (
        "id div 4 AS customer_key",
        "int(id % 4 + 1) AS visit_number",
        "array('tea', string(id)) AS skus",
    )
    result_df = with_repeat_products(spark.range(0, 800, 1, 20).selectExpr(*columns))
    assert result_df.where("repeat_products = int(visit_number > 1)").count() == 800
    assert result_df.rdd.getNumPartitions() == 20
