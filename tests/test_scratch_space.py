import pytest

from tests.support import (
    assert_tables_equal,
    list_shuffle_files,
    to_sorted_tuples,
    get_temp_file_sizes,
)
from tillmark.runtime import (
    materialize,
    materialize_compactly,
    materialize_result,
    scratch_space,
)


def test_materialize_cleans_up_shuffle_files_and_keeps_source_readable(spark):
    files_before = list_shuffle_files(spark)
    expected = [(kind, 100) for kind in range(5)]
    counts = (
        spark.range(500)
        .repartition(3)
        .selectExpr("id % 5 AS kind")
        .groupBy("kind")
        .count()
    )
    materialized_df = materialize(counts)
    assert list_shuffle_files(spark) <= files_before
    assert (
        to_sorted_tuples(materialized_df) == expected
        and to_sorted_tuples(counts) == expected
    )


def test_materialize_compactly_preserves_names_and_values_and_cleans_up_shuffle_files(
    spark,
):
    columns = (
        "id AS `a.b c`",
        "array('', NULL, ' ')[id % 3] AS text",
        "DATE'1500-01-01' AS day",
    )
    df = spark.range(500).repartition(3).selectExpr(*columns)
    files_before = list_shuffle_files(spark)
    materialized_df = materialize_compactly(df)
    assert list_shuffle_files(spark) <= files_before
    assert_tables_equal(materialized_df, df)


def test_result_outlives_intermediate_tables_and_is_deleted_on_scratch_space_exit(
    spark,
):
    def list_new_table_dirs():
        return {
            file.parent
            for file in get_temp_file_sizes(spark).keys() - files_before.keys()
        }

    files_before = get_temp_file_sizes(spark)
    with pytest.raises(InterruptedError), scratch_space():
        result = materialize_result(
            lambda: materialize_compactly(spark.range(10)).where("id < 3")
        )
        assert (
            to_sorted_tuples(result) == [(0,), (1,), (2,)]
            and len(list_new_table_dirs()) == 1
        )
        raise InterruptedError
    assert not list_new_table_dirs()
