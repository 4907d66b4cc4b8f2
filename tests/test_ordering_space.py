from tests.support import list_shuffle_files
from tillmark.operators.ordering import with_sequence_numbers


def test_sequence_numbers_clean_up_intermediate_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    df = (
        spark.range(20_000)
        .selectExpr("id", "sha2(string(id), 512) AS text")
        .repartition(5, "text")
    )
    numbered_df = with_sequence_numbers(df, [], ["id"])
    assert (
        sum(file.stat().st_size for file in list_shuffle_files(spark) - files_before)
        < 100_000
    )
    assert numbered_df.where("position = id + 1").count() == 20_000
