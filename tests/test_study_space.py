from tests.support import (
    track_checkpoint_row_counts,
    list_shuffle_files,
    get_temp_file_sizes,
)
from tillmark.plans.retail.study import Study


def test_shuffle_files_are_cleaned_up_after_stage_is_published(
    spark, awkward_dir, tmp_path
):
    df = (
        spark.range(20_000)
        .selectExpr("sha2(string(id), 512) AS text")
        .repartition(5, "text")
    )
    study = Study(spark, awkward_dir, str(tmp_path))
    name = "customer_visit_table"
    files_before = list_shuffle_files(spark)
    study.stages[name] = study.stages[name]._replace(
        write=lambda out, label: out.publish(df.write.parquet, label)
    )
    study.run(until=name)
    assert spark.read.parquet(study.stages[name].output.folder()).count() == 20_000
    assert (
        sum(file.stat().st_size for file in list_shuffle_files(spark) - files_before)
        < 100_000
    )


def test_visit_stages_leave_no_checkpoints_or_temp_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    checkpoint_counts = track_checkpoint_row_counts(spark.range(0), monkeypatch)
    files_before = get_temp_file_sizes(spark)
    study = Study(spark, awkward_dir, str(tmp_path))
    study.run(until="visit_extract_export")
    assert (
        not checkpoint_counts
        and get_temp_file_sizes(spark).keys() <= files_before.keys()
    )
    assert (
        study.result("visit_extract_export").count()
        == study.result("customer_visit_table").count()
        > 0
    )
