from datetime import date

from pyspark.sql.functions import spark_partition_id

from tests.support import assert_tables_equal, to_sorted_tuples
from tillmark import session
from tillmark.plans.retail import baskets, features, study, traffic, visits
from tillmark.plans.retail.scope import Scope
from tillmark.sources.tables import Tables


def test_join_task_count_scales_with_history_size(
    spark, small_dir, like_a_cluster, monkeypatch
):
    tables = Tables(spark, small_dir)
    original_join = visits.visit_payments
    partition_id = spark_partition_id()
    monkeypatch.setattr(
        visits,
        "visit_payments",
        lambda *args: original_join(*args).withColumn("task", partition_id),
    )
    baseline_df = baskets.build_visits_with_baskets(tables, Scope())
    # Lower the rows per task so the small dataset behaves like a large history.
    monkeypatch.setattr(
        session, "TASK_ROWS", tables["ticket_lines"].count() // 12, raising=False
    )
    scaled_df = baskets.build_visits_with_baskets(tables, Scope())
    assert (
        baseline_df.select("task").distinct().count() == 8
        and scaled_df.select("task").distinct().count() > 12
    )
    assert_tables_equal(scaled_df.drop("task"), baseline_df.drop("task"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_bounded_tasks_preserves_settings_for_smaller_tasks(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "300",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with session.session_settings(spark, overrides), session.bounded_tasks(
        spark, 10 * session.TASK_ROWS
    ):
        assert [spark.conf.get(key) for key in overrides] == ["300", str(1 << 20)]
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
            session.TASK_BYTES
        )


def test_repeat_products_splits_oversized_partition(spark):
    columns = "id AS customer_key", "1 AS visit_number", "array('tea') AS skus"
    visits_df = spark.range(0, 3 * baskets.VISITS_PER_TASK, 1, 1).selectExpr(*columns)
    assert baskets.with_repeat_products(visits_df).rdd.getNumPartitions() == 3


def test_hourly_count_tasks_scale_with_ticket_volume_under_default_settings(
    spark, like_a_cluster, monkeypatch
):
    day, sc = date(2014, 5, 1), spark.sparkContext
    date_exprs = (f"DATE '{day}' AS {name}" for name in ("bus_dat", "ticket_date_calc"))
    ts_expr = "make_timestamp_ntz(2014, 5, 1, 9 + int(id % 2), 0, 0) AS tkt_dt"
    duplicated_df = spark.range(0, 4000, 1, 2).selectExpr(
        "1 AS db_key", "'1' AS str_id", "id % 2000 AS doc_id", ts_expr, *date_exprs
    )
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    sc.setLocalProperty("spark.jobGroup.id", "hourly counts")
    try:
        assert to_sorted_tuples(
            traffic.count_hourly_tickets(duplicated_df, Scope())
        ) == [(day, 9, 1000), (day, 10, 1000)]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("hourly counts")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        == 40
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def track_shuffle_partitions(spark, module, func_name, monkeypatch):
    """Set TASK_ROWS to 500 and return a list recording the shuffle partition count at each call to `func_name`."""
    partition_counts = []
    original_func = getattr(module, func_name)

    def spy(*args):
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return original_func(*args)

    monkeypatch.setattr(module, func_name, spy)
    monkeypatch.setattr(session, "TASK_ROWS", 500)
    return partition_counts


def test_model_set_shuffle_partitions_scale_with_history_size(
    spark, small_dir, monkeypatch
):
    partition_counts = track_shuffle_partitions(
        spark, features, "build_model_set", monkeypatch
    )
    assert (
        not features.off_hours_model_set(spark, small_dir).isEmpty()
        and partition_counts[0] > 12
    )


def test_downstream_study_stage_partitions_scale_with_history_size(
    spark, small_dir, tmp_path, monkeypatch
):
    partition_counts = track_shuffle_partitions(
        spark, traffic, "export_hourly_counts", monkeypatch
    )
    study.Study(spark, small_dir, str(tmp_path)).run(until="hourly_ticket_counts")
    assert partition_counts[0] > 12
