"""Tests for the return study pipeline, covering full runs and failure recovery."""

from dataclasses import replace

import pytest

from tests.support import assert_tables_equal, run_sql
from tillmark.plans.retail import duckdb_sql as sql
from tillmark.plans.retail import features, traffic
from tillmark.plans.retail.scope import SOURCE_TABLES, Scope
from tillmark.plans.retail.study import Study, return_study
from tillmark.sources.published import Output
from tillmark.sources.tables import read_table


def test_study_runs_each_stage_once_and_models_beat_majority_class_baseline(
    spark, medium_dir, tmp_path
):
    summary = (
        return_study(spark, medium_dir, str(tmp_path)).orderBy("stage_no").collect()
    )
    tables = (
        run_sql(medium_dir, query)
        for query in (sql.CUSTOMER_VISIT_TABLE, sql.VISIT_FEATURE_TABLE)
    )
    visit_counts, feature_counts = (
        (table.num_rows, sum(table["will_return"].to_pylist())) for table in tables
    )
    hourly_row_count = run_sql(medium_dir, sql.HOURLY_TICKET_COUNTS).num_rows
    assert [row[2:] for row in summary] == [
        (*visit_counts, 1),
        (*visit_counts, 1),
        (hourly_row_count, None, 1),
        (*feature_counts, 1),
        (2, None, 1),
    ]

    training_output = Output(spark, f"{tmp_path}/return_model_training")
    for row in training_output.table("scores").collect():
        assert (
            row.tp + row.fp + row.fn + row.tn
            == row.test_rows
            == -(-(row.train_rows + row.test_rows) // 4)
        )
        assert (
            row.accuracy_pct
            >= 5
            + 100
            * max(row.test_positives, row.test_rows - row.test_positives)
            / row.test_rows
        )
    expected_counts = {
        "segments": 3,
        "forest_importances": 28,
        "lasso_coefficients": 29,
    }
    assert {
        name: training_output.table(name).count() for name in expected_counts
    } == expected_counts


def test_study_resumes_after_partial_write(spark, awkward_dir, tmp_path, monkeypatch):
    def write_partial_then_fail(df, path):
        df.limit(3).write.csv(path, header=True)
        raise OSError("disk gone")

    monkeypatch.setattr(features, "FEATURE_ROWS_PER_FILE", 50)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk gone"):
        patch.setattr(traffic, "write_csv", write_partial_then_fail)
        Study(spark, awkward_dir, str(tmp_path)).run()

    study = Study(spark, awkward_dir, str(tmp_path))
    study.run(until="visit_feature_table")
    assert [row.times_completed for row in study.summary().collect()] == [1, 1, 1, 1]
    assert_tables_equal(
        study.result("visit_extract_export"), run_sql(awkward_dir, sql.EXPORTED_VISITS)
    )
    assert_tables_equal(
        study.result("visit_feature_table"),
        run_sql(awkward_dir, sql.VISIT_FEATURE_TABLE),
    )

    other_store_study = Study(
        spark, awkward_dir, str(tmp_path), replace(Scope(), store="2")
    )
    other_store_study.run(until="visit_extract_export")
    assert [stage.output.version() for stage in other_store_study.stages.values()] == [
        2,
        2,
        1,
        1,
        0,
    ]


def test_study_writes_nothing_if_source_column_is_missing(spark, awkward_dir, tmp_path):
    for name in SOURCE_TABLES:
        read_table(spark, awkward_dir, name).drop("svc_lins").write.parquet(
            f"{tmp_path}/in/{name}.parquet"
        )
    with pytest.raises(
        ValueError, match="tickets.svc_lins should be int but is missing"
    ):
        Study(spark, f"{tmp_path}/in", f"{tmp_path}/out").run()
    assert not (tmp_path / "out").exists()
