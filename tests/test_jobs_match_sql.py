"""Compare each job that can be expressed in SQL with its DuckDB reference query."""

import pytest

from tests.support import assert_tables_equal, run_sql
from tillmark.plans.catalog import JOBS
from tillmark.plans.passengers import duckdb_sql as passenger_sql
from tillmark.plans.patients import duckdb_sql as patient_sql
from tillmark.plans.retail import duckdb_sql as retail_sql
from tillmark.plans.vectors import duckdb_sql as vector_sql

REFERENCE_QUERIES = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in (retail_sql, passenger_sql, patient_sql, vector_sql)
    if hasattr(module, name.upper())
}
END_TO_END_JOBS = [
    "off_hours_model_set",
    "pos_key_audit",
    "passenger_survival_report",
    "score_report",
]


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_sql_on_edge_cases(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, REFERENCE_QUERIES[name])
    assert expected.num_rows
    assert_tables_equal(JOBS[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_job_matches_sql_with_shuffle_joins_and_many_partitions(
    spark, medium_dir, like_a_cluster, name
):
    assert_tables_equal(
        JOBS[name](spark, medium_dir), run_sql(medium_dir, REFERENCE_QUERIES[name])
    )
