import pytest

from tests.support import assert_tables_equal, run_sql
from tillmark import cli
from tillmark.plans.catalog import JOBS
from tillmark.plans.retail.duckdb_sql import STORE_HOURLY_COUNTS
from tillmark.sources.published import read_stored_table
from tillmark.sources.tables import read_table


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS) and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_run_applies_scope_and_writes_result(spark, small_dir, tmp_path):
    scope_args = ["--store", "2", "--analysed", "2014-01-01", "2014-12-31"]
    cli.main(
        [
            "run",
            "hourly_ticket_counts",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            *scope_args,
        ]
    )
    expected_sql = f"""SELECT * EXCLUDE (db_key, str_id) FROM ({STORE_HOURLY_COUNTS})
                   WHERE db_key = 1 AND str_id = '2' AND year(ticket_date) = 2014"""
    assert_tables_equal(
        read_stored_table(spark, f"{tmp_path}/results/hourly_ticket_counts"),
        run_sql(small_dir, expected_sql),
    )


def test_run_rejects_unsupported_job_option(spark, small_dir):
    with pytest.raises(SystemExit, match="does not take"):
        cli.main(["run", "null_profile", "--data", small_dir, "--store", "2"])


def test_merge_and_stream_read_same_input_directory(spark, small_dir, tmp_path, capsys):
    read_table(spark, small_dir, "tickets").write.parquet(
        f"{tmp_path}/in/tickets.parquet"
    )
    path_args = ["--data", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    for command in (["merge", "1"], ["merge", "1"], ["stream", "hourly_counts"]):
        cli.main([*command, *path_args])
    stdout = capsys.readouterr().out
    assert (
        stdout.count("ticket_count") == 3
        and stdout.count("batch 1 was merged before") == 1
    )
