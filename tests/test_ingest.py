"""Tests for ingesting CSV files from disk. The records are synthetic, and some lines are deliberately malformed."""

import pytest

from tests.support import assert_tables_equal, run_sql, to_sorted_tuples
from tillmark import cli
from tillmark.plans.ingest import ingest_csv_folders
from tillmark.plans.passengers.duckdb_sql import PASSENGER_SURVIVAL_REPORT
from tillmark.plans.passengers.survival import passenger_survival_report
from tillmark.sources.published import Output, read_stored_table

HEADER = "Id,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Embarked\n"
UNCLOSED_QUOTE_LINE = '2,0,3,"Open,male,9,0,0,S'
FILES = {
    "passengers/day 1+2.csv": f'{HEADER}1,1,1,"Lee, Mrs. A",female,30,0,0,S\n\n{UNCLOSED_QUOTE_LINE}\n3,0,3,B,male,,0,0,C',
    "passengers/header.csv": HEADER,
    "passengers/empty.csv": "",
    "patients/a.csv": "1;2\n1,100,70,0,,30.5,0.2,30,1\n1,100,70,0,,30.5,0.2,41,0\n",
}


@pytest.fixture
def folders(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    return [f"{tmp_path}/{name}" for name in ("passengers", "patients", "out")]


def test_ingest_reports_every_file_and_is_idempotent(spark, folders):
    passengers_dir, patients_dir, output_dir = folders
    cli.main(
        [
            "ingest",
            "--passengers",
            passengers_dir,
            "--patients",
            patients_dir,
            "--output",
            output_dir,
        ]
    )
    assert to_sorted_tuples(ingest_csv_folders(spark, *folders)) == [
        ("passengers", "day 1+2.csv", 2, 1, 4, 1, 3, 30),
        ("passengers", "empty.csv", 0, 0, None, 0, 0, None),
        ("passengers", "header.csv", 0, 0, None, 0, 0, None),
        ("patients", "a.csv", 2, 1, 1, 1, 2, 35.5),
    ]
    passenger_load = Output(spark, f"{output_dir}/passenger_load")
    assert to_sorted_tuples(passenger_load.table("rows").select("passenger_id")) == [
        (1,),
        (3,),
    ]
    assert to_sorted_tuples(passenger_load.table("quarantine")) == [
        (f"file:{passengers_dir}/day 1+2.csv", 4, "bad", UNCLOSED_QUOTE_LINE)
    ]
    assert Output(spark, f"{output_dir}/patient_load").table("quarantine").first()[
        1:
    ] == (1, "field_count", "1;2")
    assert [
        (row[0], row[-1])
        for row in to_sorted_tuples(
            read_stored_table(spark, f"{output_dir}/passenger_missing_values")
        )
    ] == [
        ("age", 50),
        ("cabin", 100),
    ]
    report = read_stored_table(spark, f"{output_dir}/passenger_survival_report")
    assert report.where("grouped_by = 'all'").first().survival_rate == 50


def test_report_from_csv_files_matches_report_from_raw_lines_table(
    spark, awkward_dir, tmp_path
):
    for file_name, lines in (
        run_sql(awkward_dir, "FROM passenger_csv").to_pandas().groupby("file_name")
    ):
        text_by_line_no = dict(zip(lines["line_no"], lines["line_text"]))
        content = "".join(
            f"{text_by_line_no.get(i + 1, '')}\n" for i in range(max(text_by_line_no))
        )
        (tmp_path / file_name).write_text(content, encoding="utf-8")
    report = passenger_survival_report(spark, "", csv_path=str(tmp_path))
    assert_tables_equal(report, run_sql(awkward_dir, PASSENGER_SURVIVAL_REPORT))
