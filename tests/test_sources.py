from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import to_sorted_tuples
from tillmark.plans.patients.load import read_patients
from tillmark.runtime import get_shared_folder, create_local_df
from tillmark.session import session_settings
from tillmark.sources import published
from tillmark.sources.csv_lines import read_lines
from tillmark.sources.files import Folder
from tillmark.sources.published import Output, StoredTable, read_stored_table

TEXTS = [
    None,
    "",
    " ",
    " pad ",
    'a,"b"',
    '"',
    '""',
    "back\\slash\\",
    "\\N",
    "null",
    "#x",
]
TEXTS += ["two\nlines", "cr\r\nlf", "Öz"]


@pytest.fixture
def mixed(spark):
    timestamp = datetime(2014, 3, 9, 2, 30, 1, 123456)
    amount = Decimal("9999999999999999.90")
    rows = [
        (i, text, amount, 0.1 + i, timestamp, date(2014, 1, 1 + i), i % 2 == 0)
        for i, text in enumerate(TEXTS)
    ]
    schema = "ID int, WORDS string, AMOUNT decimal(18,2), RATIO double, MOMENT timestamp_ntz, DAY date, FLAG boolean"
    return create_local_df(spark, [*rows, (None,) * 7], schema)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, like_a_cluster):
    lines = ["" if i % 50 == 0 else f"line {i}" for i in range(1, 700)]
    (tmp_path / "big.txt").write_text("\n".join(lines))
    (tmp_path / "small.txt").write_text("only\r\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = to_sorted_tuples(read_lines(spark, str(tmp_path)))
    big_uri, small_uri = (f"file:{tmp_path}/{name}.txt" for name in ("big", "small"))
    assert actual == [
        *((big_uri, i, line) for i, line in enumerate(lines, 1)),
        (small_uri, 1, "only"),
    ]


def test_reads_patients_from_headerless_csv(spark, tmp_path):
    # Synthetic screening records; the second line is intentionally malformed.
    (tmp_path / "a.csv").write_text(
        "1,100,70,0,0,30.5,0.2,30,1\n1;2\n2,90,,20,80,25,0.3,41,0\n"
    )
    assert to_sorted_tuples(read_patients(spark, "", str(tmp_path))) == [
        (1, 1, 100, 70, 0, 0, 30.5, 0.2, 30, 1),
        (2, 2, 90, None, 20, 80, 25.0, 0.3, 41, 0),
    ]


def test_failed_write_or_validation_preserves_previous_version(spark, tmp_path):
    def fail_validation(written_df):
        raise ValueError(f"refused {written_df.count()} rows")

    table = StoredTable(spark, str(tmp_path), "id int")
    assert table.read().isEmpty()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(8).selectExpr("10 div (id - 7) AS id"))
    with pytest.raises(ValueError, match="refused 5 rows"):
        table.replace(spark.range(5), check=fail_validation)
    assert to_sorted_tuples(table.read()) == [(0,), (1,)] and table.version() == 1
    previous_folder = table.folder()
    table.replace(spark.range(3))
    assert (
        previous_folder in table.superseded()
        and table.folder() not in table.superseded()
    )


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "MAX_CHANGE_SETS", 3)
    table = StoredTable(spark, str(tmp_path), "id int, step int", ["id"])
    expected = {}
    for step in range(6):
        changes = {key: step for key in (0, step, step + 2)}
        table.upsert(
            create_local_df(spark, changes.items(), table.schema), f"step-{step}"
        )
        expected |= changes
        assert (
            to_sorted_tuples(table.read())
            == to_sorted_tuples(read_stored_table(spark, str(tmp_path)))
            == sorted(expected.items())
        )
    assert (
        table.has("step-1")
        and not table.has("step-6")
        and len(table.record()["changes"]) == 2
    )


def test_upsert_reads_writes_and_compacts_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, str(tmp_path), "id int, step int", ["id"], "id div 10")
    table.upsert(spark.range(40).selectExpr("id", "0 AS step"))
    initial_files = set(table.read().inputFiles())
    for step in (1, 2):
        updates_df = create_local_df(spark, [(20 + step, step)], table.schema)
        assert all(
            "_partition=2/" in path
            for path in table.read_around(updates_df).inputFiles()
        )
        table.upsert(updates_df)
    assert not table.record()["changes"]
    assert {
        path.split("/")[-2] for path in initial_files ^ set(table.read().inputFiles())
    } == {"_partition=2"}
    assert to_sorted_tuples(read_stored_table(spark, str(tmp_path))) == [
        (i, {21: 1, 22: 2}.get(i, 0)) for i in range(40)
    ]
    with pytest.raises(ValueError, match="is partitioned by id div 10"):
        StoredTable(spark, str(tmp_path), table.schema, ["id"], "id div 20")


def test_finds_latest_version_without_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Folder, "names")
    writer = Output(spark, str(tmp_path))
    reader = Output(spark, str(tmp_path))
    for version in range(1, 40):
        writer.publish(lambda folder: None, f"label-{version}")
        assert reader.version() == Output(spark, str(tmp_path)).version() == version
    assert reader.label() == "label-39"


def test_appends_are_compacted_without_rewriting_older_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, str(tmp_path), "id int")
    for step in range(5):
        table.append(spark.range(step, step + 1))
    assert to_sorted_tuples(table.read()) == [(step,) for step in range(5)]
    assert [len(table.record()[key]) for key in ("folders", "recent")] == [2, 1]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
