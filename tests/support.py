"""Test helpers for writing input tables, querying them with DuckDB, and comparing results."""

import math
import re
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.runtime import get_shared_folder
from tillmark.sources.tables import SCHEMAS


def write_table(data_dir, name, rows):
    """Write dicts or tuples to a Parquet input table. Missing dict keys become nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), Path(data_dir) / f"{name}.parquet"
    )


def run_sql(data_dir, query) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def to_sorted_tuples(table) -> list[tuple]:
    """Return the sorted rows of a DataFrame or Arrow table, comparing floats last to tolerate rounding errors."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row):
        return [
            (value is not None, value)
            for _, value in sorted(zip(float_mask, row), key=lambda pair: pair[0])
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_tables_equal(actual, expected, tolerance=1e-9):
    """Assert that columns, types and rows match, comparing floats within a relative or absolute tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], "columns differ"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        for name, a, b in zip(actual.column_names, actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            values_match = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if both_floats
                else a == b
            )
            assert values_match, f"{name} is {a!r} instead of {b!r} in {actual_row}"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def track_checkpoint_row_counts(df, monkeypatch) -> list[int]:
    """Patch `checkpoint` and return a list that records the row count of each subsequent call."""
    row_counts = []
    original_checkpoint = type(df).checkpoint

    def checkpoint_and_count(input_df):
        checkpointed_df = original_checkpoint(input_df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(type(df), "checkpoint", checkpoint_and_count)
    return row_counts


def list_shuffle_files(spark) -> set[Path]:
    """Return the shuffle files currently on disk for a local session."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def get_temp_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each checkpoint and scratch table file currently on disk for a local session."""
    root = Path(get_shared_folder(spark).removeprefix("file:"))
    sizes = {}
    for file in [*root.glob("rdd-*/part-*"), *root.glob("scratch-*/*/part-*")]:
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes
