"""Load passenger lists from CSV files, each with its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillmark.operators.keys import prepare_lookup_table
from tillmark.runtime import resolve_output_folder
from tillmark.sources.csv_lines import (
    STATUS_OK,
    LINE_KEY,
    read_input_lines,
    split_quoted_fields,
    publish_load,
    unquote_expr,
    cast_and_validate,
)

# (CSV header, column name, type) for every field except the ID, which is always first regardless of its header.
FIELDS = [
    ("Survived", "survived", "int"),
    ("Pclass", "pclass", "int"),
    ("Name", "full_name", "string"),
    ("Sex", "sex", "string"),
    ("Age", "age", "double"),
    ("SibSp", "sib_sp", "int"),
    ("Parch", "parch", "int"),
    ("Cabin", "cabin", "string"),
    ("Embarked", "embarked", "string"),
]


def validate_passenger_lines(lines: DataFrame) -> DataFrame:
    """Return each non-empty data line with its `status` ('ok' or 'bad') and, if valid, its typed values.

    Headers are joined to the lines on file name, so a large file can still be read by many tasks in parallel.
    """
    split_lines = lines.where("line_text != ''").withColumn(
        "fields", split_quoted_fields("line_text")
    )
    header_names = expr(
        f"transform(slice(fields, 2, size(fields)), field -> {unquote_expr('field')})"
    )
    headers = split_lines.where("line_no = 1").withColumn("names", header_names)
    layouts = headers.selectExpr(
        "file_name",
        "array_size(fields) AS width",
        *(
            f"nullif(int(array_position(names, '{header}')), 0) AS {column}_at"
            for header, column, _ in FIELDS
        ),
    )
    records = split_lines.where("line_no > 1").join(
        prepare_lookup_table(layouts, ["file_name"], "the headers"), "file_name", "left"
    )
    raw_fields = records.selectExpr(
        *LINE_KEY,
        "line_text",
        "array_size(fields) = width AS complete",
        f"{unquote_expr('get(fields, 0)')} AS passenger_id",
        *(
            f"{unquote_expr(f'get(fields, {column}_at)')} AS {column}"
            for _, column, _ in FIELDS
        ),
    )
    column_types = {
        "passenger_id": "bigint",
        **{column: dtype for _, column, dtype in FIELDS},
    }
    return cast_and_validate(
        raw_fields,
        column_types,
        f"if(complete AND passenger_id IS NOT NULL AND valid, '{STATUS_OK}', 'bad')",
    )


def passenger_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load passenger files with differing headers into one typed table, and quarantine malformed lines."""
    validated = validate_passenger_lines(
        read_input_lines(spark, data_dir, "passenger_csv", csv_path)
    )
    return publish_load(
        validated, f"{resolve_output_folder(spark, output_dir)}/passenger_load"
    )
