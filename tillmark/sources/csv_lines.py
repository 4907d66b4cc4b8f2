"""Strict validation of raw CSV lines, for loads that must quarantine invalid lines with their file and line number.

Spark's CSV reader tolerates stray quotes and padded numbers and does not track line numbers, so these
loads start from a table of text lines: `file_name`, `line_no`, `line_text`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, regexp_extract_all, when

from tillmark.functions.sql import quoted, with_expressions
from tillmark.operators.ordering import with_sequence_numbers
from tillmark.runtime import materialize, create_local_df
from tillmark.sources.published import Output
from tillmark.sources.tables import read_table

LINE_KEY = ["file_name", "line_no"]
STATUS_OK = "ok"

# Possessive quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long lines.
QUOTED_OR_PLAIN_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` as numbered lines with full file paths. Large files are processed in parallel."""
    lines = spark.read.text(path).selectExpr(
        f"{_normalize_uri_expr('_metadata.file_path')} AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    return with_sequence_numbers(lines, ["file_name"], ["block", "place"]).selectExpr(
        "file_name", "position AS line_no", "line_text"
    )


def read_input_lines(
    spark: SparkSession, data_dir: str, table: str, csv_path: str | None
) -> DataFrame:
    """Read lines from the files at `csv_path` if given, otherwise from the input table `table`."""
    return (
        read_table(spark, data_dir, table)
        if csv_path is None
        else read_lines(spark, csv_path)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name` of every file that `read_lines` reads at `path`, including empty files."""
    uris = create_local_df(
        spark, ((uri,) for uri in spark.read.text(path).inputFiles()), "uri string"
    )
    return uris.selectExpr(f"{_normalize_uri_expr('uri')} AS file_name")


def split_quoted_fields(line_column: str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the line has an unclosed or stray quote."""
    terminated_line = concat(line_column, lit(","))
    is_well_formed = terminated_line.rlike(rf"\A(?:(?:{QUOTED_OR_PLAIN_FIELD}),)++\z")
    return when(
        is_well_formed,
        regexp_extract_all(terminated_line, lit(f"({QUOTED_OR_PLAIN_FIELD}),")),
    )


def unquote_expr(field: str) -> str:
    """Return a SQL expression that unquotes and unescapes a field from `split_quoted_fields`."""
    return f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def cast_and_validate(
    raw_df: DataFrame, column_types: Mapping[str, str], status_expr: str
) -> DataFrame:
    """Cast string columns to `column_types` and add a `status` per line. Invalid lines get null data columns.

    `status_expr` can reference the cast values, the other columns of `raw_df`, and `valid`, which is true if
    every non-empty numeric field is a plain decimal number that fits its type.
    """
    cast_exprs = {
        name: _safe_cast_expr(quoted(name), data_type)
        for name, data_type in column_types.items()
    }
    is_valid_expr = " AND ".join(
        f"(nvl({quoted(name)}, '') = '' OR {cast_expr} IS NOT NULL)"
        for name, cast_expr in cast_exprs.items()
    )
    validated_df = with_expressions(
        raw_df, {**cast_exprs, "valid": is_valid_expr}
    ).withColumn("status", expr(status_expr))
    output_exprs = (
        f"if(status = '{STATUS_OK}', {name}, NULL) AS {name}"
        for name in map(quoted, column_types)
    )
    return validated_df.selectExpr(*LINE_KEY, "status", *output_exprs, "line_text")


def publish_load(validated_df: DataFrame, path: str) -> DataFrame:
    """Atomically publish valid lines as `rows` (typed values) and invalid lines as `quarantine` (status and raw text).

    Return the union of both stored tables without the raw text. Quarantined lines have null data columns.
    """
    validated_df = materialize(validated_df)
    tables = {
        "rows": validated_df.where(col("status") == STATUS_OK).drop("line_text"),
        "quarantine": get_quarantined_lines(validated_df),
    }
    output = Output(validated_df.sparkSession, path)
    output.publish_tables(tables)
    valid_df, quarantined_df = (
        output.table(name, df.schema) for name, df in tables.items()
    )
    return valid_df.unionByName(
        quarantined_df.drop("line_text"), allowMissingColumns=True
    )


def get_quarantined_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the reason in `status`."""
    return validated_df.where(col("status") != STATUS_OK).select(
        *LINE_KEY, "status", "line_text"
    )


def _normalize_uri_expr(uri: str) -> str:
    """Return a SQL expression that percent-decodes a URI and removes an empty host component."""
    return f"url_decode(replace(replace({uri}, '+', '%2B'), ':///', ':/'))"


def _safe_cast_expr(field: str, data_type: str) -> str:
    """Return a SQL expression that casts `field` to `data_type`.

    The result is null if the field is empty or, for numeric types, is not a plain decimal number that fits the type.
    """
    if data_type == "string":
        return f"nullif({field}, '')"
    if data_type == "double":
        cast_expr = f"try_cast({field} AS double)"
        return rf"if({field} RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z' AND abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
    return rf"if({field} RLIKE r'\A-?[0-9]+\z', try_cast({field} AS {data_type}), NULL)"
