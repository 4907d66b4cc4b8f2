"""Load patients from a table or from headerless CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from tillmark.functions.sql import select_columns
from tillmark.operators.ordering import with_surrogate_key
from tillmark.runtime import materialize, resolve_output_folder
from tillmark.sources.csv_lines import (
    STATUS_OK,
    LINE_KEY,
    read_input_lines,
    read_lines,
    publish_load,
    cast_and_validate,
)
from tillmark.sources.tables import read_table

KEY, LABEL = "patient_id", "diagnosis"
# Schema of a screening record, in CSV field order.
FIELD_TYPES = {
    "pregnancies": "int",
    "glucose": "int",
    "bp": "int",
    "skin": "int",
    "insulin": "int",
    "bmi": "double",
    "ped": "double",
    "age": "int",
    LABEL: "int",
}
FEATURES = [name for name in FIELD_TYPES if name != LABEL]
# Zero is physiologically impossible for these measurements, so it means "not measured".
MISSING_VALUE_PLACEHOLDERS = dict.fromkeys(
    ["glucose", "bp", "skin", "insulin", "bmi"], 0
)


def validate_patient_lines(lines: DataFrame) -> DataFrame:
    """Return non-empty lines with a `status` ('field_count', 'number', 'label' or 'ok') and, if valid, typed values."""
    split_lines = lines.where("line_text != ''").withColumn(
        "fields", split("line_text", ",")
    )
    raw_fields = split_lines.selectExpr(
        *LINE_KEY,
        "line_text",
        "size(fields) AS width",
        *(f"get(fields, {index}) AS {name}" for index, name in enumerate(FIELD_TYPES)),
    )
    status_expr = f"""CASE WHEN width != {len(FIELD_TYPES)} THEN 'field_count' WHEN NOT valid THEN 'number'
        WHEN {LABEL} NOT IN (0, 1) THEN 'label' ELSE '{STATUS_OK}' END"""
    return cast_and_validate(raw_fields, FIELD_TYPES, status_expr)


def read_patients(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Read the patients table or, if `csv_path` is set, the valid CSV rows with IDs assigned in file and line order."""
    if csv_path is None:
        return read_table(spark, data_dir, "patients")
    valid_df = materialize(validate_patient_lines(read_lines(spark, csv_path))).where(
        col("status") == STATUS_OK
    )
    return select_columns(
        with_surrogate_key(valid_df.drop("status", "line_text"), LINE_KEY, KEY),
        [KEY, *FIELD_TYPES],
    )


def patient_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load headerless patient files into a typed table, and quarantine malformed lines with the rejection reason."""
    validated = validate_patient_lines(
        read_input_lines(spark, data_dir, "patient_csv", csv_path)
    )
    return publish_load(
        validated, f"{resolve_output_folder(spark, output_dir)}/patient_load"
    )
