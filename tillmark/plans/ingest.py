"""Ingestion of passenger and patient CSV directories, with a per-file audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from tillmark.functions.sql import alias_expressions
from tillmark.operators.stacking import union_with_source
from tillmark.plans.passengers.load import passenger_csv_load
from tillmark.plans.passengers.survival import build_load_report
from tillmark.plans.patients.load import patient_csv_load
from tillmark.runtime import run_concurrently
from tillmark.sources.csv_lines import STATUS_OK, LINE_KEY, list_files
from tillmark.sources.published import store


def ingest_csv_folders(
    spark: SparkSession, passenger_dir: str, patient_dir: str, output_dir: str
) -> DataFrame:
    """Load both feeds into typed and quarantine tables, write the survival report, and return one audit row per file.

    Each published table replaces its previous version, so reruns do not create duplicates.
    """
    passengers_df, patients_df = run_concurrently(
        spark,
        lambda: passenger_csv_load(spark, "", output_dir, passenger_dir),
        lambda: patient_csv_load(spark, "", output_dir, patient_dir),
    )
    store(
        build_load_report(passengers_df, output_dir),
        f"{output_dir}/passenger_survival_report",
    )
    audits_by_feed = {
        "passengers": build_file_audit(
            passengers_df, list_files(spark, passenger_dir), "survived"
        ),
        "patients": build_file_audit(
            patients_df, list_files(spark, patient_dir), "diagnosis"
        ),
    }
    return union_with_source(audits_by_feed, "feed")


def build_file_audit(
    loaded_df: DataFrame, files_df: DataFrame, label_col: str
) -> DataFrame:
    """Return valid and invalid row counts and valid-row control totals per file, including files with no data rows."""
    is_valid = f"status = '{STATUS_OK}'"
    null_count_expr = " + ".join(
        f"int({name} IS NULL)"
        for name in loaded_df.columns
        if name not in (*LINE_KEY, "status")
    )
    agg_exprs = {
        "ok_rows": f"count_if({is_valid})",
        "bad_rows": f"count_if(NOT {is_valid})",
        "first_bad_line": f"min(line_no) FILTER (WHERE NOT {is_valid})",
        "positives": f"count_if({label_col} = 1)",
        "null_cells": f"sum(if({is_valid}, {null_count_expr}, 0))",
        "mean_age": "avg(age)",
    }
    audit_df = (
        loaded_df.unionByName(files_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*alias_expressions(agg_exprs))
    )
    return audit_df.withColumn("file_name", substring_index("file_name", "/", -1))
