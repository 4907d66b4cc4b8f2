"""Exploratory analysis of feature distributions, missing values and associations with the diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from tillmark.functions.sql import select_columns
from tillmark.functions.text import recode
from tillmark.operators.cleaning import nullify_missing_values
from tillmark.operators.correlation import correlation_matrix
from tillmark.operators.profiling import (
    describe,
    describe_by_condition,
    missing_profile,
    transpose_head,
    value_counts,
)
from tillmark.operators.rates import BinSpec, binned_rates
from tillmark.operators.sampling import sample_rows
from tillmark.operators.stacking import union_with_source
from tillmark.plans.patients.load import FEATURES, KEY, LABEL, read_patients
from tillmark.plans.patients.preparation import (
    IS_LABELLED,
    KEY_MEASUREMENTS,
    nullify_unmeasured,
    patient_median_fill,
)
from tillmark.runtime import run_concurrently
from tillmark.sources.tables import read_table

STRONG_CORRELATION_THRESHOLD = 0.5


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger and patient columns with missing values, and the percentage of rows affected."""
    tables = {
        "passengers": nullify_missing_values(read_table(spark, data_dir, "passengers")),
        "patients": nullify_unmeasured(read_patients(spark, data_dir)),
    }
    return union_with_source(
        {name: missing_profile(df) for name, df in tables.items()}, "table_name"
    )


def diagnosis_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of labelled patients in each class, 'Positive' and 'Negative'."""
    labelled = read_patients(spark, data_dir).where(IS_LABELLED)
    outcomes = labelled.select(
        recode(LABEL, {1: "Positive", 0: "Negative"}).alias("outcome")
    )
    return value_counts(outcomes, "outcome").withColumnRenamed("count", "patient_count")


def patient_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature with and without zeros, to show where 0 is a missing-value placeholder."""
    patients = read_patients(spark, data_dir)
    without_zeros = nullify_missing_values(patients, dict.fromkeys(FEATURES, 0))
    raw_stats, nonzero_stats = run_concurrently(
        spark,
        lambda: describe(patients, FEATURES),
        lambda: describe(without_zeros, FEATURES),
    )
    stats = union_with_source({"raw": raw_stats, "nonzero": nonzero_stats}, "variant")
    return stats.selectExpr(
        "column_name AS feature", *stats.drop("column_name").columns
    )


def filled_patient_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature after median imputation, to show how much it reduces the spread."""
    return describe(patient_median_fill(spark, data_dir), FEATURES).withColumnRenamed(
        "column_name", "feature"
    )


def describe_by_missing_skin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare patients with and without a skin measurement; similar distributions suggest it is safe to impute."""
    patients = nullify_unmeasured(read_patients(spark, data_dir)).dropna(
        subset=KEY_MEASUREMENTS
    )
    columns = [name for name in (*FEATURES, LABEL) if name not in ("skin", "insulin")]
    return describe_by_condition(patients, isnull("skin"), "skin_missing", columns)


def sample_rows_transposed(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return a reproducible random sample of `count` patients, transposed to one row per column."""
    sample = sample_rows(read_patients(spark, data_dir), count, [KEY])
    return transpose_head(sample, count, ["draw", KEY], [*FEATURES, LABEL])


def patient_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix over pairwise complete observations and flag strong positive correlations."""
    correlations = correlation_matrix(
        nullify_unmeasured(read_patients(spark, data_dir)), [*FEATURES, LABEL]
    )
    return correlations.withColumn(
        "strong", expr(f"coalesce(r > {STRONG_CORRELATION_THRESHOLD}, false)")
    )


def diagnosis_rate_by_bin(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute the positive diagnosis rate in equal-width bins of each feature."""
    bin_specs = [BinSpec((name,), col(name), bins) for name in FEATURES]
    rates = binned_rates(
        select_columns(
            nullify_unmeasured(read_patients(spark, data_dir)), [*FEATURES, LABEL]
        ),
        bin_specs,
        LABEL,
        ["feature"],
    )
    return rates.drop("rate").withColumn(
        "positive_rate", expr("try_divide(positives, positives + negatives)")
    )
