"""Prepare model input from raw screenings: imputation, train/test split and scaling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillmark.functions.sql import select_columns
from tillmark.models.scaling import Scaler
from tillmark.operators.cleaning import fill_nulls_as_double, nullify_missing_values
from tillmark.operators.quantiles import column_medians
from tillmark.operators.sampling import with_test_flag, repeated_splits
from tillmark.plans.patients.load import (
    FEATURES,
    KEY,
    LABEL,
    MISSING_VALUE_PLACEHOLDERS,
    read_patients,
)
from tillmark.runtime import run_concurrently, materialize_evenly, resolve_output_folder
from tillmark.sources.published import store

# Rarely missing and too predictive to impute, so `patient_hand_clean` drops patients missing any of them.
KEY_MEASUREMENTS = ["glucose", "bmi", "bp"]
IS_LABELLED = f"{LABEL} IN (0, 1)"


@dataclass(frozen=True)
class ModelInput:
    """Labelled patients, imputed, standardized and flagged with `is_test`, plus the fitted medians and scaler."""

    rows: DataFrame
    medians: dict[str, float]
    scaler: Scaler

    @property
    def train(self) -> DataFrame:
        return self.rows.where("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("is_test")

    def materialized(self) -> ModelInput:
        """Return a copy with the rows materialized, for models that scan them repeatedly during fitting."""
        return ModelInput(
            materialize_evenly(self.rows, [KEY]), self.medians, self.scaler
        )


def nullify_unmeasured(patients: DataFrame) -> DataFrame:
    """Replace placeholder zeros and other missing feature values with null."""
    return nullify_missing_values(patients, MISSING_VALUE_PLACEHOLDERS, FEATURES)


def compute_feature_medians(
    patients: DataFrame, exact: bool = True
) -> dict[str, float]:
    """Return each feature's median, or 0 if it is entirely null. Expects the output of `nullify_unmeasured`."""
    return {
        name: median or 0.0
        for name, median in column_medians(patients, FEATURES, exact).items()
    }


def prepare_model_input(patients: DataFrame, scale_on_all: bool = False) -> ModelInput:
    """Impute with the medians of all patients, hold out 25% of the labelled rows, and standardize.

    For classifiers, the scaler is fitted on the training rows only. Clustering and PCA describe the
    whole dataset, so they use `scale_on_all`.
    """
    nullified = nullify_unmeasured(patients)
    medians, split_df = run_concurrently(
        nullified.sparkSession,
        lambda: compute_feature_medians(nullified),
        lambda: with_test_flag(nullified.where(IS_LABELLED), [KEY]),
    )
    imputed = select_columns(
        fill_nulls_as_double(split_df, medians), [KEY, "is_test", *FEATURES, LABEL]
    )
    scaler = Scaler.fit(
        imputed if scale_on_all else imputed.where("NOT is_test"), FEATURES
    )
    return ModelInput(scaler.transform(imputed), medians, scaler)


def patient_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all patients, imputing each missing or invalid feature value with the feature's exact median."""
    patients = nullify_unmeasured(read_patients(spark, data_dir))
    return fill_nulls_as_double(patients, compute_feature_medians(patients))


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute with approximate medians, computed in a single scan, and count the imputed values per patient."""
    patients = nullify_unmeasured(read_patients(spark, data_dir))
    with_null_count = patients.withColumn(
        "filled_count", expr(" + ".join(f"int({name} IS NULL)" for name in FEATURES))
    )
    return fill_nulls_as_double(
        with_null_count, compute_feature_medians(patients, exact=False)
    )


def patient_hand_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop patients missing a key measurement, drop `insulin` (half missing), and impute `skin` with its median."""
    patients = nullify_unmeasured(read_patients(spark, data_dir))
    return fill_nulls_as_double(
        patients.dropna(subset=KEY_MEASUREMENTS).drop("insulin"),
        column_medians(patients, ["skin"]),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split of the labelled patients, with exactly 25% held out for testing."""
    return with_test_flag(
        select_columns(read_patients(spark, data_dir).where(IS_LABELLED), [KEY, LABEL]),
        [KEY],
    )


def shuffle_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten independent validation splits of the training set, each holding out 25%."""
    return repeated_splits(
        train_test_split(spark, data_dir).where("NOT is_test"), [KEY]
    )


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize labelled patients with training set statistics, and write those for the inverse transform."""
    model_input = prepare_model_input(read_patients(spark, data_dir))
    store(
        model_input.scaler.table(spark),
        f"{resolve_output_folder(spark, output_dir)}/feature_scaling",
    )
    return model_input.rows
