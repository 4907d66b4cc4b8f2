"""Check patient jobs that have no SQL equivalent using brute-force references and holdout accuracy."""

from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force as brute
from tests.support import assert_tables_equal, run_sql
from tillmark.models import forest
from tillmark.plans.patients import classifiers
from tillmark.plans.patients.duckdb_sql import (
    KNN_NEIGHBORS,
    PATIENT_MEDIAN_FILL,
    STANDARD_SCALE,
)
from tillmark.plans.patients.load import FEATURES, KEY, LABEL, read_patients
from tillmark.plans.patients.preparation import (
    approx_median_fill,
    nullify_unmeasured,
    standard_scale,
)
from tillmark.sources.published import read_stored_table


def split(data_dir, query=STANDARD_SCALE):
    dataset, is_test = brute.load(data_dir, query, [KEY], FEATURES, LABEL)
    return dataset.where(~is_test), dataset.where(is_test)


def to_sorted_pandas(df):
    return df.toPandas().sort_values(KEY)


def expected_curves(train, predict):
    """Return mean learning-curve scores by training size and metric, using `predict(train_subset, points)`."""
    scores = defaultdict(list)
    for validation_idx, train_idx in brute.validation_splits(train, 0):
        for size_no, thousandths in enumerate((100, 325, 550, 775, 1000), 1):
            train_subset = train.where(
                np.sort(train_idx[: max(1, len(train_idx) * thousandths // 1000)])
            )
            eval_pairs = [
                (dataset.labels, predict(train_subset, dataset.points))
                for dataset in (train_subset, train.where(validation_idx))
            ]
            for metric in ("accuracy", "recall"):
                scores[size_no, metric].append(
                    [
                        len(train_subset.labels),
                        *(brute.score(metric, *pair) for pair in eval_pairs),
                    ]
                )
    return {key: np.mean(values, axis=0) for key, values in scores.items()}


def test_saved_scaling_parameters_invert_standardization(spark, awkward_dir, tmp_path):
    scaled = to_sorted_pandas(standard_scale(spark, awkward_dir, str(tmp_path)))
    imputed = run_sql(
        awkward_dir,
        f"FROM ({PATIENT_MEDIAN_FILL}) WHERE diagnosis IN (0, 1) ORDER BY {KEY}",
    )
    for feature, mean, stddev in read_stored_table(
        spark, f"{tmp_path}/feature_scaling"
    ).collect():
        assert (scaled[feature] * stddev + mean).tolist() == pytest.approx(
            imputed[feature].to_pylist()
        )


def test_approximate_medians_are_within_rank_error(spark, awkward_dir):
    observed = to_sorted_pandas(nullify_unmeasured(read_patients(spark, awkward_dir)))
    imputed = to_sorted_pandas(approx_median_fill(spark, awkward_dir))
    assert (
        imputed["filled_count"].tolist()
        == observed[FEATURES].isna().sum(axis=1).tolist()
    )
    for feature in FEATURES:
        is_missing = observed[feature].isna().to_numpy()
        values = observed[feature].dropna()
        (median,) = set(imputed[feature][is_missing])
        assert (values < median).sum() <= 0.501 * len(values) + 1
        assert (values <= median).sum() >= 0.499 * len(values) - 1
        assert imputed[feature][~is_missing].tolist() == values.tolist()


def test_baseline_predicts_at_training_positive_rate_regardless_of_label(
    spark, medium_dir
):
    predictions = classifiers.stratified_baseline(spark, medium_dir)
    positive_rate = split(medium_dir)[0].labels.mean()
    for _, group in predictions.toPandas().groupby(LABEL):
        assert group["positive_share"].tolist() == pytest.approx(
            [positive_rate] * len(group)
        )
        assert (
            abs(group["prediction"].sum() - positive_rate * len(group))
            <= 4 * (len(group) * positive_rate * (1 - positive_rate)) ** 0.5
        )
    assert_tables_equal(predictions, classifiers.stratified_baseline(spark, medium_dir))


def test_approximate_knn_has_high_recall_across_many_cells(spark, medium_dir):
    exact = run_sql(medium_dir, KNN_NEIGHBORS).to_pandas()
    approx = classifiers.approx_knn_neighbors(
        spark, medium_dir, cell_rows=50
    ).toPandas()
    assert len(approx.drop_duplicates([KEY, "neighbor_id"])) == len(exact)
    assert (
        0.95
        <= (
            approx["distance"]
            <= approx[KEY].map(exact.groupby(KEY)["distance"].max()) + 1e-6
        ).mean()
        < 1
    )


def test_forest_beats_majority_class_baseline(spark, medium_dir, tmp_path):
    predictions = classifiers.diagnosis_forest_predict(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert (predictions["prediction"] == (predictions["probability"] > 0.5)).all()
    assert (predictions["prediction"] == predictions[LABEL]).mean() >= predictions[
        LABEL
    ].value_counts(normalize=True).max() + 0.03
    importances = (
        read_stored_table(spark, f"{tmp_path}/diagnosis_forest_importances")
        .orderBy("importance_rank")
        .toPandas()
    )
    assert importances["importance"].is_monotonic_decreasing and importances[
        "importance"
    ].sum() == pytest.approx(1)
    assert (
        classifiers.diagnosis_forest_importances(spark, medium_dir)
        .toPandas()
        .equals(importances)
    )
    train, test = split(medium_dir)
    expected_probabilities, expected_importances = brute.fit_predict_forest(
        train, test.points
    )
    assert importances.set_index("feature")["importance"][
        FEATURES
    ].to_numpy() == pytest.approx(expected_importances, abs=0.025)
    assert (
        np.abs(
            predictions.sort_values(KEY)["probability"] - expected_probabilities
        ).mean()
        < 0.08
    )
