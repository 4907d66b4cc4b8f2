"""Confusion counts and derived metrics for binary classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from tillmark.functions.numbers import rounded_percent
from tillmark.functions.sql import alias_expressions, quoted
from tillmark.operators.stacking import union_with_source

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

# Coefficients of tp, fp, fn and tn in each metric's numerator and denominator.
METRIC_COEFFICIENTS = {
    "accuracy": ((1, 0, 0, 1), (1, 1, 1, 1)),
    "precision": ((1, 0, 0, 0), (1, 1, 0, 0)),
    "recall": ((1, 0, 0, 0), (1, 0, 1, 0)),
    "f1": ((2, 0, 0, 0), (2, 1, 1, 0)),
}


def confusion_counts(
    predictions: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `test_rows`, `test_positives`, `tp`, `fp`, `fn` and `tn` for the `prediction` column, per group."""
    y_true = f"boolean({quoted(label)})"
    y_pred = "boolean(prediction)"
    count_exprs = {
        "test_rows": f"count({y_true})",
        "test_positives": f"count_if({y_true})",
        "tp": f"count_if({y_pred} AND {y_true})",
        "fp": f"count_if({y_pred} AND NOT {y_true})",
        "fn": f"count_if(NOT {y_pred} AND {y_true})",
        "tn": f"count_if(NOT {y_pred} AND NOT {y_true})",
    }
    return predictions.groupBy(*by).agg(*alias_expressions(count_exprs))


def confusion_by_model(predictions: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Return one row of `confusion_counts` for each named `model`."""
    return union_with_source(
        {name: confusion_counts(df, label) for name, df in predictions.items()}, "model"
    )


def with_scores(counts: DataFrame) -> DataFrame:
    """Add `accuracy_pct`, `precision_pct`, `recall_pct` and `f1_pct` to confusion counts."""
    return counts.withColumns(
        {
            f"{name}_pct": _metric_percent(name).cast("double")
            for name in METRIC_COEFFICIENTS
        }
    )


def score_table(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and `metric`, with `score_pct` as decimal(5,2)."""
    scores = counts.select(
        *by, *(_metric_percent(name).alias(name) for name in METRIC_COEFFICIENTS)
    )
    return scores.unpivot(list(by), list(METRIC_COEFFICIENTS), "metric", "score_pct")


def count_outcomes(y_true: np.ndarray, y_pred: np.ndarray) -> np.ndarray:
    """Return confusion counts of shape (settings, 4) from boolean predictions of shape (rows, settings)."""
    tp = np.count_nonzero(y_pred[y_true], axis=0)
    fp = np.count_nonzero(y_pred[~y_true], axis=0)
    return np.stack([tp, fp, y_true.sum() - tp, (~y_true).sum() - fp], axis=-1)


def score(counts: np.ndarray, metric: str) -> np.ndarray:
    """Return a metric as a fraction from confusion counts along the last axis, or 0 if the denominator is zero."""
    numerator, denominator = (
        counts @ np.array(weights) for weights in METRIC_COEFFICIENTS[metric]
    )
    return numerator / np.maximum(denominator, 1)


def _metric_percent(metric: str) -> Column:
    """Return a metric as a percentage rounded half up to two decimal places, or 0 if the denominator is zero."""
    numerator, denominator = (
        " + ".join(f"{w} * {name}" for w, name in zip(weights, CONFUSION_COLUMNS) if w)
        for weights in METRIC_COEFFICIENTS[metric]
    )
    return coalesce(rounded_percent(numerator, denominator), expr("0.00"))
