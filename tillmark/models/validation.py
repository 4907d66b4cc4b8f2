"""Repeated validation splits for grid searches and learning curves, without copying the data per split.

A *trial* is a combination of one split and one training size. Every row carries two bitmasks marking the
trials in which it is used for training and those in which it is held out, so one scan serves all trials.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.functions.sql import quoted, double_array
from tillmark.models.metrics import count_outcomes, score
from tillmark.operators.blocks import to_matrix, iter_row_slices, sum_over_batches
from tillmark.operators.sampling import (
    digest,
    exact_fraction_expr,
    compute_hash_cutoffs,
    derive_split_seeds,
)
from tillmark.runtime import materialize

MAX_TRIALS = 63
HELD_OUT, FITTED = "held_out_in", "fitted_in"
# Fractions of a split's training rows at which the learning curve is evaluated.
LEARNING_CURVE_SIZES = (0.1, 0.325, 0.55, 0.775, 1.0)
LEARNING_CURVE_SCHEMA = (
    "size_no int, metric string, fit_rows bigint, train_score double, cv_score double"
)


@dataclass(frozen=True)
class ValidationTrials:
    """Training and holdout assignments for a set of trials.

    `rows` has the key, `point`, a boolean `label` and both bitmasks.
    Trial index = split index * number of sizes + size index.
    """

    rows: DataFrame
    features: Sequence[str]
    key: Sequence[str]
    row_count: int
    splits: int
    fit_rows: Sequence[int]

    @classmethod
    def draw(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        key: Sequence[str],
        splits: int = 10,
        holdout_fraction: float = 0.25,
        seed: int = 0,
        sizes: Sequence[float] = (1.0,),
    ) -> ValidationTrials:
        """Hold out exactly `holdout_fraction` of the rows per split and draw nested training sets from the rest.

        `sizes` gives the size of each training set as a fraction of the remaining rows.
        """
        if splits * len(sizes) > MAX_TRIALS:
            raise ValueError(f"splits times sizes may not exceed {MAX_TRIALS}")

        holdout_expr = f"ceil({exact_fraction_expr(holdout_fraction)})"
        train_exprs = (
            f"greatest(1, floor({exact_fraction_expr(size, f'n - {holdout_expr}')}))"
            for size in sizes
        )
        count_exprs = [
            holdout_expr,
            *(f"least(n, {holdout_expr} + {train_expr})" for train_expr in train_exprs),
        ]
        seeds = derive_split_seeds(seed, splits)
        total, (num_holdout, *train_ends), cutoffs = compute_hash_cutoffs(
            df, key, seeds, count_exprs, near=holdout_fraction
        )

        holdout_conditions, train_conditions = [], []
        for split, (holdout_cutoff, *train_cutoffs) in enumerate(cutoffs):
            for train_cutoff in train_cutoffs:
                holdout_conditions.append(f"digest_{split} <= '{holdout_cutoff}'")
                train_conditions.append(
                    f"digest_{split} > '{holdout_cutoff}' AND digest_{split} <= '{train_cutoff}'"
                )
        trials_df = df.withColumns(
            {
                f"digest_{split}": digest(key, split_seed)
                for split, split_seed in enumerate(seeds)
            }
        ).selectExpr(
            *map(quoted, key),
            f"{double_array(features)} AS point",
            f"boolean({quoted(label)}) AS label",
            f"{_bitmask_expr(holdout_conditions)} AS {HELD_OUT}",
            f"{_bitmask_expr(train_conditions)} AS {FITTED}",
        )
        return cls(
            materialize(trials_df),
            list(features),
            list(key),
            total,
            splits,
            [end - num_holdout for end in train_ends],
        )

    def __len__(self) -> int:
        return self.splits * len(self.fit_rows)

    def rows_fitted(self, trial: int) -> int:
        return self.fit_rows[trial % len(self.fit_rows)]

    def outcomes(
        self,
        predict: Callable[[int, np.ndarray], np.ndarray],
        num_settings: int,
        sides: Sequence[str] = (HELD_OUT,),
    ) -> np.ndarray:
        """Compute confusion counts, shaped sides x trials x settings x 4, in a single scan.

        `predict(trial, points)` runs on the executors and returns one boolean per point and hyperparameter setting.
        """
        shape = (len(sides), len(self), num_settings, 4)
        return sum_over_batches(
            self.rows,
            partial(_count_batch_outcomes, predict, sides, len(self.features), shape),
            shape,
        )

    def mean_scores(self, counts: np.ndarray, metric: str) -> np.ndarray:
        """Average a metric over the splits, given either training or holdout counts. Returns sizes x settings."""
        return (
            score(counts, metric)
            .reshape(self.splits, len(self.fit_rows), -1)
            .mean(axis=0)
        )

    def curve(self, counts: np.ndarray, metrics: Sequence[str]) -> Iterator[tuple]:
        """Yield the `LEARNING_CURVE_SCHEMA` rows for one setting, given counts for the sides (`FITTED`, `HELD_OUT`)."""
        for metric in metrics:
            train_scores, cv_scores = (
                self.mean_scores(side_counts, metric)[:, 0] for side_counts in counts
            )
            for size_idx, num_rows in enumerate(self.fit_rows):
                yield size_idx + 1, metric, num_rows, float(
                    train_scores[size_idx]
                ), float(cv_scores[size_idx])


def expand_feature_vector(df: DataFrame, width: int) -> tuple[DataFrame, list[str]]:
    """Add one column per element of `point`, and return the DataFrame and the new column names."""
    names = [f"_x{i}" for i in range(width)]
    return (
        df.selectExpr("*", *(f"point[{i}] AS {name}" for i, name in enumerate(names))),
        names,
    )


def is_in_trial(masks: np.ndarray, trial: int | np.ndarray) -> np.ndarray:
    """Return whether the bit for `trial` is set in each mask."""
    return (masks & (np.int64(1) << trial)) != 0


def get_best_score_index(scores: Sequence[float]) -> int:
    """Return the index of the highest score after rounding to nine decimals. Ties go to the first."""
    return int(np.argmax(np.round(scores, 9)))


def _bitmask_expr(conditions: Sequence[str]) -> str:
    return " | ".join(
        f"if({condition}, {1 << trial}L, 0L)"
        for trial, condition in enumerate(conditions)
    )


def _count_batch_outcomes(
    predict: Callable,
    sides: Sequence[str],
    width: int,
    shape: tuple,
    batch: pa.RecordBatch,
) -> np.ndarray:
    points = to_matrix(batch, "point", width)
    labels = batch["label"].to_numpy(zero_copy_only=False)
    counts = np.zeros(shape)
    for side_idx, trial in np.ndindex(shape[:2]):
        row_idx = np.flatnonzero(is_in_trial(batch[sides[side_idx]].to_numpy(), trial))
        for chunk in iter_row_slices(len(row_idx), shape[2]):
            counts[side_idx, trial] += count_outcomes(
                labels[row_idx[chunk]], predict(trial, points[row_idx[chunk]])
            )
    return counts
