"""Document quality classifier that uses boosted trees over full-text statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from tillmark.llm.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from tillmark.llm.chunks import scan_texts
from tillmark.llm.frames import sampling_fraction, hash_to_uniform, with_struct_fields
from tillmark.llm.text_statistics import STATISTICS, text_statistics

MAX_TRAINING_ROWS = 50_000


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a classifier that predicts `quality` (0 or 1) from text, joining `labels` to `docs` on `doc_id`.

    Training uses a deterministic sample of up to `max_rows` labelled documents. Only the sample's labels are
    broadcast, and only its features are collected. Null ids and null labels are ignored, and rows are deduplicated.
    Without training data, every score is 0.5.
    """
    sample_key = hash_to_uniform(lit("quality"), "doc_id")
    valid_labels = (
        labels.select("doc_id", "quality")
        .where(isnotnull("doc_id") & col("quality").isin(0, 1))
        .distinct()
    )
    sampled = (
        valid_labels.where(
            sample_key < sampling_fraction(valid_labels.count(), max_rows)
        )
        .orderBy(sample_key, "quality")
        .limit(max_rows)
    )
    features = scan_texts(
        lambda chunk: [list(text_statistics(chunk))], "row array<double>"
    )["row"].alias("row")
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select("doc_id", "quality", features)
    )
    table = (
        examples.distinct()
        .orderBy(sample_key, "quality", "row")
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = (
        table["row"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    )
    return fit_boosted_trees(
        feature_matrix, table["quality"].to_numpy().astype(np.float64), settings
    )


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `score`, the predicted probability of good quality, in a single scan with no shuffle.

    Scoring uses the full text and no other column, so identical texts get identical scores. A null text is scored as
    an empty string. Empty input gives empty output. An existing `score` is overwritten; other columns are preserved.
    """
    return with_struct_fields(
        docs,
        scan_texts(
            lambda chunk: [model.probabilities(text_statistics(chunk))], "score double"
        ),
    )
