"""Jobs that run each corpus operator on a full stored corpus with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    to_json,
    transform,
)

from tillmark.llm import (
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    token_counts,
)
from tillmark.llm.frames import word_count
from tillmark.llm.tables import read_corpus
from tillmark.runtime import resolve_output_folder

MIX_CONFIG = {
    "weights": mixing.repeating_weights(5, 2, 1),
    "scale": 1.5,
    "max_epochs": 2,
}
NUM_SHARDS = 64
MIN_QUALITY = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels of 80% of the documents, then score every document."""
    docs = _read_texts(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = quality_classifier.fit_quality_classifier(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with at least 90% Jaccard similarity on three-word shingles."""
    return jaccard_join.jaccard_join(_read_texts(spark, data_dir), n=3, percent=90)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, either exactly or within two edits."""
    return line_dedup.dedup_lines(_read_texts(spark, data_dir))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and failed rules, and evaluate the base and current policies."""
    ledger = quality_rules.apply_policy(
        quality_rules.build_ledger(_read_texts(spark, data_dir))
    ).drop("text")
    evaluated = ledger.withColumn("base_failed", ~quality_rules.BASE_POLICY.keeps())
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and the characters that fit within 512 tokens.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_counts.count_tokens(_read_texts(spark, data_dir), path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        token_counts.max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language ID model on 75% of the documents, then predict the language of every document."""
    held_out = _assign_fold(4) == 2
    model = language_id.fit_language_model(
        read_corpus(spark, data_dir).where(~held_out)
    )
    predictions = language_id.identify_language(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 150% of the corpus word count, with cycling source weights 5, 2, 1 and at most two epochs."""
    plan = mixing.plan_mix(
        read_corpus(spark, data_dir), word_count("text"), **MIX_CONFIG
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets detected in each document, with counts and a digest of the three base rules' matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    return secret_scan.find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _digest(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards and return the written data."""
    sharded = sharding.assign_shards(read_corpus(spark, data_dir), NUM_SHARDS)
    return sharding.write_shards(
        sharded, f"{resolve_output_folder(spark, output)}/shards"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark overlap in each document: matches of ten or more words, or of an entire shorter item."""
    matches = decontamination.find_contamination(
        _read_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        to_json("spans").alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _digest(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)
