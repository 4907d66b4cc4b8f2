"""From a raw corpus to sharded training data: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous stage. Outputs are written to Parquet and read back, so no stage
depends on an executor from an earlier stage, and an interrupted run can skip the stages it already completed.

Every stage processes texts without truncation, preserves extra columns regardless of name, and returns empty output
for empty input. A null source is treated as a separate source; other nulls outside the text column have no effect.
Deduplication keeps one row per id; the other stages treat rows with the same id identically. Deduplication breaks
ties by lowest id, while tied rows in source mixing share the remaining word budget.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.llm.decontamination import remove_contamination
from tillmark.llm.frames import unique_column_name
from tillmark.llm.jaccard_join import drop_near_duplicates
from tillmark.llm.jobs import MIX_CONFIG, NUM_SHARDS
from tillmark.llm.mixing import mix_sources
from tillmark.llm.quality_rules import filter_by_policy
from tillmark.llm.sharding import assign_shards, repartition_by_shard
from tillmark.llm.tables import SCHEMAS, files_fingerprint, read_corpus
from tillmark.runtime import resolve_output_folder
from tillmark.session import build_session
from tillmark.sources.published import Output


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 80% on five-word shingles).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that match the benchmark and drop mostly contaminated documents. Null texts stay null."""
    return remove_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget.

    A document appears once per epoch in which it is sampled. Documents with no words are dropped.
    """
    epoch_col = unique_column_name(docs, "epoch")
    return mix_sources(docs, **MIX_CONFIG, epoch=epoch_col).drop(epoch_col)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a `shard` column and repartition by it. All rows are kept, regardless of their text."""
    return repartition_by_shard(assign_shards(docs, NUM_SHARDS))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the stored documents, publishing each stage's result under its name in `output`.

    Each result is labelled with the version of its input. A rerun with the same `output` therefore resumes at the
    first incomplete stage, or recomputes every stage if the document or benchmark files have changed.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = read_corpus(spark, sf_dir)
    input_version = f"{files_fingerprint(docs)},{files_fingerprint(read_corpus(spark, sf_dir, 'benchmark'))}"
    for name, stage in STAGES:
        stage_output = Output(spark, f"{output_dir}/{name}")
        is_sharded = stage is shard
        if stage_output.label() != input_version:
            result = stage(spark, docs, sf_dir)
            stage_output.publish(
                partial(
                    result.write.parquet, partitionBy="shard" if is_sharded else None
                ),
                input_version,
            )
        input_version = stage_output.folder()
        docs = spark.read.schema(
            SCHEMAS["documents"] + (", shard int" if is_sharded else "")
        ).parquet(input_version)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the results of the stages; give it again to resume",
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    options = parser.parse_args()
    print(
        f"{run(build_session(options.master), options.data, options.output).count()} rows written to the shards"
    )
