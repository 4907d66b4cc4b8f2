"""Key constraints, deduplication and lookup tables with unique join keys."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, broadcast, concat, count, lit, struct
from pyspark.sql.types import StructType

from tillmark.functions.sql import alias_expressions, select_columns, quoted
from tillmark.runtime import materialize

MAX_BROADCAST_ROWS = 100_000
COUNTED_ROWS_PER_TASK = 1 << 18


def prepare_lookup_table(
    df: DataFrame, key: Sequence[str], table: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Prepare a lookup table for a join on `key`, which must be unique.

    A table with at most `max_rows` rows is collected eagerly, once, and broadcast. A larger one is materialized
    for a shuffle join, where Spark splits the hot keys of the other side.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return materialize(with_uniqueness_check(df, key, table))
    if arrow_table.group_by(list(key)).aggregate([]).num_rows < arrow_table.num_rows:
        check_unique(df, key, table)
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def with_uniqueness_check(df: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Add a lazy assertion that fails on duplicate keys. The check is part of the plan and needs no extra scan."""
    return _deduplicate_with_assertion(df, key, "count(1) = 1", table)


def deduplicate_strict(df: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Deduplicate by key, failing on evaluation if rows with the same key are not exact duplicates."""
    content_hash = content_hash_expr(df.columns)
    return _deduplicate_with_assertion(
        df, key, f"min({content_hash}) = max({content_hash})", table
    )


def content_hash_expr(columns: Sequence[str]) -> str:
    """Build a hash expression for detecting conflicting rows with the same key. Null positions affect the hash."""
    return f"xxhash64({', '.join(f'{name}, isnull({name})' for name in map(quoted, columns))})"


def deduplicate(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by `key` (default: all columns).

    Spark drops duplicates before the shuffle in a batch query, but sends them all to one task in a streaming query.
    Streams are therefore first deduplicated within each Arrow batch that a task reads.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    pre_deduped_df = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_deduped_df.dropDuplicates(list(key or df.columns))


def count_duplicates(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Return each distinct row of a scan with its count in `copies`, partitioned by `partition_cols`.

    A plain aggregation holds all rows of a file split in memory even when few are duplicates. Instead, rows are
    counted per batch before the shuffle, and the number of tasks after it scales with the table's size.
    """

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*batch.schema.names, "count_all"]).to_batches()

    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / COUNTED_ROWS_PER_TASK),
    )
    batch_counts_df = df.mapInArrow(
        count_per_batch, StructType(list(df.schema)).add("count_all", "long")
    )
    return (
        batch_counts_df.repartition(num_partitions, *partition_cols)
        .groupBy(*df.columns)
        .agg(F.sum("count_all").alias("copies"))
    )


def check_unique(df: DataFrame, key: Sequence[str], table: str) -> None:
    """Eagerly check for duplicate keys and raise `ValueError` if one is found."""
    duplicate_key = (
        df.groupBy(*key)
        .agg(count("*").alias("_rows"))
        .where("_rows > 1")
        .drop("_rows")
        .first()
    )
    if duplicate_key:
        raise ValueError(f"key of {table} is not unique: {duplicate_key.asDict()}")


def _deduplicate_with_assertion(
    df: DataFrame, key: Sequence[str], assertion_expr: str, table: str
) -> DataFrame:
    agg_exprs = {
        name: f"any_value({quoted(name)})" for name in df.columns if name not in key
    }
    grouped_df = df.groupBy(*key).agg(
        *alias_expressions({**agg_exprs, "_sound": assertion_expr})
    )
    return select_columns(
        grouped_df.where(
            assert_true("_sound", _duplicate_key_message(key, table)).isNull()
        ),
        df.columns,
    )


def _duplicate_key_message(key: Sequence[str], table: str) -> Column:
    return concat(lit(f"key of {table} is not unique: "), struct(*key).cast("string"))
