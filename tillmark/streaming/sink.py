"""Exactly-once micro-batch sink for stored tables."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmark.session import session_settings
from tillmark.sources.published import StoredTable

# Arbitrarily late rows are accepted, so there is no watermark to evict state. RocksDB keeps the state off-heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Maximum input rows per state partition, write buffer budget shared by a core's partitions, and minimum buffer size.
STATE_ROWS = 1 << 21
WRITE_BUFFER_MB = 64
MIN_WRITE_BUFFER_MB = 8


class StreamingTable(NamedTuple):
    """A streaming query and its target table."""

    query: StreamingQuery
    table: StoredTable

    def caught_up(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def build_state_store_conf(spark: SparkSession, expected_rows: int) -> dict[str, str]:
    """Return the Spark config for starting a stream that will accumulate about `expected_rows` rows in total.

    Each task sorts its partition of a batch several times, and Spark never splits a state partition. With too few
    partitions, every sort spills to disk. Each partition has its own write buffer, so more partitions get smaller ones.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions_per_core = max(1, math.ceil(expected_rows / STATE_ROWS / cores))
    buffer_mb = max(MIN_WRITE_BUFFER_MB, WRITE_BUFFER_MB // partitions_per_core)
    return {
        "spark.sql.shuffle.partitions": str(cores * partitions_per_core),
        "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": str(buffer_mb),
    }


def start_table_sink(
    df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str,
    every: str | None,
) -> StreamingTable:
    """Start a query that passes each micro-batch to `write_batch`, which commits it to `table` with the given label.

    Spark replays the last batch if the query stopped before recording it in the checkpoint. If the table already has
    that batch's label, the batch goes to the noop sink so that only the streaming state is updated.
    """

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_label = f"{query_id}-{batch_id}"
        if table.label() == batch_label:
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, batch_label)

    spark = df.sparkSession
    writer = df.writeStream.outputMode(output_mode).foreachBatch(write_idempotently)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with session_settings(
        spark,
        {
            key: spark.conf.get(key, None) or value
            for key, value in STATE_STORE_CONF.items()
        },
    ):
        return StreamingTable(
            writer.start(checkpointLocation=f"{table.path}/_stream"), table
        )
