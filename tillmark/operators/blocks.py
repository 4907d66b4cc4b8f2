"""Helpers for converting Arrow batches to matrices on the executors and aggregating over them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 64


def to_matrix(rows: pa.RecordBatch | pa.Table, column: str, width: int) -> np.ndarray:
    """Convert an `array<double>` column of fixed length `width` to a rows x width matrix."""
    values = rows[column]
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), width)


def iter_row_slices(
    rows: int, width: int, max_elements: int = 1 << 17
) -> Iterator[slice]:
    """Split `rows` rows into slices small enough for a `width`-column matrix of each to fit in the CPU cache."""
    step = max(1, max_elements // max(1, width))
    return (slice(start, min(rows, start + step)) for start in range(0, rows, step))


def sum_over_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a fixed-shape statistic over all batches of `df`.

    Each task emits one partial sum, and these are merged by tree aggregation. `df` should be a scan or
    materialized, because getting its partition count executes any upstream shuffle.
    """
    num_partitions = df.rdd.getNumPartitions()
    sums_df = df.mapInArrow(partial(_sum_partition, statistic, shape), "total binary")
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        sums_df = sums_df.repartition(num_partitions).mapInArrow(
            partial(_sum_partition, _merge_partial_sums, shape), "total binary"
        )
    return sum(
        (np.frombuffer(row.total).reshape(shape) for row in sums_df.collect()),
        np.zeros(shape),
    )


def _sum_partition(
    statistic: Callable, shape: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(shape)
    for batch in batches:
        if batch.num_rows:
            total += statistic(batch).reshape(shape)
    yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})


def _merge_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
    return sum(np.frombuffer(total) for total in batch["total"].to_pylist())
