"""Serialization of many narrow rows into a single compressed Arrow IPC payload.

A Spark row with a few small numbers takes around 100 bytes in a checkpoint or a sort. Rows bound for the
same task are far cheaper to store and shuffle as a single payload.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GROUPS_PER_TASK = 2


def serialize_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_tables(*payloads: bytes) -> pa.Table:
    """Deserialize and concatenate one or more payloads with the same schema."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(payload, options=options).read_all() for payload in payloads
    )


def addressed(rows: pa.Table, **address: int) -> pa.RecordBatch:
    """Build a single-row batch with the `address` keys as long columns and `rows` serialized into `parcel`."""
    return pa.record_batch(
        {
            **{name: [int(value)] for name, value in address.items()},
            "parcel": [serialize_table(rows)],
        }
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Combine a task's batches into tables of about `rows` rows."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer in `values` with the indices where it occurs."""
    sorted_indices = np.argsort(values, kind="stable")
    index_groups = np.split(
        sorted_indices, np.flatnonzero(np.diff(values[sorted_indices])) + 1
    )
    return (
        (int(values[indices[0]]), indices) for indices in index_groups if len(indices)
    )


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    group_expr: str,
    num_groups: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup both sides on `group_expr`, which has `num_groups` distinct values, and apply `func` to each group."""
    parallelism = left.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(1, min(num_groups, parallelism), num_groups // GROUPS_PER_TASK)
    key_exprs = (
        f"{group_expr} AS _group",
        f"int(pmod({group_expr}, {num_tasks})) AS task",
    )
    keyed_dfs = (df.selectExpr("*", *key_exprs) for df in (left, right))
    left, right = (
        df.toDF(*df.columns)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "_group")
        for df in keyed_dfs
    )
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )
