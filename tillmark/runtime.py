"""Shared job utilities: scratch space, checkpoints, local DataFrames and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.session import is_local, session_settings
from tillmark.sources.files import ScratchFolder

MAX_CONCURRENT_ACTIONS = 8
ROW_GROUP_BYTES = 1 << 23
# Makes Spark delete an action's shuffle files as soon as the action finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_space: ContextVar[ExitStack | None] = ContextVar("scratch_space", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillmark-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder and delete its shuffle files. The result survives executor loss."""
    get_shared_folder(df.sparkSession)
    # A new DataFrame gets its own shuffles, so cleaning them up cannot affect other actions on `df`.
    isolated_df = df.select("*")
    checkpointed_df = isolated_df.checkpoint()
    release_shuffles(isolated_df.rdd)
    return checkpointed_df


def materialize_compactly(df: DataFrame) -> DataFrame:
    """Materialize a large, wide DataFrame as Parquet, which is far smaller than a checkpoint and allows column pruning.

    Partitioning and row order are not preserved. The files are deleted when the enclosing `scratch_space` exits,
    or when the application ends if there is none.
    """
    spark = df.sparkSession
    folder = ScratchFolder(spark, get_shared_folder(spark))
    if cleanup_stack := _scratch_space.get():
        cleanup_stack.callback(folder.remove)
    path = f"{folder.path}/rows"
    positional_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        positional_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(positional_df.schema).parquet(path).toDF(*df.columns)


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the tables written by `materialize_compactly` in this context. Do not read them afterwards."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch_space.reset, _scratch_space.set(cleanup_stack))
        yield


def materialize_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` as Parquet and delete its intermediate `materialize_compactly` tables."""
    outer_context = copy_context()
    with scratch_space():
        return outer_context.run(materialize_compactly, build())


def release_shuffles(rdd: RDD) -> None:
    """Delete the shuffle files that `rdd` depends on without waiting for garbage collection."""
    # Spark only cleans up dependencies it has already resolved; toDebugString() resolves the full lineage.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(blocking=True)


def materialize_evenly(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize `df` with balanced partitions and a deterministic row order, for iterative model fitting."""
    return materialize(df.hint("rebalance", *key).sortWithinPartitions(*key))


def collect_and_release(df: DataFrame) -> list[Row]:
    """Collect a small DataFrame and delete its shuffle files without waiting for garbage collection."""
    rows = df.rdd.collect()
    df.rdd.cleanShuffleDependencies(blocking=True)
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its exact size and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
