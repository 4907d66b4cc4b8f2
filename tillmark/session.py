"""Spark sessions configured for this library."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The study's query plans generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuned for local mode, where cluster-oriented defaults slow down small stages.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:NewSize=1g -XX:MetaspaceSize=512m"
        " -XX:ReservedCodeCacheSize=512m"
    ),
}

# Target input per task in `bounded_tasks`. File and shuffle data expands 10x or more when sorted in memory.
TASK_ROWS, TASK_BYTES = 1 << 19, 1 << 24


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, overridden by `settings`. Jobs also run on any other session."""
    local_settings = LOCAL_SETTINGS if master and is_local(master) else {}
    builder = SparkSession.builder.appName("tillmark").config(
        map={**RECOMMENDED_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL specifies single-process local mode."""
    return master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(
    spark: SparkSession, rows: int, task_bytes: int = TASK_BYTES
) -> Iterator[None]:
    """Temporarily tune partitioning for about `rows` input rows, so task size stays bounded as the input grows.

    Spark coalesces small shuffle partitions but never adds more. Settings that already yield smaller tasks are kept.
    """
    partition_count_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    partition_size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    num_partitions = max(
        math.ceil(rows / TASK_ROWS),
        *(int(spark.conf.get(key) or 1) for key in partition_count_keys),
    )
    size_settings = {
        key: str(min(task_bytes, _parse_byte_size(spark.conf.get(key))))
        for key in partition_size_keys
    }
    with session_settings(
        spark,
        {**dict.fromkeys(partition_count_keys, str(num_partitions)), **size_settings},
    ):
        yield


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as '64MB', to bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * ["", *"kmgtp"].index(unit)
