"""Joins for skewed data, where a single key may account for a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, inline, isnotnull, lit, struct, xxhash64

from tillmark.operators.stacking import union_by_name


def skew_join(
    skewed_df: DataFrame, other_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can split a hot key of `skewed_df` across several tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that was just
    aggregated or joined on the key would keep its partitioning, pinning the hot key to one task. Adding a hash
    of the key to the join condition forces that side to be reshuffled. A small side is broadcast as usual.
    """
    key_hash = xxhash64(*key)
    sides = skewed_df.withColumn("_key_hash", key_hash), other_df.withColumn(
        "_key_hash", key_hash
    )
    return sides[0].join(sides[1], ["_key_hash", *key], how).drop("_key_hash")


def cogroup_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner-join the distinct rows of both sides in a single shuffle. The result stays partitioned by key.

    All rows for a key are collected into one row, so each side must have a bounded number of distinct rows per key,
    and the key must be non-null. Any number of duplicates is safe, as they are removed map-side.
    """
    sides = {"left": left, "right": right}
    struct_dfs = [
        df.select(*key, struct(*df.drop(*key).columns).alias(name))
        for name, df in sides.items()
    ]
    grouped_df = (
        union_by_name(struct_dfs)
        .groupBy(*key)
        .agg(*(collect_set(name).alias(name) for name in sides))
    )
    return (
        grouped_df.select(*key, inline("left"), "right")
        .select("*", inline("right"))
        .drop("right")
    )


def with_match_flag(df: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Add a boolean column `name` that is true if the row has a match in `keys_df` on all of `keys_df`'s columns."""
    joined_df = skew_join(
        df, keys_df.distinct().withColumn(name, lit(True)), keys_df.columns, "left"
    )
    return joined_df.withColumn(name, isnotnull(name))
