"""Helpers for unioning multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Apply `union_by_name`, adding a leading `source_col` that identifies each row's source."""
    return union_by_name(
        df.select(lit(source).alias(source_col), "*")
        for source, df in dfs_by_source.items()
    )
