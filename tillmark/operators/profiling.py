"""Data profiling: table shape, missing values, distributions and row previews."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    get,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType

from tillmark.functions.numbers import percent
from tillmark.functions.sql import as_double, select_columns, quoted
from tillmark.operators.cleaning import nullify_missing_values, split_by
from tillmark.operators.moments import column_moments
from tillmark.operators.quantiles import column_quantiles
from tillmark.operators.stacking import union_by_name
from tillmark.runtime import run_concurrently, create_local_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ["mean", "std", "min_value", *QUARTILES, "max_value"]


def column_profile(df: DataFrame) -> DataFrame:
    """Return `column_name`, `column_no`, `type_family`, `row_count` and `non_null_rows` per column, in one scan."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts_df = df.selectExpr(
        "count(1) AS row_count", f"array({count_exprs}) AS filled"
    )
    return counts_df.selectExpr(
        "row_count", "posexplode(filled) AS (place, non_null_rows)"
    ).select(
        get(lit(df.columns), "place").alias("column_name"),
        expr("place + 1 AS column_no"),
        get(
            lit([_get_type_family(field.dataType) for field in df.schema]), "place"
        ).alias("type_family"),
        "row_count",
        "non_null_rows",
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Return `missing_rows` and `pct_missing` for each column that contains nulls."""
    counts_df = column_profile(df).selectExpr(
        "column_name", "row_count - non_null_rows AS missing_rows", "row_count"
    )
    profile_df = counts_df.withColumn(
        "pct_missing", percent("missing_rows", "row_count")
    )
    return profile_df.where("missing_rows > 0").drop("row_count")


def describe(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles of finite values per `column_name`.

    Quartiles come from `column_quantiles`. `df` is scanned a few times but never shuffled.
    """
    values_df = nullify_missing_values(
        df.selectExpr(*(f"{as_double(name)} AS {quoted(name)}" for name in columns))
    )
    moments, quartiles = run_concurrently(
        df.sparkSession,
        lambda: column_moments(values_df, columns),
        lambda: column_quantiles(values_df, columns, list(QUARTILES.values()), exact),
    )
    rows = []
    for name, n, mean, variance, min_value, max_value in zip(
        columns, *(array.tolist() for array in moments)
    ):
        stddev = math.sqrt(variance * n / (n - 1)) if n > 1 else None
        statistics = (
            [mean, stddev, min_value, *quartiles[name], max_value]
            if n
            else [None] * len(STATISTICS)
        )
        rows.append((name, n, *statistics))
    schema = ", ".join(
        ["column_name string, n bigint", *(f"{name} double" for name in STATISTICS)]
    )
    return create_local_df(df.sparkSession, rows, schema)


def describe_by_condition(
    df: DataFrame, condition: Column, name: str, columns: Sequence[str]
) -> DataFrame:
    """Run `describe` on matching and non-matching rows, labeled by the flag column `name`. Omit empty subsets."""

    def describe_subset(is_match: bool, subset_df: DataFrame) -> DataFrame:
        summary_df = describe(subset_df, columns).select(lit(is_match).alias(name), "*")
        return summary_df.where(lit(not subset_df.isEmpty()))

    matched_df, unmatched_df = split_by(df, condition)
    return union_by_name(
        run_concurrently(
            df.sparkSession,
            lambda: describe_subset(True, matched_df),
            lambda: describe_subset(False, unmatched_df),
        )
    )


def value_counts(df: DataFrame, column: str, threshold_pct: float = 0) -> DataFrame:
    """Return the `count` and `pct` of each non-null value above `threshold_pct`. The denominator includes nulls."""
    counts_df = (
        df.groupBy(column)
        .count()
        .withColumn("pct", percent("count", df.selectExpr("count(1)").scalar()))
    )
    return counts_df.where(col(column).isNotNull() & (col("pct") > threshold_pct))


def head(df: DataFrame, num_rows: int, key: Sequence[str]) -> DataFrame:
    """Return the first `num_rows` rows in key order, with a 1-based `row_no`."""
    return _with_row_number(df.orderBy(*key).limit(num_rows), key)


def tail(df: DataFrame, num_rows: int, key: Sequence[str]) -> DataFrame:
    """Return the last `num_rows` rows in key order, with a 1-based `row_no` in ascending key order."""
    return _with_row_number(df.orderBy(*map(desc, key)).limit(num_rows), key)


def transpose_head(
    df: DataFrame, num_rows: int, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Transpose the first `num_rows` rows into one row per `column_name`, with `value_1`, `value_2`, ...

    The columns must have a common type. Non-finite values and positions past the last row are null.
    """
    collected_df = _collect_sorted_rows(
        nullify_missing_values(df.orderBy(*key).limit(num_rows)), key
    )
    arrays_df = collected_df.selectExpr(
        *(f"_rows.{quoted(name)} AS {quoted(name)}" for name in columns)
    )
    return arrays_df.unpivot(
        [], list(map(quoted, columns)), "column_name", "row_values"
    ).selectExpr(
        "column_name",
        *(f"get(row_values, {i}) AS value_{i + 1}" for i in range(num_rows)),
    )


def _collect_sorted_rows(limited_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate an already limited DataFrame into a single sorted array, `_rows`."""
    row_struct = struct(
        *key, *(quoted(name) for name in limited_df.columns if name not in key)
    )
    return limited_df.agg(sort_array(collect_list(row_struct)).alias("_rows"))


def _with_row_number(limited_df: DataFrame, key: Sequence[str]) -> DataFrame:
    exploded_df = _collect_sorted_rows(limited_df, key).selectExpr(
        "posexplode(_rows) AS (place, row)"
    )
    return select_columns(
        exploded_df.selectExpr("place + 1 AS row_no", "row.*"),
        ["row_no", *limited_df.columns],
    )


def _get_type_family(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    return (
        "timestamp" if isinstance(data_type, TimestampNTZType) else data_type.typeName()
    )
