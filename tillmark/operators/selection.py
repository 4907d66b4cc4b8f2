"""Exact order statistics of whole columns, without sorting or shuffling their values.

The first scan builds a bounded-size histogram of each column, recording every bucket's min and max.
Cumulative counts identify the bucket that contains each rank. A search converges when its rank is the
last in its bucket or the bucket's values are all equal, regardless of its size. Otherwise the next scan
subdivides only that bucket into a few thousand smaller ones. Each scan collects only one row per column and rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr

from tillmark.functions.sql import alias_expressions, double_array
from tillmark.runtime import create_local_df

# The value range is unknown on the first scan, so its buckets are logarithmic: 512 per doubling from 2^-20 to 2^64.
INITIAL_BUCKET_EXPR = "bigint(sign(value) * 512 * (20 + log2(least(greatest(abs(value), pow(2, -20)), pow(2, 64)))))"
REFINED_BUCKET_EXPR = "bigint((value - lo) / (hi - lo) * 4096)"
# Search state for one rank in a column of `n` values: the target is the `place`-th of the `count` values in [lo, hi].
SEARCH_SCHEMA = "column_no int, rank_no int, n long, rank long, place long, count long, lo double, hi double"


class OrderStatistic(NamedTuple):
    """The `value` at `rank` among `n` values. If later ranks tie, `cuts_ties_at` counts the ties up to this rank."""

    n: int
    rank: int
    value: float
    cuts_ties_at: int | None


def order_statistics(
    df: DataFrame, columns: Sequence[str], rank_exprs: Sequence[str]
) -> dict[str, list[OrderStatistic]]:
    """Return each column's values at `rank_exprs`, which range from 1 to its finite value count `n`; empty if n is 0."""
    values_df = df.selectExpr(
        f"posexplode({double_array(columns)}) AS (column_no, value)"
    ).where("abs(value) < double('inf')")
    histogram_df = _build_histogram(
        values_df, ["column_no"], INITIAL_BUCKET_EXPR
    ).withColumnRenamed("total", "n")
    ranks_sql = ", ".join(f"bigint({rank})" for rank in rank_exprs)
    candidates_df = histogram_df.selectExpr(
        "*", f"posexplode(array({ranks_sql})) AS (rank_no, rank)"
    )
    searches = _find_rank_buckets(candidates_df.withColumn("place", col("rank")))

    while pending := [search for search in searches if not _has_converged(search)]:
        ranges_df = create_local_df(df.sparkSession, pending, SEARCH_SCHEMA)
        in_range_df = values_df.join(broadcast(ranges_df), "column_no").where(
            "value BETWEEN lo AND hi"
        )
        refined_df = _build_histogram(
            in_range_df,
            ["column_no", "rank_no", "n", "rank", "place"],
            REFINED_BUCKET_EXPR,
        )
        searches = [*filter(_has_converged, searches), *_find_rank_buckets(refined_df)]

    stats_by_column: dict[str, list[OrderStatistic]] = {name: [] for name in columns}
    for search in sorted(searches):
        tie_position = search.place if search.place < search["count"] else None
        stats_by_column[columns[search.column_no]].append(
            OrderStatistic(search.n, search.rank, search.hi, tie_position)
        )
    return stats_by_column


def _build_histogram(
    values_df: DataFrame, group_cols: Sequence[str], bucket_expr: str
) -> DataFrame:
    """Return each bucket's `count`, `lo` and `hi`, the number of values `below` it, and its group's `total`."""
    agg_exprs = alias_expressions(
        {"count": "count(1)", "lo": "min(value)", "hi": "max(value)"}
    )
    window_prefix = f"PARTITION BY {', '.join(group_cols)} ORDER BY lo ROWS BETWEEN UNBOUNDED PRECEDING"
    buckets_df = values_df.groupBy(*group_cols, expr(bucket_expr).alias("bucket")).agg(
        *agg_exprs
    )
    return buckets_df.selectExpr(
        "*",
        f"sum(count) OVER ({window_prefix} AND CURRENT ROW) - count AS below",
        f"sum(count) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS total",
    )


def _find_rank_buckets(histogram_df: DataFrame) -> list[Row]:
    """Collect one `SEARCH_SCHEMA` row per rank, narrowed to the bucket that contains it."""
    matched_df = histogram_df.where("place > below AND place <= below + count")
    searches_df = matched_df.selectExpr(
        "column_no",
        "rank_no",
        "n",
        "rank",
        "place - below AS place",
        "count",
        "lo",
        "hi",
    )
    return searches_df.collect()


def _has_converged(search: Row) -> bool:
    return search.place == search["count"] or search.lo == search.hi
