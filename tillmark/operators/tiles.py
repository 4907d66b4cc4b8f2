"""Pairwise computation partitioned into tiles of bounded size.

A tile is a pair of row shards. Its row pairs are reduced to one result per row inside the task, so the
cross product is never materialized as rows, and each call processes at most two shards regardless of input size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from tillmark.functions.sql import alias_expressions, quoted
from tillmark.operators.keys import MAX_BROADCAST_ROWS
from tillmark.runtime import materialize

# Small inputs are split into more shards to keep all cores busy, down to this minimum shard size.
MIN_SHARD_ROWS = 256
TASKS_PER_CORE, MAX_TILES_PER_TASK = 16, 64


def apply_cross_tiles(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    left_shard_rows: int,
    right_shard_rows: int,
) -> DataFrame:
    """Apply `func` to tiles that cover every left-right row pair within a `cell` exactly once.

    Both sides need a long `cell` column and a uniformly distributed long `salt` column. Each cell is sharded
    by salt into about `left_shard_rows` and `right_shard_rows` rows per shard, so a skewed cell becomes many
    normal-sized tiles. The left rows passed to `func` include `right_shard`, the index of the shard they are
    paired with. `func` is called even if the right side is empty.
    """
    shard_counts_df, num_tiles = _shards_per_cell(
        left, right, left_shard_rows, right_shard_rows
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> GroupedData:
        sharded_df = df.join(shard_counts_df, "cell").selectExpr(
            "*",
            f"pmod(salt, {side}_shards) AS {side}_shard",
            f"explode(sequence(0L, {other_side}_shards - 1)) AS {other_side}_shard",
        )
        data_cols = (quoted(name) for name in df.columns if name != "salt")
        tile_expr = "left_shard * right_shards + right_shard AS tile"
        return _group_by_tile(
            sharded_df.selectExpr(*data_cols, "right_shard", tile_expr), num_tiles
        )

    cogrouped = assign_tiles(left, "left", "right").cogroup(
        assign_tiles(right, "right", "left")
    )
    return cogrouped.applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def apply_self_join_tiles(
    df: DataFrame,
    row_count: int,
    func: Callable[[list[pa.Table]], pa.Table],
    schema: StructType,
    shard_rows: int,
) -> DataFrame:
    """Apply `func` to tiles that cover every unordered pair of the `row_count` rows exactly once.

    Rows are sharded by their long `salt` column into at most about `shard_rows` rows each. `func` is called on each
    single shard and on each unordered pair of shards, which halves the cost of a symmetric measure.
    """
    num_shards = max(
        1,
        math.ceil(row_count / shard_rows),
        min(row_count // MIN_SHARD_ROWS, math.isqrt(4 * _get_default_parallelism(df))),
    )
    sharded_df = df.selectExpr(
        "*",
        f"pmod(salt, {num_shards}) AS shard",
        f"explode(sequence(0L, {num_shards - 1})) AS partner",
    )
    tiled_df = sharded_df.selectExpr(
        "* EXCEPT (salt, shard, partner)",
        "0L AS cell",
        "sign(shard - partner) AS side",
        "greatest(shard, partner) * (greatest(shard, partner) + 1) div 2 + least(shard, partner) AS tile",
    )
    grouped = _group_by_tile(tiled_df, num_shards * (num_shards + 1) // 2)
    return grouped.applyInArrow(lambda tile: func(_split_tile_sides(tile)), schema)


def _shards_per_cell(
    left: DataFrame, right: DataFrame, left_shard_rows: int, right_shard_rows: int
) -> tuple[DataFrame, int]:
    """Return `left_shards` and `right_shards` for each cell with left rows, and the estimated total tile count."""
    combined_df = left.selectExpr("cell", "true AS is_left").union(
        right.selectExpr("cell", "false")
    )
    agg_exprs = {
        "lefts": "count_if(is_left)",
        "right_shards": f"greatest(1, ceil(count_if(NOT is_left) / {right_shard_rows}))",
    }
    cell_sizes_df = materialize(
        combined_df.groupBy("cell")
        .agg(*alias_expressions(agg_exprs))
        .where("lefts > 0")
    )
    totals = cell_sizes_df.selectExpr(
        "count(1)", "sum(lefts)", "sum(right_shards)", "sum(lefts * right_shards)"
    ).first()
    num_cells, num_left_rows, num_right_shards, num_replicated_rows = (
        total or 0 for total in totals
    )

    left_shard_rows = min(
        left_shard_rows,
        max(MIN_SHARD_ROWS, math.ceil(num_left_rows / _get_default_parallelism(left))),
    )
    shard_counts_df = cell_sizes_df.selectExpr(
        "cell", f"ceil(lefts / {left_shard_rows}) AS left_shards", "right_shards"
    )
    return (
        broadcast(shard_counts_df)
        if num_cells <= MAX_BROADCAST_ROWS
        else shard_counts_df
    ), max(num_right_shards, -(-num_replicated_rows // left_shard_rows))


def _group_by_tile(df: DataFrame, num_tiles: int) -> GroupedData:
    """Assign each cell's tiles to tasks round-robin. Spark would otherwise coalesce these small but expensive tiles."""
    num_tasks = max(
        1,
        min(num_tiles, TASKS_PER_CORE * _get_default_parallelism(df)),
        num_tiles // MAX_TILES_PER_TASK,
    )
    assigned_df = df.withColumn(
        "task", expr(f"int(pmod(hash(cell) + tile, {num_tasks}))")
    )
    # Re-alias the columns to avoid ambiguous references when both sides of a cogroup come from the same DataFrame.
    return (
        assigned_df.toDF(*assigned_df.columns)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "cell", "tile")
    )


def _split_tile_sides(tile: pa.Table) -> list[pa.Table]:
    side = tile["side"].to_numpy()
    return [tile.filter(side < 0), tile.filter(side > 0)] if side.any() else [tile]


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
