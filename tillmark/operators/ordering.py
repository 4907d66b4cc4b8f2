"""Skew-resistant row numbering in sort order.

A window partitioned by customer puts all rows of the largest customer into one task, and a global rank
does that with the whole table. Here rows are range-partitioned into slices on the *full* sort key, so a skewed
group spans as many slices as it needs. One shuffle assigns each slice to a task, window functions run within
each slice, and one summary row per slice provides the offsets that turn local numbers into global ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    collect_set,
    count,
    expr,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tillmark.functions.sql import constant_array, quoted
from tillmark.runtime import (
    materialize,
    materialize_compactly,
    materialize_result,
    release_shuffles,
    create_local_df,
)

SLICE_ROWS, SAMPLE_PER_SLICE = 1 << 21, 32
# Each task sorts its slice in memory, so wide rows need more slices. A value takes one word plus any string bytes.
SLICE_BYTES, WORD_BYTES = 1 << 25, 8
CARRY = "_slice int, _groups_before long, _rows_before long, _first_size long, _last_rank int, _last_size long"


def with_sequence_numbers(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    weight: str | None = None,
    lead: Sequence[str] = (),
    compact: bool = False,
) -> DataFrame:
    """Number the groups, and the rows within each group in ascending `order`. Adds:

    * `group_no`: 1, 2, 3, ... in ascending order of the `group` columns, equivalent to a global dense rank.
    * `position`: the 1-based row number within the group, or the running total of the count column `weight` if given.
    * `group_size`: the last position in the group.
    * `next_<column>` for each column in `lead`: its value in the group's next row.

    With no `group` columns, the whole table is one group. The result is materialized and cheap to reuse.
    With `compact`, the input and result go through `materialize_compactly`, so the shuffles upstream of `df` are
    released before the range shuffle is written.
    """

    def partition_and_number(rows: DataFrame) -> DataFrame:
        return _number_within_slices(
            _partition_by_range(rows, [*group, *order]), group, order, weight, lead
        )

    if compact:
        sliced_df = materialize_result(
            lambda: partition_and_number(materialize_compactly(df))
        )
    else:
        cached_df = df.select("*").persist()
        try:
            sliced_df = materialize(partition_and_number(cached_df))
            cached_rdd = cached_df.rdd
        finally:
            cached_df.unpersist()
        release_shuffles(cached_rdd)
    offsets_schema = StructType.fromDDL(CARRY)
    for name in lead:
        offsets_schema.add(f"_after_{name}", df.schema[name].dataType)
    offsets_df = create_local_df(
        df.sparkSession,
        _compute_slice_offsets(_collect_slice_boundaries(sliced_df, group, lead), lead),
        offsets_schema,
    )
    is_last_in_slice = "_rank = _last_rank AND _row = _rows"
    return sliced_df.join(broadcast(offsets_df), "_slice").selectExpr(
        *map(quoted, df.columns),
        "_groups_before + _rank AS group_no",
        "_running + if(_rank = 1, _rows_before, 0) AS position",
        "CASE _rank WHEN 1 THEN _first_size WHEN _last_rank THEN _last_size ELSE _size END AS group_size",
        *(
            f"if({is_last_in_slice}, {quoted(f'_after_{name}')}, {quoted(f'_lead_{name}')}) AS {quoted(f'next_{name}')}"
            for name in lead
        ),
    )


def with_surrogate_key(
    df: DataFrame, natural_key: Sequence[str], name: str, compact: bool = False
) -> DataFrame:
    """Add `name`, a consecutive 1-based key in ascending order of `natural_key`, which must be unique."""
    numbered_df = with_sequence_numbers(df, [], natural_key, compact=compact)
    return numbered_df.withColumnRenamed("position", name).drop(
        "group_no", "group_size"
    )


def add_row_index(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Add `name`, a consecutive 0-based index in arbitrary order, without a shuffle. Also return the row count."""
    id_exprs = "spark_partition_id() AS _slice", "monotonically_increasing_id() AS _id"
    tagged_df = materialize_compactly(df.selectExpr("*", *id_exprs))
    partition_stats = (
        tagged_df.groupBy("_slice").agg(F.min("_id"), count("*")).collect()
    )
    offsets, total_rows = {}, 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = total_rows - first_id
        total_rows += row_count
    offsets_expr = constant_array(
        (offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)), "long"
    )
    return (
        tagged_df.selectExpr(
            *map(quoted, df.columns), f"_id + {offsets_expr}[_slice] AS {quoted(name)}"
        ),
        total_rows,
    )


def _partition_by_range(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition `rows` on `key` using sampled bounds, and add the partition ID as `_slice`."""
    row_size_expr = " + ".join(
        _estimated_size_expr(quoted(field.name), field.dataType)
        for field in rows.schema
    )
    row_count, total_bytes = rows.selectExpr(
        "count(1)", f"nvl(sum({row_size_expr}), 0)"
    ).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_slices = max(
        parallelism,
        math.ceil(row_count / SLICE_ROWS),
        math.ceil(total_bytes / SLICE_BYTES),
    )
    sort_key = struct(*map(quoted, key))
    stride = max(1, row_count // (num_slices * SAMPLE_PER_SLICE))
    sample_df = rows.where(xxhash64(sort_key) % stride == 0).agg(
        array_sort(collect_set(sort_key)).alias("sample")
    )
    bounds_expr = f"transform(sequence(1L, {num_slices}), no -> get(sample, int(no * size(sample) div {num_slices})))"
    # JSON encodes bounds of any type as a single literal. Even if precision is lost, the slices are still valid ranges.
    bounds = from_json(
        lit(sample_df.selectExpr(f"to_json({bounds_expr})").first()[0]),
        sample_df.schema[0].dataType,
    )
    return rows.withColumn(
        "_slice", _bisect_bounds(sort_key, bounds, num_slices)
    ).repartitionById(num_slices, "_slice")


def _estimated_size_expr(value_expr: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, ArrayType) and isinstance(
        kind.elementType, (NumericType, StringType)
    ):
        string_bytes = (
            f"octet_length(array_join({value_expr}, ''))"
            if isinstance(kind.elementType, StringType)
            else "0"
        )
        return f"{3 * WORD_BYTES} + nvl({WORD_BYTES}L * array_size({value_expr}) + {string_bytes}, 0)"
    if isinstance(kind, ArrayType):
        element_bytes = f"aggregate({value_expr}, 0L, (total, entry) -> total + {_estimated_size_expr('entry', kind.elementType)})"
        return f"{3 * WORD_BYTES} + nvl({element_bytes}, 0)"
    if isinstance(kind, (StringType, BinaryType)):
        return f"{WORD_BYTES} + nvl(octet_length({value_expr}), 0)"
    return str(WORD_BYTES)


def _bisect_bounds(sort_key: Column, bounds: Column, num_slices: int) -> Column:
    """Count the ascending `bounds` that are less than or equal to `sort_key`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= sort_key, index + step).otherwise(
            index
        )

    return aggregate(
        lit([1 << power for power in reversed(range(num_slices.bit_length()))]),
        lit(0),
        advance,
    )


def _number_within_slices(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    weight: str | None,
    lead: Sequence[str],
) -> DataFrame:
    """Number the rows of each segment (the part of a group within one slice) independently."""
    group_cols = ", ".join(map(quoted, group))
    rank_expr = (
        f"dense_rank() OVER (PARTITION BY _slice ORDER BY {group_cols})"
        if group
        else "1"
    )
    window_spec = f"PARTITION BY _rank, _slice ORDER BY {', '.join(map(quoted, order))}"
    count_expr = f"sum({quoted(weight)})" if weight else "count(1)"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return df.selectExpr("*", f"{rank_expr} AS _rank").selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) AS _row",
        f"count(1) OVER ({window_spec} {full_frame}) AS _rows",
        f"{count_expr} OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS _running",
        f"{count_expr} OVER ({window_spec} {full_frame}) AS _size",
        *(
            f"lead({quoted(name)}) OVER ({window_spec}) AS {quoted(f'_lead_{name}')}"
            for name in lead
        ),
    )


def _collect_slice_boundaries(
    sliced_df: DataFrame, group: Sequence[str], lead: Sequence[str]
) -> list[dict[str, Any]]:
    """Collect one row per slice, in slice order, describing its first and last segments."""
    fields = [
        "_rank",
        "_size",
        *(f"{quoted(name)} AS _group_{i}" for i, name in enumerate(group)),
        *map(quoted, lead),
    ]
    segment = expr(f"struct({', '.join(fields)})")
    boundaries_df = (
        sliced_df.where("_row = 1")
        .groupBy("_slice")
        .agg(F.min(segment).alias("first"), F.max(segment).alias("last"))
    )
    return sorted(boundaries_df.toArrow().to_pylist(), key=lambda row: row["_slice"])


def _compute_slice_offsets(
    boundaries: list[dict[str, Any]], lead: Sequence[str]
) -> list[tuple]:
    """Return one `CARRY` row per slice, extended with the `lead` values of the next row in its last group."""
    group_sizes: Counter[int] = Counter()
    group_spans = []
    last_group = 0
    for previous, current in zip([None, *boundaries], boundaries):
        first_group = (
            last_group
            if previous and _is_same_group(previous["last"], current["first"])
            else last_group + 1
        )
        last_group = first_group + current["last"]["_rank"] - 1
        group_spans.append((first_group, last_group, group_sizes[first_group]))
        group_sizes.update(
            {
                first_group: current["first"]["_size"],
                last_group: current["last"]["_size"],
            }
        )

    offset_rows = []
    for current, following, (first_group, last_group, rows_before) in zip(
        boundaries, [*boundaries[1:], None], group_spans
    ):
        next_segment = (
            following["first"]
            if following and _is_same_group(current["last"], following["first"])
            else {}
        )
        offsets = (
            first_group - 1,
            rows_before,
            group_sizes[first_group],
            current["last"]["_rank"],
            group_sizes[last_group],
        )
        offset_rows.append(
            (current["_slice"], *offsets, *(next_segment.get(name) for name in lead))
        )
    return offset_rows


def _is_same_group(segment: dict[str, Any], other: dict[str, Any]) -> bool:
    """Compare group keys using Spark's grouping semantics: null equals null and NaN equals NaN."""
    key_pairs = (
        (segment[name], other[name]) for name in segment if name.startswith("_group_")
    )
    return all(a == b or (a != a and b != b) for a, b in key_pairs)
