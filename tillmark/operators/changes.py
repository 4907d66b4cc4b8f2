"""Inserts, updates and change detection, expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tillmark.functions.sql import select_columns, quoted, with_expressions
from tillmark.operators.keys import prepare_lookup_table


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Reorder and cast columns to match `schema`, filling missing ones with a default or null, as an insert would."""
    defaults = defaults or {}
    input_columns = set(df.columns)
    values = (
        col(quoted(name)) if name in input_columns else lit(defaults.get(name))
        for name in schema.names
    )
    return df.select(
        *(
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, schema)
        )
    )


def update_from(
    target: DataFrame, source: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Update `columns` in matched rows with the values from `source`, including nulls. Other rows are unchanged.

    Fails if `source` has duplicate join keys, since the result would be nondeterministic.
    """
    updates_df = source.dropna(subset=list(on)).select(
        *on, struct(*columns).alias("_new")
    )
    joined_df = target.join(
        prepare_lookup_table(updates_df, on, "the update's source"), list(on), "left"
    )
    update_exprs = {
        name: f"if(_new IS NULL, {quoted(name)}, _new.{quoted(name)})"
        for name in columns
    }
    return select_columns(with_expressions(joined_df, update_exprs), target.columns)


def classify_changes(
    new_df: DataFrame, old_df: DataFrame, key: Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """Add `change_kind` to `new_df` by null-safe comparison with `old_df`: 'inserted', 'updated' or 'unchanged'."""
    content = f"struct({', '.join(quoted(name) for name in new_df.columns if name not in (*key, *ignore))})"
    joined_df = new_df.join(
        old_df.selectExpr(*map(quoted, key), f"{content} AS _old"), list(key), "left"
    )
    change_expr = f"CASE WHEN _old IS NULL THEN 'inserted' WHEN _old <=> {content} THEN 'unchanged' ELSE 'updated' END"
    return joined_df.selectExpr(
        *map(quoted, new_df.columns), f"{change_expr} AS change_kind"
    )


def get_changed_rows(
    new_df: DataFrame, old_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the inserted and updated rows of `new_df` that need to be upserted into `old_df`."""
    return (
        classify_changes(new_df, old_df, key)
        .where("change_kind != 'unchanged'")
        .drop("change_kind")
    )
