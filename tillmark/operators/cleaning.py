"""Normalization and imputation of missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillmark.functions.sql import (
    as_double,
    double_literal,
    select_columns,
    quoted,
    with_expressions,
)
from tillmark.operators.keys import prepare_lookup_table
from tillmark.operators.quantiles import group_median


def nullify_missing_values(
    df: DataFrame,
    placeholders: Mapping[str, float] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace NaN, infinities, empty strings and per-column placeholders with null in `columns` (default: all)."""
    placeholders = placeholders or {}
    nullify_exprs = {}
    for name, dtype in df.dtypes:
        column = quoted(name)
        conditions = (
            [f"{column} != {double_literal(placeholders[name])}"]
            if name in placeholders
            else []
        )
        if dtype in ("float", "double"):
            conditions.append(f"abs({column}) < double('inf')")
        elif dtype == "string":
            conditions.append(f"{column} != ''")
        if conditions and (columns is None or name in columns):
            nullify_exprs[name] = f"if({' AND '.join(conditions)}, {column}, NULL)"
    return with_expressions(df, nullify_exprs)


def fill_nulls_as_double(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the given columns to double and fill nulls; `fillna` would truncate a median of 2.5 in an int column."""
    fill_exprs = {
        name: (
            as_double(name)
            if value is None
            else f"coalesce({as_double(name)}, {double_literal(value)})"
        )
        for name, value in fill_values.items()
    }
    return with_expressions(df, fill_exprs)


def fill_group_median(
    df: DataFrame, column: str, group_cols: Sequence[str]
) -> DataFrame:
    """Fill nulls with the exact group median and add `<column>_filled`. Rows with a null group key are not filled."""
    medians_df = group_median(df.dropna(subset=list(group_cols)), group_cols, column)
    lookup_df = prepare_lookup_table(
        medians_df.selectExpr(*map(quoted, group_cols), "median AS _median"),
        group_cols,
        "the group medians",
    )
    fill_exprs = {
        column: f"coalesce({quoted(column)}, _median)",
        f"{column}_filled": f"{quoted(column)} IS NULL AND _median IS NOT NULL",
    }
    joined_df = df.join(lookup_df, list(group_cols), "left")
    return select_columns(
        with_expressions(joined_df, fill_exprs), [*df.columns, f"{column}_filled"]
    )


def split_by(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows where `condition` is true and the rows where it is false or null."""
    is_match = condition.eqNullSafe(lit(True))
    return df.where(is_match), df.where(~is_match)
