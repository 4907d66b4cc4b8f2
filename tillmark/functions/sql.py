"""Helpers for building SQL expression strings.

Wide projections are passed to `selectExpr` as strings, which takes one JVM call per column, whereas the
Column API takes one per operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a value as a SQL double without losing precision."""
    return f"double('{float(value)!r}')"


def as_double(name: str) -> str:
    """Return SQL that casts a numeric or boolean column to double."""
    return f"double({quoted(name)})"


def double_array(columns: Iterable[str]) -> str:
    """Return SQL that combines columns into an `array<double>`."""
    return f"array({', '.join(map(as_double, columns))})"


def constant_array(values: Iterable[float], element_type: str) -> str:
    """Return SQL that builds a numeric array from a single literal, regardless of its length."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<{element_type}>)"


def alias_expressions(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased Columns for `agg`."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order."""
    return df.selectExpr(*map(quoted, columns))


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like `withColumns`, replacing existing columns in place and appending new ones."""
    columns = {name: quoted(name) for name in df.columns}
    columns.update(
        {name: f"{expr} AS {quoted(name)}" for name, expr in expressions.items()}
    )
    return df.selectExpr(*columns.values())
