"""Numeric expressions that return null instead of raising when the result is undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, try_divide, try_multiply

from tillmark.functions.sql import quoted


def percent(part: Column | str, total: Column | str) -> Column:
    """Return 100 * part / total as an unrounded double, or null if `total` is zero."""
    return try_divide(try_multiply(lit(100.0), part), total)


def rounded_percent(part: str, total: str) -> Column:
    """Return 100 * part / total for two count expressions as decimal(5,2), with exact half-up rounding.

    Returns null if `total` is zero.
    """
    basis_points = f"(20000 * CAST({part} AS decimal(20,0)) + ({total})) div nullif(2 * ({total}), 0)"
    return expr(f"CAST(({basis_points}) * 0.01 AS decimal(5,2))")


def truncate_to_tens(column: str) -> Column:
    """Truncate toward zero to a multiple of ten, returning null if the result does not fit in an int."""
    return expr(f"try_multiply(try_cast({quoted(column)} / 10 AS int), 10)")


def scaled_quantity(quantity: str, numerator: str, denominator: str) -> Column:
    """Compute quantity * numerator / denominator for decimal(18,4) columns, rounding once, half away from zero.

    Returns null if any input is null, the denominator is 0 or the result overflows decimal(18,4). Uses integer
    division to avoid double rounding, since Spark's decimal division would round to six places first.
    """
    q, n, d = map(quoted, (quantity, numerator, denominator))
    q_units, n_units, d_units = (
        f"CAST(abs({name}) * 10000 AS decimal(18,0))" for name in (q, n, d)
    )
    units = f"({q_units} * {n_units} + ({d_units} div 2)) div {d_units}"
    estimate = f"try_divide(double({q}) * double({n}), double({d}))"
    return expr(
        f"""CASE WHEN {n} = {d} AND {d} != 0 THEN {q}
                 WHEN abs({estimate}) < 2e14
                 THEN try_cast(({units}) * bigint(sign({estimate})) * 0.0001 AS decimal(18,4)) END"""
    )
