"""DuckDB SQL equivalents of the general-purpose operators, used to build the jobs' SQL statements."""

from __future__ import annotations

from collections.abc import Sequence


def unpivot_sql(query: str, id_cols: str, columns: Sequence[str]) -> str:
    """Build SQL that unpivots `columns` to long format: `id_cols`, `column_name` and the double `x`."""
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"SELECT {id_cols}, unnest({list(columns)}) AS column_name, unnest([{values}]) AS x FROM ({query})"


def describe_sql(query: str, columns: Sequence[str], by: str | None = None) -> str:
    """Build SQL for the `describe` statistics, optionally grouped by the column `by`."""
    return f"""
SELECT {f"{by}, " if by else ""}column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM ({unpivot_sql(query, by or "0", columns)}) GROUP BY ALL"""


def transposed_sample_sql(
    query: str, key: str, columns: Sequence[str], sample_size: int
) -> str:
    """Build SQL for the same sample as `sample_rows`, transposed to one row per column."""
    ranked = f"SELECT *, row_number() OVER (ORDER BY md5(concat_ws(':', 'sample', {key}))) AS place FROM ({query})"
    values = ", ".join(
        f"max(x) FILTER (place = {rank}) AS value_{rank}"
        for rank in range(1, sample_size + 1)
    )
    return f"SELECT column_name, {values} FROM ({unpivot_sql(ranked, 'place', columns)}) GROUP BY column_name"


def correlation_matrix_sql(query: str, key: str, columns: Sequence[str]) -> str:
    """Build the SQL equivalent of `correlation_matrix` by self-joining the unpivoted values on `key`."""
    return f"""
WITH cells AS ({unpivot_sql(query, key, columns)})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
       if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS r
FROM cells a JOIN cells b USING ({key}) GROUP BY 1, 2"""


def binned_counts_sql(group_cols: str, query: str) -> str:
    """Build SQL that counts positive and negative outcomes per equal-width bin.

    `query` must select `group_cols`, the number of bins, the value and the outcome, in that order.
    """
    return f"""
WITH cells AS (SELECT * FROM ({query}) t({group_cols}, bins, x, outcome) WHERE x IS NOT NULL),
ranges AS (
    SELECT {group_cols}, bins, if(min(x) = max(x), if(min(x) = 0, 0.001, abs(min(x)) * 0.001), 0) AS widening,
           min(x) - widening AS bottom, max(x) + widening AS top, (max(x) - min(x)) * 0.001 AS lowering
    FROM cells GROUP BY {group_cols}, bins),
edges AS (
    SELECT {group_cols}, bin_no,
           if(bin_no = 1, bottom - lowering, bottom + (bin_no - 1) * ((top - bottom) / bins)) AS lo,
           if(bin_no = bins, top, bottom + bin_no * ((top - bottom) / bins)) AS hi
    FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin_no FROM ranges))
SELECT {group_cols}, bin_no, lo, hi, count(*) FILTER (x > lo AND x <= hi AND outcome::INT = 1) AS positives,
       count(*) FILTER (x > lo AND x <= hi AND outcome::INT = 0) AS negatives
FROM edges JOIN cells USING ({group_cols}) GROUP BY ALL"""


def is_valid_number_sql(expr: str, sql_type: str) -> str:
    """Build a SQL predicate checking that the string `expr` is null or a plain decimal number that fits `sql_type`."""
    pattern = r"-?[0-9]+(\.[0-9]+)?" if sql_type == "DOUBLE" else "-?[0-9]+"
    is_castable = f"coalesce(isfinite(try_cast({expr} AS {sql_type})::DOUBLE), false)"
    return (
        f"({expr} IS NULL OR regexp_full_match({expr}, '{pattern}') AND {is_castable})"
    )
