"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from tillmark.functions.sql import quoted
from tillmark.runtime import materialize
from tillmark.session import session_settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_IDS = 2_000_000
MIN_TASK_ROWS = 2000


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often the body or its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and have Spark clean up its upstream shuffle files immediately."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df.select("*"))


def materialize_coalesced(df: DataFrame) -> DataFrame:
    """Checkpoint with `settle` and coalesce small partitions, for results that may be far smaller than their input."""
    checkpointed = settle(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return checkpointed.coalesce(
        max(parallelism, checkpointed.coalesce(parallelism).count() // MIN_TASK_ROWS)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns with the same names.

    The struct is evaluated once per row. With a plain projection, the optimizer would inline the whole expression
    into every downstream filter; a generator blocks that predicate pushdown.
    """
    unpacked = inline(array(struct_col))
    new_columns = {name.lower() for name in df.select(unpacked).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in new_columns),
        unpacked,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and update `n_chars`, if present, for rows whose text changed."""
    temp_col = unique_column_name(docs, "new_text")
    updates = {"text": col(temp_col)}
    if "n_chars" in docs.columns:
        length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(
            col("text").eqNullSafe(col(temp_col)), col("n_chars")
        ).otherwise(length)
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)


def filter_by_ids(
    docs: DataFrame, ids: DataFrame, how: str, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Filter `docs` with a "semi" or "anti" join on `doc_id`. `ids` is evaluated twice, so it should be cheap to read.

    Up to `max_broadcast` ids are broadcast to avoid shuffling the texts; larger sets use a shuffle join.
    """
    ids = ids.select("doc_id")
    joined = docs.join(
        broadcast(ids) if ids.count() <= max_broadcast else ids, "doc_id", how
    )
    return joined.select(*map(quoted, docs.columns))


def hash_to_uniform(*key: Column | str) -> Column:
    """Hash `key` to a deterministic pseudo-random number in [0, 1), so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*key), 11) / float(1 << 53)


def sampling_fraction(total_rows: int, sample_size: int) -> float:
    """Return a fraction that oversamples slightly, to yield at least `sample_size` rows with very high probability."""
    return min(1.0, (sample_size + 8 * sample_size**0.5 + 30) / max(total_rows, 1))
