"""Deterministic random samples and splits of exact size.

Rows are ordered by the MD5 digest of `seed:key`, which is independent of row order and partitioning
and is stable across task retries. The first m rows in that hash order are selected without sorting:
an order statistic gives the cutoff digest, and each row's digest is compared against it.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    lit,
    md5,
    posexplode,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tillmark.operators.selection import OrderStatistic, order_statistics

DIGEST_DIGITS = 32
# The number of hex digits that a double can represent exactly.
LEADING_DIGITS = 13


class HashCutoffs(NamedTuple):
    """Cutoffs per seed: exactly `counts[i]` of the `total` rows have a digest of at most `digests[seed_index][i]`."""

    total: int
    counts: list[int]
    digests: list[list[str]]


def digest(key: Sequence[str], seed: int | str) -> Column:
    """Return the lowercase hex MD5 digest of `seed:key`, which defines the hash order for that seed."""
    return md5(concat_ws(":", lit(str(seed)), *key))


def uniform(key: Sequence[str], seed: int | str) -> Column:
    """Return a deterministic uniform value in [0, 1) for each key. Different seeds give independent values."""
    return shiftrightunsigned(xxhash64(lit(str(seed)), *key), 11) / float(2**53)


def exact_fraction_expr(fraction: float, count: str = "n") -> str:
    """Return a SQL expression for `fraction * count` in decimal arithmetic, so that 0.1 * 30 is exactly 3."""
    return f"{Decimal(str(fraction)):f} * ({count})"


def sample_rows(
    df: DataFrame, count: int, key: Sequence[str], seed: int | str = "sample"
) -> DataFrame:
    """Return the first `count` rows in hash order, with the digest as `draw`. Each task keeps only its top `count`."""
    return df.withColumn("draw", digest(key, seed)).orderBy("draw", *key).limit(count)


def compute_hash_cutoffs(
    df: DataFrame,
    key: Sequence[str],
    seeds: Sequence[int | str],
    counts: Sequence[str],
    near: float,
) -> HashCutoffs:
    """Find each seed's cutoff digests for `counts`, SQL expressions with values from 1 to the row count `n`.

    The search has its finest resolution around the quantile `near`, where it usually finds a cutoff in one scan.
    """
    center = int(near * 16**LEADING_DIGITS)
    hash_cols = {
        f"place_{i}": conv(
            substring(digest(key, seed), 1, LEADING_DIGITS), 16, 10
        ).cast("long")
        - center
        for i, seed in enumerate(seeds)
    }
    stats_by_seed = list(
        order_statistics(
            df.select(*key).withColumns(hash_cols), list(hash_cols), counts
        ).values()
    )

    def resolve_cutoff(seed: int | str, stat: OrderStatistic) -> str:
        prefix = format(int(stat.value) + center, f"0{LEADING_DIGITS}x")
        if stat.cuts_ties_at is None:
            return prefix.ljust(DIGEST_DIGITS, "f")
        ties_df = df.select(digest(key, seed).alias("digest")).where(
            col("digest").startswith(prefix)
        )
        return ties_df.orderBy("digest").offset(stat.cuts_ties_at - 1).first()[0]

    if not stats_by_seed[0]:
        return HashCutoffs(0, [0] * len(counts), [[""] * len(counts) for _ in seeds])
    digests = [
        [resolve_cutoff(seed, stat) for stat in stats]
        for seed, stats in zip(seeds, stats_by_seed)
    ]
    return HashCutoffs(
        stats_by_seed[0][0].n, [stat.rank for stat in stats_by_seed[0]], digests
    )


def build_holdout_flags(
    df: DataFrame, key: Sequence[str], seeds: Sequence[int | str], fraction: float
) -> list[Column]:
    """Return one predicate per seed that matches exactly `fraction` of the rows, rounded up. Keys must be unique."""
    if not 0 < fraction < 1:
        raise ValueError(f"the held-out share must lie between 0 and 1: {fraction}")
    cutoffs = compute_hash_cutoffs(
        df, key, seeds, [f"ceil({exact_fraction_expr(fraction)})"], near=fraction
    ).digests
    return [digest(key, seed) <= cutoff for seed, (cutoff,) in zip(seeds, cutoffs)]


def with_test_flag(
    df: DataFrame, key: Sequence[str], test_fraction: float = 0.25, seed: int = 0
) -> DataFrame:
    """Add `is_test`, true for exactly `test_fraction` of the rows, rounded up."""
    return df.withColumn(
        "is_test", build_holdout_flags(df, key, [seed], test_fraction)[0]
    )


def derive_split_seeds(seed: int, num_splits: int) -> list[str]:
    """Derive one seed for each of `num_splits` independent splits."""
    return [f"{seed}:{split_no}" for split_no in range(num_splits)]


def repeated_splits(
    df: DataFrame,
    key: Sequence[str],
    num_splits: int = 10,
    test_fraction: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Return one row per key and `split_no` with a `held_out` flag. A row may be held out in several splits or none."""
    flags = build_holdout_flags(
        df, key, derive_split_seeds(seed, num_splits), test_fraction
    )
    return df.select(*key, posexplode(array(*flags)).alias("split_no", "held_out"))
