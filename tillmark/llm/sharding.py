"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next free slot
in round-robin order. Slot counts per shard therefore differ by at most one, and adding or removing a shard reassigns
few documents from the other shards. A document goes to the shard that owns the slot its id hashes to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tillmark.llm.frames import unique_column_name
from tillmark.runtime import create_local_df

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 21


def build_lookup_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot. Keep `size` fixed when resharding, with at least 100 slots per shard."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime up to {MAX_TABLE_SIZE}")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(
            "shards must be distinct, at least one, and no more than the table has slots"
        )
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, size)) for shard in sorted(shards)]
    )
    for shard, permutation in islice(round_robin, size):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    docs: DataFrame, shards: int | Sequence[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add `shard`, chosen from the given shard ids or from 0 to `shards` - 1. A broadcast join avoids a shuffle.

    Assignment depends only on `doc_id`, so null, empty and long texts need no special handling. Rows with the same id
    share a shard, as do rows with null ids. Empty input gives empty output. Other columns are preserved; an existing
    `shard` column is overwritten.
    """
    slot_to_shard = build_lookup_table(
        range(shards) if isinstance(shards, int) else shards, table_size
    )
    slot_col = unique_column_name(docs, "slot")
    lookup_df = create_local_df(
        docs.sparkSession, enumerate(slot_to_shard), f"{slot_col} long, shard int"
    )
    doc_slot = pmod(xxhash64(col("doc_id").cast("string")), lit(table_size))
    return (
        docs.drop("shard")
        .join(broadcast(lookup_df), doc_slot == col(slot_col))
        .drop(slot_col)
    )


def repartition_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Repartition by shard and randomize the row order within each. Spark splits large shards across tasks.

    The sort key is a hash of the row's id and input position, so copies of a document from different epochs are spread
    out, and the order is deterministic for the same input.
    """
    sort_col = unique_column_name(sharded_df, "draw")
    keyed_df = sharded_df.withColumn(
        sort_col, xxhash64("doc_id", monotonically_increasing_id())
    )
    return (
        keyed_df.hint("rebalance", "shard")
        .sortWithinPartitions("shard", sort_col)
        .drop(sort_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to `path`, which must not exist yet, and return the written rows."""
    repartition_by_shard(sharded_df).write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. Since `size` is prime, any stride visits every slot."""
    offset, stride = (
        xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
    )
    return (slot % size for slot in count(offset, stride % (size - 1) + 1))
