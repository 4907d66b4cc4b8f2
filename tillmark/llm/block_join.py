"""Blocked set-similarity join using prefix trees over tiles of bounded size.

Each block's sets are hash-partitioned, and a tile is a pair of partitions. Counting links requires every tile. Finding
connected components can skip sets already known to be connected, so a large near-duplicate cluster takes linear work.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillmark.llm.components import connected_components
from tillmark.llm.frames import materialize_coalesced
from tillmark.llm.prefix_tree import PrefixTree
from tillmark.operators.joins import skew_join

# Target average size of a block partition, in sets and in tokens.
TILE_SETS = 1024
TILE_TOKENS = 1 << 20

# Up to this many partitions, joining all tiles of a block is cheaper than working out which ones to prune.
FEW_PARTS = 4


@dataclass(frozen=True)
class BlockJoin:
    """Set-similarity self-join within blocks.

    `sets` has `doc_id`, `size` and sorted `tokens`. `visits` assigns sets to blocks, with columns `block`, `doc_id`,
    `weight` (token count), `copies` (number of documents the set represents) and `openers` (the set's tokens that
    belong to the block). Each pair is linked in the block of its lowest common token.

    Both public methods return a few rows per linked `node`; the minimum `parent` among them is its component ID.
    """

    sets: DataFrame
    visits: DataFrame
    percent: int
    tile_sets: int = TILE_SETS

    def all_links(self) -> DataFrame:
        """Compare all pairs of sets in each block. A node's `links` sum to the number of documents it matches."""
        links_df = self._join(self._dealt().withColumn("meets", col("parts")))
        return _union_components(links_df, _find_components(links_df))

    def spanning_links(self) -> DataFrame:
        """Find the same components as `all_links` without exact counts: `links` only shows that a node has a match.

        In a large block, each set is first compared with a single partition, which merges a near-duplicate cluster
        into one component. Sets outside the block's largest component are then compared with all others, so every
        skipped pair is already connected.
        """
        is_large_block = col("parts") > FEW_PARTS
        parts_to_compare = when(is_large_block & (col("part") > 0), 1).otherwise(
            col("parts")
        )
        links_df = self._join(self._dealt().withColumn("meets", parts_to_compare))
        components_df = _find_components(links_df)
        large_blocks_df = self._blocks().where(is_large_block)
        if large_blocks_df.isEmpty():
            return _union_components(links_df, components_df)
        extra_links_df = self._join(
            self._outsiders_first(
                skew_join(self.visits, large_blocks_df, ["block"], "semi"),
                components_df,
            )
        )
        return _union_components(
            links_df.union(extra_links_df),
            _find_components(_union_components(extra_links_df, components_df)),
        )

    def _parts(self, condition: Column) -> Column:
        """Return the number of partitions needed for the rows of a block that match `condition`."""
        total_weight = F.sum(when(condition, col("weight")))
        return ceil(
            greatest(count_if(condition) / self.tile_sets, total_weight / TILE_TOKENS)
        )

    def _blocks(self) -> DataFrame:
        return self.visits.groupBy("block").agg(self._parts(lit(True)).alias("parts"))

    def _dealt(self) -> DataFrame:
        return skew_join(self.visits, self._blocks(), ["block"]).withColumn(
            "part", _hash_partition_id("parts")
        )

    def _outsiders_first(
        self, assignments_df: DataFrame, components_df: DataFrame
    ) -> DataFrame:
        """Assign sets outside a block's largest component to its first partitions.

        Sets inside the largest component are compared only with those partitions.
        """
        roots_df = components_df.selectExpr("node AS doc_id", "parent AS root")
        with_roots_df = skew_join(
            assignments_df, roots_df, ["doc_id"], "left"
        ).withColumn("root", coalesce("root", "doc_id"))
        sizes_df = with_roots_df.groupBy("block", "root").count()
        largest_df = sizes_df.groupBy("block").agg(
            F.max(struct("count", "root"))["root"].alias("largest")
        )
        joined_df = materialize_coalesced(
            skew_join(with_roots_df, largest_df, ["block"])
        )
        in_largest = col("root") == col("largest")
        part_counts_df = joined_df.groupBy("block").agg(
            self._parts(~in_largest).alias("outer"),
            self._parts(in_largest).alias("inner"),
        )
        outer_parts = col("outer")
        return skew_join(
            joined_df, part_counts_df.where(outer_parts > 0), ["block"]
        ).withColumns(
            {
                "part": when(
                    in_largest, outer_parts + _hash_partition_id("inner")
                ).otherwise(_hash_partition_id("outer")),
                "meets": when(in_largest, outer_parts).otherwise(
                    outer_parts + col("inner")
                ),
            }
        )

    def _join(self, partitioned_df: DataFrame) -> DataFrame:
        """Join each `part` with the first `meets` partitions of its block."""
        tiles = (
            partitioned_df.join(self.sets.select("doc_id", "size", "tokens"), "doc_id")
            .withColumn("other", explode(sequence(lit(0), col("meets") - 1)))
            .withColumns(
                {"stored": least("part", "other"), "probing": greatest("part", "other")}
            )
            .select(
                "block",
                "stored",
                "probing",
                "part",
                "doc_id",
                "size",
                "copies",
                "tokens",
                "openers",
            )
            .groupBy("block", "stored", "probing")
        )
        threshold_pct = self.percent
        links_df = tiles.applyInArrow(
            lambda tile: _join_tile(tile, threshold_pct),
            "node long, parent long, links long",
        )
        return materialize_coalesced(links_df)


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("doc_id"), num_partitions_col)


def _find_components(links_df: DataFrame) -> DataFrame:
    return connected_components(links_df.where("parent < node"))


def _union_components(links_df: DataFrame, components_df: DataFrame) -> DataFrame:
    return links_df.union(components_df.withColumn("links", lit(0)))


def _join_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return each linked set's smallest connected ID and number of matching documents within a tile."""
    ids, sizes, copies, part_ids = (
        tile[name].to_numpy() for name in ("doc_id", "size", "copies", "part")
    )
    build_rows, probe_rows = (
        np.flatnonzero(part_ids == tile[side][0].as_py())
        for side in ("stored", "probing")
    )
    tokens = tile["tokens"].to_numpy()
    roots = ids.astype(np.int64)
    link_counts = np.zeros(len(ids), np.int64)
    if len(build_rows) and len(probe_rows):
        block_tokens = np.unique(tile["openers"].combine_chunks().flatten().to_numpy())
        tree = PrefixTree(tokens[build_rows], sizes[build_rows])
        for build_idx, matches in tree.join(
            tokens[probe_rows], sizes[probe_rows], threshold_pct, block_tokens
        ):
            row = build_rows[build_idx]
            matched_rows = probe_rows[matches]
            matched_rows = matched_rows[
                (part_ids[matched_rows] != part_ids[row]) | (matched_rows > row)
            ]
            link_counts[row] += copies[matched_rows].sum()
            link_counts[matched_rows] += copies[row]
            if (roots[matched_rows] != roots[row]).any():
                roots_to_merge = np.append(roots[matched_rows], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table(
        {"node": ids.astype(np.int64), "parent": roots, "links": link_counts}
    ).filter(link_counts > 0)
