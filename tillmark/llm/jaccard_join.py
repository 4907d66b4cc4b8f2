"""Exact Jaccard similarity self-join of documents on their word n-grams, using prefix trees.

1. Deduplicate documents with identical sets, keeping one representative.
2. Prune sets with too many unique elements. A pair can differ in only so many elements and still meet the
   threshold, so these sets cannot match anything. This eliminates most of a corpus.
3. Sort the remaining sets' n-grams in one global order, rarest first. The first n-gram that two similar sets share
   then falls in a short prefix of both, and determines their blocking key.
4. Group sets that differ only in their unique n-grams, such as templated pages, and join one leader per group.
5. Split large blocks into tiles of bounded size, and join each tile using a prefix tree.
6. Emit link counts and a spanning forest per tile, never its pairs. Merge components across tiles in Spark.

When only components are needed, step 5 skips tiles between sets that are already connected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    size,
    sort_array,
    xxhash64,
)

from tillmark.llm.block_join import TILE_SETS, BlockJoin
from tillmark.llm.frames import filter_by_ids, materialize_coalesced, with_struct_fields
from tillmark.llm.shingles import set_members, set_summary
from tillmark.operators.joins import skew_join

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Step 2 samples a slice of the hash range: this factor times the fraction of a set that must be unique to prune it.
SLICE_MARGIN = 2.0


def jaccard_join(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Link documents whose sets of `n`-word shingles have a Jaccard similarity of at least `percent`.

    For each row, returns `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected component, possibly
    its own) and `n_links` (the number of other documents linked to it). Words are split on ASCII whitespace and
    compared ignoring ASCII case; a text with fewer than `n` words is a single shingle. Long texts are not truncated.

    Null or blank texts have no shingles and no links. The threshold is inclusive. Rows with the same `doc_id` are
    treated as copies of one document and get the same result; rows with a null id are never linked. Empty input
    produces an empty result. Other columns are ignored.
    """
    return _link_documents(docs, n, percent, tile_sets, BlockJoin.all_links)


def jaccard_components(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Like `jaccard_join` but without `n_links`, so a cluster of near-duplicates takes only linear work."""
    return _link_documents(docs, n, percent, tile_sets, BlockJoin.spanning_links).drop(
        "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep one row per `jaccard_join` component: the document with the minimum id, with all its columns.

    Documents without words and rows with a null id belong to no cluster and are always kept.
    """
    id_counts = (
        jaccard_components(docs, n, percent)
        .where(isnotnull("doc_id"))
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = materialize_coalesced(
        id_counts.where("component_id < doc_id OR count > 1")
    )
    unique_docs = filter_by_ids(docs, duplicates, "anti")
    duplicated_roots = duplicates.where("component_id = doc_id")
    if duplicated_roots.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, duplicated_roots, "semi").dropDuplicates(["doc_id"])
    )


def _link_documents(
    docs: DataFrame,
    n: int,
    percent: int,
    tile_sets: int,
    find_links: Callable[[BlockJoin], DataFrame],
) -> DataFrame:
    if n < 1 or not 0 < percent <= 100:
        raise ValueError("n must be positive and percent between 1 and 100")
    docs = docs.select("doc_id", "text")
    summaries = materialize_coalesced(
        with_struct_fields(docs, set_summary(n)).drop("text")
    )
    linkable = summaries.where("size > 0 AND doc_id IS NOT NULL").distinct()
    digest_groups = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), count("*").alias("copies")
    )
    members = materialize_coalesced(
        skew_join(linkable, digest_groups, ["digest"]).drop("digest")
    )
    distinct_sets = members.where("doc_id = set_id").drop("set_id")

    candidates = materialize_coalesced(_filter_candidates(docs, members, n, percent))
    ordered_sets = materialize_coalesced(
        _build_ordered_sets(
            filter_by_ids(docs, candidates, "semi"), distinct_sets, n, percent
        )
    )
    set_groups = materialize_coalesced(_group_identical_sets(ordered_sets, percent))
    links = find_links(
        BlockJoin(
            ordered_sets, _assign_blocks(ordered_sets, set_groups), percent, tile_sets
        )
    )

    components = skew_join(
        members, _resolve_components(links, set_groups), ["set_id"], "left"
    ).groupBy("doc_id")
    components = components.agg(
        F.min(coalesce("root", "set_id")).alias("root"),
        expr("max(copies - 1 + coalesce(links, 0)) AS links"),
    )
    return skew_join(summaries, components, ["doc_id"], "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )


def _max_missing_elements(percent: int) -> Column:
    """Return how many of a set's `size` elements can be missing from a matching set."""
    return expr(f"size * {100 - percent} DIV 100")


def _filter_candidates(
    docs: DataFrame, members: DataFrame, n: int, percent: int
) -> DataFrame:
    """Return the ids of the representatives that may have a match.

    Shingles in a slice of the hash range are counted across all documents, so one that is unique in the slice is
    unique in the corpus. A set with too few unique shingles to prune remains a candidate, so no links are missed.
    """
    representatives = filter_by_ids(docs, members.where("doc_id != set_id"), "anti")
    sampled_shingles = set_members(n, SLICE_MARGIN * (100 - percent) / 100)
    unique_shingles = (
        representatives.select("doc_id", explode(sampled_shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("sets"), F.min("doc_id").alias("doc_id"))
        .where("sets = 1")
        .select("doc_id", lit(-1).alias("spare"))
    )
    mismatch_budgets = members.where("doc_id = set_id").select(
        "doc_id", _max_missing_elements(percent).alias("spare")
    )
    remaining_budgets = (
        mismatch_budgets.union(unique_shingles)
        .groupBy("doc_id")
        .agg(F.sum("spare").alias("spare"))
    )
    return remaining_budgets.where("spare >= 0").select("doc_id")


def _build_ordered_sets(
    docs: DataFrame, distinct_sets: DataFrame, n: int, percent: int
) -> DataFrame:
    """Return each set's shared shingles as globally ordered `tokens`, along with the `prefix` length to probe.

    A token is a shingle hash with its log frequency in the top byte, so tokens sort rarest first. Shingles unique to
    one set would sort before all of them; they count towards `size` but are not stored.
    """
    shingled = materialize_coalesced(
        docs.select("doc_id", set_members(n).alias("shingles"))
    )
    occurrences = shingled.select("doc_id", explode("shingles").alias("shingle"))
    shared_shingles = occurrences.groupBy("shingle").count().where("count > 1")
    token = expr(
        "shiftleft(least(ceil(3 * log2(count)), 127), 56) | shiftrightunsigned(shingle, 8)"
    )
    tokens = skew_join(occurrences, shared_shingles, ["shingle"]).groupBy("doc_id")
    tokens = tokens.agg(sort_array(array_distinct(collect_list(token))).alias("tokens"))
    prefix_length = _max_missing_elements(percent) + 1 - (col("size") - size("tokens"))
    return (
        tokens.join(distinct_sets, "doc_id")
        .withColumn("prefix", prefix_length.cast("int"))
        .where("prefix > 0")
    )


def _group_identical_sets(ordered_sets: DataFrame, percent: int) -> DataFrame:
    """Group sets by size and tokens.

    Returns each set's group `leader`, the group's document count (`crowd`) and its link count within the group.
    """
    group_keys = {
        f"shape_{seed}": xxhash64(lit(seed), "size", "tokens") for seed in (0, 1)
    }
    keyed_sets = ordered_sets.withColumns(
        {**group_keys, "overlap": size("tokens").cast("long")}
    ).drop("tokens")
    groups = keyed_sets.groupBy(*group_keys).agg(
        F.min("doc_id").alias("leader"), F.sum("copies").alias("crowd")
    )
    inner_links = f"if(overlap * {100 + percent} >= {percent} * 2 * size, crowd - copies, 0) AS inner_links"
    return skew_join(keyed_sets, groups, list(group_keys)).selectExpr(
        "doc_id", "leader", "crowd", inner_links
    )


def _assign_blocks(ordered_sets: DataFrame, set_groups: DataFrame) -> DataFrame:
    """Assign each group leader to the blocks of its prefix tokens.

    A token's blocking key is the minimum id of the sets with that token in their prefix. Near-duplicates share most
    of their prefix, so they are replicated to a few blocks rather than once per token.
    """
    leaders = set_groups.where("doc_id = leader").selectExpr(
        "doc_id", "crowd AS copies"
    )
    prefixes = ordered_sets.selectExpr(
        "doc_id", "size(tokens) AS weight", "slice(tokens, 1, prefix) AS prefix"
    )
    prefixes = prefixes.join(leaders, "doc_id").select(
        "doc_id", "weight", "copies", explode("prefix").alias("token")
    )
    token_blocks = (
        prefixes.groupBy("token")
        .agg(F.min("doc_id").alias("block"), count("*").alias("sets"))
        .where("sets > 1")
    )
    assignments = skew_join(prefixes, token_blocks, ["token"]).groupBy(
        "block", "doc_id", "weight", "copies"
    )
    return materialize_coalesced(
        assignments.agg(collect_list("token").alias("openers"))
    )


def _resolve_components(links: DataFrame, set_groups: DataFrame) -> DataFrame:
    """Return the component `root` and `links` count per linked `set_id`. Group members inherit their leader's links."""
    leader_stats = links.groupBy(col("node").alias("leader"))
    leader_stats = leader_stats.agg(
        F.min("parent").alias("root"), F.sum("links").alias("links")
    )
    resolved = skew_join(set_groups, leader_stats, ["leader"], "left").selectExpr(
        "doc_id AS set_id",
        "coalesce(root, leader) AS root",
        "inner_links + coalesce(links, 0) AS links",
    )
    return resolved.where("links > 0")
