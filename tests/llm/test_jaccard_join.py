import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents,
    create_numbered_documents,
    random_text,
    random_words,
    split_words,
)
from tillmark.llm import prefix_tree
from tillmark.llm.block_join import BlockJoin
from tillmark.llm.chunks import Chunk
from tillmark.llm.components import connected_components
from tillmark.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from tillmark.llm.shingles import shingle_sets
from tillmark.runtime import create_local_df


def shingles(text, n):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_jaccard_join(texts, n, percent):
    sets = [shingles(text, n) for text in texts]
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            link_counts[a] += 1
            link_counts[b] += 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if root == high else root for root in component_ids]
    return [
        (i, len(sets[i]), component_ids[i], link_counts[i]) for i in range(len(texts))
    ]


def families(rng):
    """Generate edit chains, a large near-duplicate cluster, templated texts, exact duplicates and boilerplate."""
    texts = list(EDGE_CASE_TEXTS) * 2
    boilerplate = random_text(rng, 25)
    for length, cluster_size, chained in [
        (12, 8, True),
        (60, 25, True),
        (90, 60, False),
        (400, 12, True),
        (3000, 3, False),
    ]:
        base = random_words(rng, length)
        for _ in range(cluster_size):
            words = list(base)
            for _ in range(rng.randint(0, 1 + length // 70)):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 1)] = random_words(
                    rng, rng.randint(0, 1)
                )
            texts.append(" ".join(words))
            base = words if chained else base
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(0, 30))}" for _ in range(40)
    ]
    for n_unique_words, with_bare_template in [
        (2, False),
        (9, False),
        (9, True),
        (20, False),
        (20, True),
    ]:
        template = random_text(rng, 100)
        texts += [
            " ".join([template, *(f"id{rng.random()}" for _ in range(n_unique_words))])
            for _ in range(4)
        ]
        texts += [texts[-1], *[template] * with_bare_template]
    texts += [texts[-1].replace(" ", "\n").replace("ka", "KA"), "ONE", "two  WORDS"]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows that each block join sends to its tiles."""
    row_counts, original_join = [], BlockJoin._join

    def join_spy(self, assignments_df):
        row_counts.append(
            assignments_df.selectExpr("coalesce(sum(meets), 0)").first()[0]
        )
        return original_join(self, assignments_df)

    monkeypatch.setattr(BlockJoin, "_join", join_spy)
    return row_counts


@pytest.mark.parametrize(("n", "percent", "tile_sets"), [(3, 90, 1024), (5, 80, 7)])
def test_components_and_link_counts_match_brute_force(
    spark, like_a_cluster, n, percent, tile_sets
):
    texts = families(random.Random(n))
    expected = brute_force_jaccard_join(texts, n, percent)
    assert max(n_links for *_, n_links in expected) > 20
    assert (
        sorted(
            map(
                tuple,
                jaccard_join(
                    create_numbered_documents(spark, texts), n, percent, tile_sets
                ).collect(),
            )
        )
        == expected
    )


def test_tile_pruning_preserves_components(spark, tile_rows):
    texts = families(random.Random(3))
    expected = [row[:3] for row in brute_force_jaccard_join(texts, 3, 90)]
    assert (
        sorted(
            map(
                tuple,
                jaccard_components(
                    create_numbered_documents(spark, texts), 3, 90, tile_sets=2
                ).collect(),
            )
        )
        == expected
    )
    assert len(tile_rows) == 2 and all(tile_rows)


def test_sets_outside_dense_cluster_are_compared_with_all_sets(spark, tile_rows):
    dense_cluster = {member: [*range(20), 100 + member] for member in range(200)}
    peripheral_sets = {
        200 + member: [*range(18), 100 + member] for member in range(0, 200, 40)
    }
    isolated_pairs = {
        400 + i: [0, *range(1000 + i // 2 * 20, 1020 + i // 2 * 20)] for i in range(4)
    }
    # Each peripheral set has two unique elements. Its Jaccard similarity is 19/23 with one cluster member,
    # and 18/24 with the other members and peripheral sets.
    rows = [
        (doc_id, 21, tokens)
        for doc_id, tokens in (dense_cluster | peripheral_sets | isolated_pairs).items()
    ]
    sets_df = create_local_df(spark, rows, "doc_id long, size long, tokens array<long>")
    block_members_df = sets_df.selectExpr(
        "0L AS block",
        "doc_id",
        "size AS weight",
        "1L AS copies",
        "array(0L) AS openers",
    )

    links_df = BlockJoin(sets_df, block_members_df, 80, tile_sets=10).spanning_links()
    expected = dict.fromkeys(dense_cluster | peripheral_sets, 0) | {
        400: 400,
        401: 400,
        402: 402,
        403: 402,
    }
    assert dict(links_df.groupBy("node").min("parent").collect()) == expected
    assert sum(tile_rows) < 5 * len(rows), "all tiles would take 21 rows a set"


def test_handles_ties_null_ids_duplicate_rows_and_column_collisions(spark):
    ten_words = "a b c d e f g h i j"
    rows = [
        (1, ten_words),
        (2, ten_words[:-2]),
        (2, ten_words[:-2]),
        (3, ten_words[:-4]),
        (None, ten_words),
        (4, None),
        (5, None),
    ]
    docs = create_documents(
        spark, [(*row, 0, 0) for row in rows], "size int, component_id int"
    )
    actual = sorted(
        map(tuple, jaccard_join(docs, n=1, percent=90).collect()),
        key=lambda row: row[0] or 0,
    )
    assert actual[:4] == [
        (None, 10, None, 0),
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (2, 9, 1, 1),
    ]
    assert actual[4:] == [(3, 8, 3, 0), (4, 0, 4, 0), (5, 0, 5, 0)]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(random.Random(1), 200)
    rows = [(9, text, "a"), (4, text + " more", "b"), (7, None, "c"), (8, "other", "d")]
    docs = create_documents(spark, [*rows, rows[0], rows[1]], "size string")
    assert sorted(drop_near_duplicates(docs).collect()) == [
        (4, text + " more", "b"),
        (7, None, "c"),
        (8, "other", "d"),
    ]


def test_templated_pages_are_collapsed_before_join(spark, tile_rows):
    pages = spark.range(20_000).selectExpr(
        "id AS doc_id", f"'{random_text(random.Random(0), 40)} page ' || id AS text"
    )
    assert jaccard_join(pages).select(
        "component_id", "n_links"
    ).distinct().collect() == [(0, 19_999)]
    assert tile_rows == [0]


def test_empty_table(spark):
    assert jaccard_join(create_documents(spark, [])).collect() == []


@pytest.mark.parametrize("n", [1, 3, 5])
def test_shingle_hashing_preserves_set_and_intersection_sizes(n):
    texts = families(random.Random(0))[:80] + [
        "abcdefgh1 x",
        "abcdefgh2 x",
        "a\x00 x",
        "a x",
        "x a",
    ]
    hashed = shingle_sets(Chunk(pa.array(texts)), n)
    unhashed = [shingles(text, n) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        assert (len(hashed[a]), len(np.intersect1d(hashed[a], hashed[b]))) == (
            len(unhashed[a]),
            len(unhashed[a] & unhashed[b]),
        )


@pytest.mark.parametrize("bitmap_bytes", [64, 1 << 20])
def test_prefix_tree_filters_similar_pairs_by_first_common_token(
    monkeypatch, bitmap_bytes
):
    monkeypatch.setattr(prefix_tree, "MAX_BITMAP_BYTES", bitmap_bytes)
    rng = np.random.default_rng(0)
    sets = [
        np.flatnonzero(rng.random(150) < density) for density in rng.uniform(0.6, 1, 60)
    ]
    sets += [sets[0], sets[0][:-3], sets[1][:130]]
    sizes = np.array([len(tokens) for tokens in sets]) + rng.integers(0, 3, len(sets))
    prefix_tokens = np.array([0, 2, 3])

    def is_match(a, b):
        common = np.intersect1d(sets[a], sets[b])
        return common[0] in prefix_tokens and 100 * len(common) >= 80 * (
            sizes[a] + sizes[b] - len(common)
        )

    joined = prefix_tree.PrefixTree(sets[:40], sizes[:40]).join(
        sets, sizes, 80, prefix_tokens
    )
    expected = [(a, b) for a in range(40) for b in range(len(sets)) if is_match(a, b)]
    assert sorted((a, b) for a, matched in joined for b in matched) == expected != []


def test_connected_components_of_path_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    pairs = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 140))]
    links_df = create_local_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node long, parent long"
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 140), 500]
    ]
    assert sorted(connected_components(links_df).collect()) == expected
