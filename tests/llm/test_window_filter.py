import random

import numpy as np
import pytest

from tests.llm.support import collect_by_id, create_numbered_documents, random_text
from tillmark.llm import decontamination, window_filter
from tillmark.llm.window_filter import WindowFilter
from tillmark.runtime import create_local_df


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


@pytest.mark.parametrize("size_bytes", [0, 100, 100_000])
def test_no_false_negatives_at_any_filter_size(size_bytes):
    word_hashes = random_hashes(0, 5000)
    lengths = np.random.default_rng(1).choice([0, 1, 3, 10], 5000)
    lengths[-9:] = 0
    prefilter = WindowFilter(size_bytes)
    prefilter.add(word_hashes, lengths)
    assert prefilter.may_begin(word_hashes)[lengths > 0].all()


def test_rejects_reordered_and_incomplete_windows():
    word_hashes = random_hashes(0, 5000)
    prefilter = WindowFilter(30_000)
    prefilter.add(word_hashes, np.full(5000, 10))
    assert not any(
        prefilter.may_begin(probe).any()
        for probe in (word_hashes[::-1], word_hashes[:9], word_hashes[:0])
    )


@pytest.mark.parametrize(
    ("max_bytes", "expected_suspects"), [(window_filter.MAX_BYTES, 10), (1, 310)]
)
def test_later_benchmark_blocks_scan_only_candidate_texts(
    spark, monkeypatch, max_bytes, expected_suspects
):
    rng = random.Random(0)
    items = [(item_id, random_text(rng, 30)) for item_id in range(10)]
    texts = [f"Before {text} after" for _, text in items] + [
        random_text(rng, 40) for _ in range(300)
    ]
    materialized_dfs = []
    original_settle = decontamination.settle
    monkeypatch.setattr(
        decontamination,
        "settle",
        lambda df: materialized_dfs.append(original_settle(df)) or materialized_dfs[-1],
    )
    monkeypatch.setattr(window_filter, "MAX_BYTES", max_bytes)

    benchmark_df = create_local_df(spark, items, "item_id long, text string")
    rows_by_id = collect_by_id(
        decontamination.find_contamination(
            create_numbered_documents(spark, texts), benchmark_df, block_bytes=800
        )
    )
    hits = {
        doc_id: (row.n_hit, row.item_ids)
        for doc_id, row in rows_by_id.items()
        if row.n_hit
    }
    assert hits == {item_id: (30, [str(item_id)]) for item_id, _ in items}
    assert (
        len(materialized_dfs) > 2 and materialized_dfs[0].count() == expected_suspects
    )
