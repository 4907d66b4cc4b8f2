import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    create_documents,
    create_numbered_documents,
    random_text,
)
from tillmark.llm.decontamination import (
    MatchThresholds,
    find_contamination,
    remove_contamination,
)
from tillmark.llm.suffix_automaton import SuffixAutomaton
from tillmark.runtime import create_local_df

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
QUESTION = "Which of the twelve rivers runs north through the old salt valley?"


def create_benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def brute_force_contamination(text, items, limits):
    word_matches = list(WORD_PATTERN.finditer(ascii_lower(text)))
    hit_positions = set()
    item_ids = set()
    words = [match[0] for match in word_matches]
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall(ascii_lower(item_text))
        ngram_size = limits.window(len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(word_matches)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    span_starts, span_ends = (
        sorted(i for i in hit_positions if i + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [
        (a, b + 1, word_matches[a].start(), word_matches[b].end())
        for a, b in zip(span_starts, span_ends)
    ]
    return (
        len(word_matches),
        len(hit_positions),
        spans,
        sorted(map(str, item_ids - {None})),
    )


@pytest.mark.parametrize(
    ("limits", "block_bytes"),
    [
        (MatchThresholds(), 1 << 20),
        (MatchThresholds(6, 0.5), 1 << 20),
        (MatchThresholds(), 300),
    ],
)
def test_find_contamination_matches_brute_force(spark, limits, block_bytes):
    rng = random.Random(0)

    def generate_text(length):
        return "".join(
            rng.choices(
                ["a ", "B, ", "é😀-", "b\n", "zz_"], [9, 5, 1, 4, 0.3], k=length
            )
        )

    items = list(
        enumerate(
            [
                *map(generate_text, [7, 8, 9, 10, 11, 12, 15, 20, 30, 40, 50, 60]),
                "zz",
                "",
                None,
            ]
        )
    )
    items += [items[3], (99, items[4][1]), (None, generate_text(25))]
    texts = [
        *EDGE_CASE_TEXTS,
        *(item_text for _, item_text in items),
        *(generate_text(rng.randint(1, 80)) for _ in range(150)),
        generate_text(9000),
    ]
    rows_by_id = collect_by_id(
        find_contamination(
            create_numbered_documents(spark, texts),
            create_benchmark(spark, items),
            limits,
            block_bytes,
        )
    )
    for i, row in rows_by_id.items():
        assert (
            row.n_words,
            row.n_hit,
            row.spans,
            row.item_ids,
        ) == brute_force_contamination(texts[i], items, limits)
    assert len(rows_by_id) == len(texts) and 30 < sum(
        row.n_hit > 0 for row in rows_by_id.values()
    ) < len(texts)


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    first = "a b c d e f g h i j"
    second = "k l m n o p q r s t"
    texts = [first[:9], first[10:], f"{first[10:]} {second[:9]}"]
    docs = create_local_df(spark, enumerate(texts), "doc_id long, text string")
    result = find_contamination(
        docs.coalesce(1), create_benchmark(spark, [(1, first), (2, second)])
    )
    assert [row.n_hit for row in result.collect()] == [0, 0, 0]


@pytest.mark.parametrize("block_bytes", [1 << 20, 25])
def test_removes_contaminated_spans_and_preserves_clean_rows(spark, block_bytes):
    clean_text = random_text(random.Random(0), 30)
    clean_rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
    ]
    contaminated_rows = [
        (4, f"{clean_text}: {QUESTION.upper()} Ünd more"),
        (5, f"So. {QUESTION}"),
        (6, f"{clean_text} red {QUESTION} fox"),
    ]
    rows = [
        (i, text, len(text or ""), "kept") for i, text in clean_rows + contaminated_rows
    ]
    docs = create_documents(spark, rows, "n_chars long, found string")
    result = remove_contamination(
        docs,
        create_benchmark(spark, [(1, QUESTION), (2, "red fox")]),
        block_bytes=block_bytes,
    )
    expected_text = f"{clean_text}: \n? Ünd more"
    assert result.columns == docs.columns
    assert Counter(map(tuple, result.collect())) == Counter(
        [*rows[:5], (4, expected_text, len(expected_text), "kept")]
    )


def test_overwrites_conflicting_output_columns(spark):
    docs = create_documents(
        spark, [(1, QUESTION, "old", "kept")], "n_hit string, found string"
    )
    row = find_contamination(docs, create_benchmark(spark, [(1, QUESTION)])).first()
    assert (row.n_hit, row.found) == (12, "kept")


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents(spark, []), create_benchmark(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            create_numbered_documents(spark, [QUESTION]), create_benchmark(spark, [])
        )
        .first()
        .n_hit
        == 0
    )


def test_automaton_state_count_is_linear_in_input_size():
    rng = random.Random(0)
    items = [(item_id, rng.choices(range(3), k=200), 10) for item_id in range(20)]
    assert len(SuffixAutomaton(items).moves) <= 2 * 20 * 200
