import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, levenshtein

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    create_numbered_documents,
    split_words,
)
from tillmark.llm.edit_distance import (
    bigram_parity,
    passes_parity_filter,
    within_edit_distance,
)
from tillmark.llm.line_dedup import dedup_lines, find_duplicate_lines
from tillmark.runtime import create_local_df


def apply_random_edits(rng, text, edits, alphabet):
    for _ in range(edits):
        pos = rng.choice([0, len(text), *(rng.randint(0, len(text)) for _ in range(6))])
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet), rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein(spark, edits):
    rng = random.Random(edits)
    pairs = [("", ""), ("", "ab"), ("a", "")]
    for alphabet in ["ab", "abcdé😀"] * 2000:
        text = "".join(rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 9, 30, 100])))
        pairs.append(
            (
                text,
                apply_random_edits(rng, text, rng.randint(0, 2 * edits + 2), alphabet),
            )
        )
    a, b = col("a"), col("b")
    within_threshold = levenshtein(a, b) <= edits
    passes_filter = passes_parity_filter(bigram_parity(a), bigram_parity(b), edits)
    result_df = create_local_df(spark, pairs, "a string, b string").select(
        within_threshold, within_edit_distance(a, b, edits), passes_filter
    )
    assert {(True, True), (False, False)} == {
        tuple(row[:2]) for row in result_df.collect()
    }
    assert all(row[2] for row in result_df.collect() if row[0])


def brute_force_duplicates(texts, edits, min_chars):
    rows = [
        (i, line_no, line)
        for i, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
        if split_words(line)
    ]
    with duckdb.connect() as connection:
        connection.register("lines", pa.table(list(zip(*rows)), ["id", "no", "line"]))
        return connection.sql(f"""
            SELECT late.id, late.no, bool_or(late.line = early.line)
            FROM lines late JOIN lines early ON (early.id, early.no) < (late.id, late.no)
            WHERE late.line = early.line
               OR least(len(late.line), len(early.line)) >= {min_chars}
              AND levenshtein(late.line, early.line) <= {edits}
            GROUP BY ALL ORDER BY ALL""").fetchall()


@pytest.mark.parametrize(
    ("edits", "min_chars", "bucket_lines"), [(2, 32, 256), (3, 12, 2), (1, 8, 256)]
)
def test_duplicates_match_brute_force(
    spark, like_a_cluster, edits, min_chars, bucket_lines
):
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices("abc d", k=length)) for length in [*range(3, 60), 200] * 3
    ]
    lines = [
        apply_random_edits(rng, base, rng.randint(0, edits + 1), "abc d")
        for base in base_lines
        for _ in range(3)
    ] + ["", " "] * 5
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    expected = brute_force_duplicates(texts, edits, min_chars)
    assert sum(not is_exact for *_, is_exact in expected) > 50
    duplicates_df = find_duplicate_lines(
        create_numbered_documents(spark, texts), edits, min_chars, bucket_lines
    )
    assert sorted(map(tuple, duplicates_df.collect())) == expected


def test_dedup_removes_only_later_occurrences(spark):
    notice = "Tous droits réservés à la coopérative 😀 du quai"
    long_line = "".join(random.Random(0).choices("abcdé ", k=60_000))
    rows = [
        (1, f"{notice}\nYes.\n\nYes.\n{long_line}"),
        (2, f"first\n{notice.replace('😀', '').replace('T', 't')}\n\nYet.\n"),
        (2, f"first\n{notice.replace('😀', '').replace('T', 't')}\n\nYet.\n"),
        (3, f"X{long_line[:-1]}"),
        (4, f"{notice} !!"),
        (None, notice),
    ]
    docs = create_documents(
        spark,
        [(*row, len(row[1]), 7, 8) for row in rows],
        "n_chars long, removed int, n_lines int",
    )
    result_df = dedup_lines(docs)
    assert result_df.columns == [
        "doc_id",
        "text",
        "n_chars",
        "removed",
        "n_lines",
        "n_removed",
    ]
    expected = [
        (None, notice, 1, 0),
        (1, f"{notice}\nYes.\n\n{long_line}", 5, 1),
        *[(2, "first\n\nYet.\n", 5, 1)] * 2,
        (3, "", 1, 1),
        (4, f"{notice} !!", 1, 0),
    ]
    actual = sorted(result_df.collect(), key=lambda row: row.doc_id or 0)
    assert actual == [
        (i, text, len(text), 7, n_lines, n_removed)
        for i, text, n_lines, n_removed in expected
    ]


def test_edge_case_texts_are_unchanged(spark):
    actual = collect_by_id(
        dedup_lines(create_numbered_documents(spark, EDGE_CASE_TEXTS))
    )
    assert [actual[i].text for i in range(len(EDGE_CASE_TEXTS))] == EDGE_CASE_TEXTS
    assert actual[0].n_lines == 0 and not any(row.n_removed for row in actual.values())


def test_empty_table(spark):
    assert dedup_lines(create_documents(spark, [])).collect() == []
