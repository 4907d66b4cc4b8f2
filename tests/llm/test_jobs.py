"""Validate the jobs on the sample corpus against Python reference implementations or held-out labels."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import collect_by_id, split_words
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_quality_rules import compute_expected_metrics
from tests.support import get_executed_plan
from tillmark.llm import jobs
from tillmark.llm.decontamination import MatchThresholds


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def sha256(values):
    return hashlib.sha256(",".join(values).encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(medium_dir):
    return sorted(table(medium_dir, "documents"), key=lambda doc: doc["doc_id"])


def pair_with_corpus(result, corpus):
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in rows] == [doc["doc_id"] for doc in corpus]
    return list(zip(rows, corpus))


def test_quality_scores_match_held_out_labels_without_leakage(
    spark, medium_dir, corpus, tmp_path
):
    labels = table(medium_dir, "labels")
    flipped_labels = [
        {**label, "quality": label["quality"] ^ (assign_fold(label["doc_id"], 5) == 0)}
        for label in labels
    ]
    schema = pq.read_schema(f"{medium_dir}/labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    scores = collect_by_id(jobs.quality_scores(spark, medium_dir))
    assert scores == collect_by_id(jobs.quality_scores(spark, str(tmp_path))) and len(
        scores
    ) == len(corpus)
    assert all(
        row.held_out == (assign_fold(i, 5) == 0) and row.predicted == (row.score >= 0.3)
        for i, row in scores.items()
    )
    held_out = [label for label in labels if scores[label["doc_id"]].held_out]
    is_correct = [
        scores[label["doc_id"]].predicted == label["quality"] for label in held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_language_identification_accuracy_on_held_out_documents(
    spark, medium_dir, corpus
):
    pairs = pair_with_corpus(jobs.document_languages(spark, medium_dir), corpus)
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row, _ in pairs)
    is_correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_near_duplicate_components(spark, medium_dir, corpus):
    expected = brute_force_jaccard_join([doc["text"] for doc in corpus], 3, 90)
    pairs = pair_with_corpus(jobs.near_duplicate_components(spark, medium_dir), corpus)
    for (row, _), (_, size, root, n_links) in zip(pairs, expected):
        assert row[1:] == (size, corpus[root]["doc_id"], n_links)


def test_removes_duplicate_lines(spark, medium_dir, corpus):
    pairs = pair_with_corpus(jobs.deduplicated_lines(spark, medium_dir), corpus)
    assert set(
        Counter(
            line
            for row, _ in pairs
            for line in row.text.split("\n")
            if split_words(line)
        ).values()
    ) == {1}
    assert all((row.text == doc["text"]) == (row.n_removed == 0) for row, doc in pairs)


def test_quality_ledger(spark, medium_dir, corpus):
    ledger_df = jobs.quality_ledger(spark, medium_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(ledger_df))
    quality_by_id = {
        label["doc_id"]: label["quality"] for label in table(medium_dir, "labels")
    }
    for row, doc in pair_with_corpus(ledger_df, corpus):
        assert {
            name: row[name] for name in compute_expected_metrics("")
        } == compute_expected_metrics(doc["text"])
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert row.kept == (
            not row.base_failed and quality_by_id.get(row.doc_id, row.kept)
        )


def test_token_counts(spark, medium_dir, corpus):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    for row, doc in pair_with_corpus(
        jobs.document_token_counts(spark, medium_dir), corpus
    ):
        n_tokens = len(tokenizer.encode(doc["text"], add_special_tokens=False))
        assert row[1:4] == (len(doc["text"].encode()), n_tokens, n_tokens > 512)
        assert (
            len(
                tokenizer.encode(
                    doc["text"][: row.chars_within_limit], add_special_tokens=False
                )
            )
            <= 512
        )


def test_source_mix(spark, medium_dir, corpus):
    pairs = pair_with_corpus(jobs.source_mix(spark, medium_dir), corpus)
    sampled_word_counts = Counter()
    for row, doc in pairs:
        assert row.taken <= 2 * row.size == 2 * len(split_words(doc["text"]))
        sampled_word_counts[doc["source"], row.target] += row.taken
    assert all(
        abs(n_words - target) <= 0.5
        for (_, target), n_words in sampled_word_counts.items()
    )
    assert sum(target for _, target in sampled_word_counts) == pytest.approx(
        1.5 * sum(row.size for row, _ in pairs)
    )


def test_secret_detection(spark, medium_dir, corpus):
    base_rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    pairs = pair_with_corpus(jobs.document_secrets(spark, medium_dir), corpus)
    for row, doc in pairs:
        expected_matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(base_rules)
            for match in re.finditer(pattern, doc["text"])
            if len(match[group]) >= min_length
        )
        assert row[1:4] == tuple(
            sum(rule_index == i for _, rule_index, _ in expected_matches)
            for i in range(3)
        )
        assert row.base_sha256 == sha256(span for *_, span in expected_matches)
        assert {span for *_, span in expected_matches} <= set(row.spans.split(","))
    assert any(row.n_assign for row, _ in pairs)


def test_shards(spark, medium_dir, corpus):
    pairs = pair_with_corpus(jobs.document_shards(spark, medium_dir), corpus)
    assert all(row.asDict() == {**doc, "shard": row.shard} for row, doc in pairs)
    assert {row.shard for row, _ in pairs} == set(range(64))


def test_contamination(spark, small_dir):
    corpus = sorted(table(small_dir, "documents"), key=lambda doc: doc["doc_id"])
    items = [(item["item_id"], item["text"]) for item in table(small_dir, "benchmark")]
    pairs = pair_with_corpus(jobs.benchmark_contamination(spark, small_dir), corpus)
    for row, doc in pairs:
        n_words, n_hit, _, item_ids = brute_force_contamination(
            doc["text"], items, MatchThresholds()
        )
        assert row[1:6] == (n_words, n_hit, len(item_ids), sha256(item_ids), n_hit > 0)
    assert any(row.contaminated for row, _ in pairs)
