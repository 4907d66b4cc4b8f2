import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, create_documents, random_text
from tillmark.llm.prefix_bpe import PrefixCounter, Vocabulary
from tillmark.llm.token_counts import (
    max_prefix_length,
    count_tokens,
    tokens_in_prefix,
    truncate_to_budget,
)

FRAGMENTS = [
    *" \n\t\r \u0085\x1c'.!<|>-=0179aelrstvé字😀́\U00010940",
    *[
        "  ",
        "'re",
        "'ll",
        "the",
        " internationalization",
        "<|endoftext|>",
        "<|end",
        "aaaa",
        "----",
        "000",
    ],
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoded_length(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path):
    return PrefixCounter(Vocabulary(path))


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=20)
)
def test_prefix_counts_match_tokenizer(counter, encoded_length, text):
    assert counter.counts(text).tolist() == [
        encoded_length(text[:n]) for n in range(len(text) + 1)
    ]


def test_prefix_counts_match_tokenizer_on_concatenated_random_tokens(
    path, counter, encoded_length
):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(path)
    for _ in range(300):
        text = tokenizer.decode(rng.choices(range(50_256), k=6)).replace(" ", "")
        assert counter.counts(text).tolist() == [
            encoded_length(text[:n]) for n in range(len(text) + 1)
        ]


def test_counts_bytes_and_tokens_for_edge_case_rows(spark, path, encoded_length):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        random_text(random.Random(0), 100_000),
        " " * 5000 + "x",
    ]
    rows = count_tokens(
        create_documents(
            spark, [(None, text, "old") for text in texts], "n_tokens string"
        ),
        path,
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            encoded_length(row.text),
        )


def test_stored_token_steps_support_prefix_queries_and_truncation(
    spark, path, encoded_length, tmp_path
):
    text = "They're  unquestionably internationalists: 字😀<|endoftext|> and so on"
    docs = create_documents(
        spark,
        [(n, text, len(text)) for n in range(25)] + [(3, None, None)],
        "n_chars long",
    )
    count_tokens(docs, path).write.parquet(str(tmp_path / "counted"))
    counts_df = spark.read.parquet(str(tmp_path / "counted"))
    limit_col = col("doc_id")
    prefix_counts = [encoded_length(text[:length]) for length in range(len(text) + 1)]

    def get_expected_length(budget):
        return max(
            length for length, count in enumerate(prefix_counts) if count <= budget
        )

    result_df = counts_df.where("text IS NOT NULL").select(
        limit_col, tokens_in_prefix(limit_col), max_prefix_length(limit_col)
    )
    assert sorted(result_df.collect()) == [
        (i, prefix_counts[i], get_expected_length(i)) for i in range(25)
    ]
    for row in truncate_to_budget(counts_df, limit_col).collect():
        assert row.text is None or (row.text, row.n_chars) == (
            text[: get_expected_length(row.doc_id)],
            get_expected_length(row.doc_id),
        )
        assert (row.n_tokens, len(row.token_steps)) == (
            encoded_length(row.text),
            len(row.text or ""),
        )


def test_empty_table(spark, path):
    assert count_tokens(create_documents(spark, []), path).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
