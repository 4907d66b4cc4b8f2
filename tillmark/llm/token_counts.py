"""Token counts for every prefix of each text, so that truncation and budget checks need no re-tokenization."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    left,
    lit,
    octet_length,
    struct,
    substring,
)

from tillmark.llm.chunks import Chunk, scan_texts
from tillmark.llm.frames import unique_column_name, with_struct_fields, with_text
from tillmark.llm.prefix_bpe import PrefixCounter, Vocabulary


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `token_steps` using the byte-level BPE from a `tokenizers` JSON file.

    `token_steps` is delta-encoded with one signed byte per code point; the first i deltas sum to the exact token count
    of the first i code points. A special token's string in a text counts as that token. No tokens are added or
    truncated.

    Null texts are treated as empty (0 tokens), and long texts are counted in full. Counts depend only on the text, so
    null ids and duplicate rows pass through. Empty input gives empty output. Existing output columns are overwritten;
    other columns are preserved.
    """
    counter = _TaskCounter(Vocabulary(tokenizer_path))
    return with_struct_fields(
        docs,
        scan_texts(counter.scan, "n_bytes long, n_tokens long, token_steps binary"),
    )


def tokens_in_prefix(
    prefix_length: Column | int, steps_col: Column | str = "token_steps"
) -> Column:
    """Return the token count of a text's first `prefix_length` code points, or null if `prefix_length` is null."""

    def lookup(steps_batch: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = zip(steps_batch.to_pylist(), lengths.to_pylist())
        return pa.array(
            [
                None if n is None else _decode_prefix_counts(steps[: max(n, 0)])[-1]
                for steps, n in rows
            ],
            pa.int64(),
        )

    return arrow_udf(lookup, "long")(steps_col, lit(prefix_length))


def max_prefix_length(
    budget: Column | int, steps_col: Column | str = "token_steps"
) -> Column:
    """Return the code point length of the longest prefix with at most `budget` tokens, or null if `budget` is null.

    Token counts can decrease as a word is completed, so this prefix may be longer than the first one over the budget.
    """

    def lookup(steps_batch: pa.Array, budgets: pa.Array) -> pa.Array:
        rows = zip(steps_batch.to_pylist(), budgets.to_pylist())
        lengths = [
            (
                None
                if n is None
                else np.flatnonzero(_decode_prefix_counts(steps) <= max(n, 0))[-1]
            )
            for steps, n in rows
        ]
        return pa.array(lengths, pa.int64())

    return arrow_udf(lookup, "long")(steps_col, lit(budget))


def truncate_to_budget(counted_df: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate texts from `count_tokens` to their longest prefix within `budget`, updating the counts and `n_chars`."""
    length_col = unique_column_name(counted_df, "length")
    length = coalesce(length_col, F.length("token_steps")).cast("int")
    truncated_df = with_text(
        with_struct_fields(
            counted_df, struct(max_prefix_length(budget).alias(length_col))
        ),
        left("text", length),
    )
    counts = {
        "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
        "n_tokens": tokens_in_prefix(length),
        "token_steps": substring("token_steps", 1, length),
    }
    return truncated_df.withColumns(counts).drop(length_col)


class _TaskCounter:
    """Ships the vocabulary to each task and lazily builds the search structures there."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    @cached_property
    def counter(self) -> PrefixCounter:
        return PrefixCounter(self.vocabulary)

    def scan(self, chunk: Chunk) -> list:
        counts = [self.counter.counts(text) for text in chunk.texts.to_pylist()]
        return [
            chunk.sizes,
            [row[-1] for row in counts],
            [np.diff(row).astype(np.int8).tobytes() for row in counts],
        ]


def _decode_prefix_counts(steps: bytes) -> np.ndarray:
    return np.frombuffer(b"\0" + steps, np.int8).cumsum(dtype=np.int64)
