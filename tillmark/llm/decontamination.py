"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton that is shipped to the tasks, which stream each document's words
through it. The corpus is scanned once, without a shuffle. A benchmark too large for one automaton is partitioned into
blocks. In that case one extra scan, regardless of the block count, selects candidate texts using a Bloom filter of all
windows. Only candidates are matched against the remaining automata, and their matches are joined back to the documents.
"""

from __future__ import annotations

import math
import string
from collections.abc import Hashable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tillmark.llm.chunks import Chunk, WordSpans, byte_class, hash_words, scan_texts
from tillmark.llm.frames import (
    unique_column_name,
    settle,
    with_struct_fields,
    with_text,
)
from tillmark.llm.suffix_automaton import SuffixAutomaton
from tillmark.llm.window_filter import WindowFilter
from tillmark.operators.joins import skew_join

# Words are runs of ASCII letters, digits and non-ASCII characters.
WORD_BYTES = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)

# Average bytes of item text per automaton. At this size, an automaton uses about 150 MB of task memory.
BLOCK_BYTES = 1 << 20

SPAN = "struct<first_word: int, end_word: int, start: int, end: int>"
FINDINGS = f"n_words long, spans array<{SPAN}>, item_ids array<string>"


@dataclass(frozen=True)
class MatchThresholds:
    """A word sequence shared with an item matches if it is at least `words` long or covers `coverage` of the item."""

    words: int = 10
    coverage: float = 1.0

    def window(self, item_words: int) -> int:
        return max(1, min(self.words, math.ceil(self.coverage * item_words)))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the `benchmark` items (`item_id`, `text`).

    Matching ignores ASCII case and the ASCII punctuation or whitespace between words. Adds the columns `n_words`;
    `n_hit`, the number of words in matches that meet the thresholds; `spans`, those matches, merged if overlapping or
    adjacent, as zero-based, end-exclusive word and code point offsets; and `item_ids`, sorted as strings.

    Null or empty texts have no words, and items without words match nothing. Long texts are not truncated. A match
    shared by several items lists all their ids; an item with a null id matches but is omitted from `item_ids`.
    Duplicate documents get identical results and duplicate items count once. Either input may be empty. Other columns
    are preserved unless an output column has the same name.
    """
    matches_col = unique_column_name(docs, "found")
    scanned = _scan(
        docs, col("text"), matches_col, _Benchmark(benchmark, thresholds, block_bytes)
    )
    return with_struct_fields(
        scanned,
        col(matches_col).withField(
            "n_hit", _count_span_words(col(matches_col)["spans"])
        ),
    ).drop(matches_col)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_hit_fraction: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace each span from `find_contamination` with a newline. Clean rows, including null texts, are unchanged.

    A document is dropped if more than `max_hit_fraction` of its words match, or if removing a span creates a new match
    from the surrounding words. The columns are preserved, and `n_chars` is updated along with the text.
    """
    items = _Benchmark(benchmark, thresholds, block_bytes)
    matches_col = unique_column_name(docs, "found")
    spans = col(matches_col)["spans"]
    scanned = _scan(docs, col("text"), matches_col, items)
    retained = scanned.where(
        _count_span_words(spans) <= max_hit_fraction * col(matches_col)["n_words"]
    )
    cleaned = with_text(
        retained, when(size(spans) > 0, _remove_spans(spans)).otherwise(col("text"))
    )
    residual_col = unique_column_name(cleaned, "left")
    rescanned = _scan(cleaned, when(size(spans) > 0, col("text")), residual_col, items)
    return rescanned.where(size(col(residual_col)["spans"]) == 0).drop(
        matches_col, residual_col
    )


class _Matcher:
    """The suffix automaton and vocabulary for one block of benchmark items."""

    def __init__(self, items: pa.Table, thresholds: MatchThresholds):
        words, hashes = _tokenize_and_hash(Chunk(items["text"].combine_chunks()))
        self.vocabulary = pd.Index(np.unique(hashes))
        sequences = np.split(self.vocabulary.get_indexer(hashes), words.bounds[1:-1])
        encoded = zip(items["item_id"].to_pylist(), sequences)
        entries = [
            (item_id, seq.tolist(), thresholds.window(len(seq)))
            for item_id, seq in encoded
            if len(seq)
        ]
        self.automaton = SuffixAutomaton(entries)
        self.shortest_window = min((window for _, _, window in entries), default=1)

    def scan(self, chunk: Chunk) -> list:
        words, hashes = _tokenize_and_hash(chunk)
        word_ids = self.vocabulary.get_indexer(hashes)
        hit_mask = np.zeros(len(word_ids), bool)
        items_by_text: dict[int, set[Hashable]] = {}
        for text_idx, run_start, run_end in self._stretches(word_ids, words):
            for start, stop, item_ids in self.automaton.matches(
                word_ids[run_start:run_end].tolist()
            ):
                hit_mask[run_start + start : run_start + stop] = True
                items_by_text.setdefault(text_idx, set()).update(item_ids)
        spans = [
            (
                _find_hit_spans(chunk, words, hit_mask, text_idx)
                if text_idx in items_by_text
                else []
            )
            for text_idx in range(len(chunk))
        ]
        return [
            words.counts,
            spans,
            [
                sorted(items_by_text.get(text_idx, set()) - {None})
                for text_idx in range(len(chunk))
            ],
        ]

    def _stretches(
        self, word_ids: np.ndarray, words: WordSpans
    ) -> Iterator[tuple[int, int, int]]:
        """Return runs of in-vocabulary words long enough for a window. Unknown words would only reset the automaton."""
        unknown = np.flatnonzero(word_ids < 0)
        is_boundary = np.zeros(len(word_ids) + 1, bool)
        is_boundary[unknown] = is_boundary[unknown + 1] = is_boundary[words.bounds] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)
        is_candidate = (np.diff(boundaries) >= self.shortest_window) & (
            word_ids[boundaries[:-1]] >= 0
        )
        starts = boundaries[:-1][is_candidate]
        ends = boundaries[1:][is_candidate]
        return zip(
            (words.bounds.searchsorted(starts, "right") - 1).tolist(),
            starts.tolist(),
            ends.tolist(),
        )


class _Benchmark:
    """Benchmark items, hash-partitioned into blocks. The block count is derived from their total size in bytes."""

    def __init__(
        self, benchmark: DataFrame, thresholds: MatchThresholds, block_bytes: int
    ):
        self.limits = thresholds
        self.items = benchmark.select(col("item_id").cast("string"), "text").distinct()
        self.total_bytes = self.items.agg(F.sum(octet_length("text"))).first()[0] or 0
        self.blocks = max(1, math.ceil(self.total_bytes / block_bytes))

    def matcher(self, block: int) -> _Matcher:
        return _Matcher(self._block(block), self.limits)

    @cached_property
    def windows(self) -> WindowFilter:
        """A Bloom filter of all items' shortest windows that meet the thresholds. Every longer match contains one."""
        windows = WindowFilter(self.total_bytes)
        for block in range(self.blocks):
            words, hashes = _tokenize_and_hash(
                Chunk(self._block(block)["text"].combine_chunks())
            )
            lengths = np.array(
                [self.limits.window(count) for count in words.counts], int
            )[words.owners]
            in_bounds = (
                np.arange(len(hashes)) + lengths <= words.bounds[words.owners + 1]
            )
            windows.add(hashes, lengths * in_bounds)
        return windows

    def _block(self, block: int) -> pa.Table:
        return self.items.where(
            pmod(xxhash64("item_id", "text"), lit(self.blocks)) == block
        ).toArrow()


def _scan(docs: DataFrame, text: Column, name: str, benchmark: _Benchmark) -> DataFrame:
    """Add the `FINDINGS` for `text` as struct column `name`. Blocks run sequentially, so a task holds one automaton."""

    def with_matches(df: DataFrame, text_col: Column, block: int) -> DataFrame:
        return with_struct_fields(
            df,
            struct(
                scan_texts(benchmark.matcher(block).scan, FINDINGS, text_col).alias(
                    name
                )
            ),
        )

    first_pass = with_matches(docs, text, 0)
    if benchmark.blocks == 1:
        return first_pass
    digest_col = unique_column_name(docs, "digest")
    extra_matches_col = unique_column_name(docs, "more")
    is_candidate = scan_texts(
        partial(_prefilter_texts, benchmark.windows), "suspect boolean"
    )["suspect"]
    candidates = settle(docs.select(text.alias("text")).where(is_candidate).distinct())

    def match_block(block: int) -> DataFrame:
        matched = with_matches(candidates, col("text"), block).where(
            size(col(name)["spans"]) > 0
        )
        return settle(matched.select(md5("text").alias(digest_col), name))

    extra_matches = reduce(
        DataFrame.union, map(match_block, range(1, benchmark.blocks))
    )
    matches_by_digest = extra_matches.groupBy(digest_col).agg(
        collect_set(name).alias(extra_matches_col)
    )
    joined = skew_join(
        first_pass.withColumn(digest_col, md5(text)),
        matches_by_digest,
        [digest_col],
        "left",
    )
    merged_matches = coalesce(
        aggregate(extra_matches_col, col(name), _merge_matches), col(name)
    )
    return with_struct_fields(joined, struct(merged_matches.alias(name))).drop(
        digest_col, extra_matches_col
    )


def _prefilter_texts(windows: WindowFilter, chunk: Chunk) -> list:
    """Flag each text that may contain a benchmark window."""
    words, hashes = _tokenize_and_hash(chunk)
    return [
        np.bincount(words.owners[windows.may_begin(hashes)], minlength=len(chunk)) > 0
    ]


def _merge_matches(one: Column, other: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField(
            "end_word", greatest(last["end_word"], span["end_word"])
        )
        extended = extended.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span["first_word"] <= last["end_word"], merged).otherwise(
            array_append(acc, span)
        )

    spans = aggregate(
        sort_array(concat(one["spans"], other["spans"])),
        array().cast(f"array<{SPAN}>"),
        merge_span,
    )
    item_ids = sort_array(array_union(one["item_ids"], other["item_ids"]))
    return struct(
        one["n_words"].alias("n_words"),
        spans.alias("spans"),
        item_ids.alias("item_ids"),
    )


def _count_span_words(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )


def _remove_spans(spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length("text"))
    return array_join(
        zip_with(
            starts, ends, lambda start, end: substring("text", start + 1, end - start)
        ),
        "\n",
    )


def _tokenize_and_hash(chunk: Chunk) -> tuple[WordSpans, np.ndarray]:
    words = chunk.words(WORD_BYTES)
    return words, hash_words(chunk.bytes(lower=True), words)


def _find_hit_spans(
    chunk: Chunk, words: WordSpans, hit_mask: np.ndarray, text: int
) -> list[tuple[int, int, int, int]]:
    """Return the runs of matched words in the text at index `text`, as `SPAN` values."""
    word_slice = slice(words.bounds[text], words.bounds[text + 1])
    offset = chunk.starts[text]
    starts, ends = (
        np.flatnonzero(np.diff(hit_mask[word_slice], prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_char_start = chunk.bytes()[offset : offset + chunk.sizes[text]] & 0xC0 != 0x80
    char_offsets = np.concatenate([[0], np.cumsum(is_char_start)])
    bounds = (
        char_offsets[pos - offset]
        for pos in (words.starts[word_slice][starts], words.ends[word_slice][ends - 1])
    )
    return list(zip(*(values.tolist() for values in (starts, ends, *bounds))))
