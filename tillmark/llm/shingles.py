"""Shingle sets: word n-grams represented as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column

from tillmark.llm.chunks import (
    Chunk,
    concat_ranges,
    hash_words,
    scan_texts,
    splitmix64_mix,
)

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(chunk: Chunk, n: int) -> list[np.ndarray]:
    """Return each text's distinct n-word shingles as sorted unsigned hashes, after ASCII lowercasing.

    A text with fewer than `n` words produces one shingle, and a text with no words produces none.
    """
    words = chunk.words()
    word_counts = words.counts
    # Pad each text with n - 1 zeros so that a short text's only shingle does not overlap the next text.
    starts = words.bounds[:-1] + (n - 1) * np.arange(len(chunk))
    padded = np.zeros(words.bounds[-1] + (n - 1) * len(chunk), np.uint64)
    padded[np.repeat(starts, word_counts) + concat_ranges(word_counts)] = hash_words(
        chunk.bytes(lower=True), words
    )

    rolling_hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for offset in range(n):
        rolling_hashes = (
            rolling_hashes * ODD_MULTIPLIER
            + padded[offset : offset + len(rolling_hashes)]
        )
    hashes = splitmix64_mix(rolling_hashes)
    sizes = np.maximum(word_counts - n + 1, word_counts > 0)
    return [
        _sorted_unique(hashes[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]


def set_summary(n: int) -> Column:
    """Return a struct with the `size` and 128-bit `digest` of a text's shingle set. Equal sets have equal digests."""

    def scan(chunk: Chunk) -> list:
        sets = shingle_sets(chunk, n)
        return [
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        ]

    return scan_texts(scan, "size long, digest binary")


def set_members(n: int, fraction: float = 1.0) -> Column:
    """Return an array of a text's shingle hashes that fall in the lowest `fraction` of the hash range."""
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def scan(chunk: Chunk) -> list:
        sets = shingle_sets(chunk, n)
        return [
            [
                shingles[: shingles.searchsorted(max_hash, "right")].view(np.int64)
                for shingles in sets
            ]
        ]

    return scan_texts(scan, "shingles array<long>")["shingles"]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
