"""A Bloom filter over word windows (n-grams), used to discard non-matching texts in a single pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillmark.llm.chunks import splitmix64_mix
from tillmark.llm.shingles import ODD_MULTIPLIER

MAX_BYTES = 64 << 20
PROBES = 8


class WindowFilter:
    """A Bloom filter of hashed word windows, capped at `MAX_BYTES`.

    The false positive rate rises as the filter fills up, but there are no false negatives.
    """

    def __init__(self, size_bytes: int):
        self.bits = np.zeros(min(max(size_bytes, 1), MAX_BYTES), np.uint8)
        self.lengths: set[int] = set()

    def add(self, words: np.ndarray, lengths: np.ndarray) -> None:
        """For each i, add the window of `lengths[i]` words starting at word i. Zero lengths are skipped."""
        distinct_lengths = set(np.unique(lengths).tolist()) - {0}
        self.lengths |= distinct_lengths
        for length, window_hashes in _hash_windows(words, distinct_lengths):
            hashes_to_add = window_hashes[lengths[: len(window_hashes)] == length]
            for probe in range(PROBES):
                np.bitwise_or.at(
                    self.bits, *self._bytes_and_masks(hashes_to_add, probe)
                )

    def may_begin(self, words: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the word positions where a window in the filter may start."""
        is_candidate = np.zeros(len(words), bool)
        for _, window_hashes in _hash_windows(words, self.lengths):
            starts = np.arange(len(window_hashes))
            for probe in range(PROBES):
                byte_indices, masks = self._bytes_and_masks(
                    window_hashes[starts], probe
                )
                starts = starts[self.bits[byte_indices] & masks != 0]
            is_candidate[starts] = True
        return is_candidate

    def _bytes_and_masks(
        self, window_hashes: np.ndarray, probe: int
    ) -> tuple[np.ndarray, np.ndarray]:
        probe_hashes = splitmix64_mix(window_hashes + np.uint64(probe))
        return (probe_hashes >> 3) % len(self.bits), 1 << (probe_hashes & 7).astype(
            np.uint8
        )


def _hash_windows(
    words: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of `lengths` with the rolling hashes of all windows of that length, ordered by start position."""
    rolling_hashes = words
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, rolling_hashes
        rolling_hashes = rolling_hashes[:-1] * ODD_MULTIPLIER + words[length:]
