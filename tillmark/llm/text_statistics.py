"""Language-agnostic document statistics for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np

from tillmark.llm.chunks import Chunk, WordSpans, byte_class, hash_words, splitmix64_mix

# Byte classes. A non-ASCII character is counted by its UTF-8 leading byte.
CHARACTER_KINDS = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "period": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>{}[]^~=_\\",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
REPEATED_NGRAM_SIZES = (1, 2, 5)

STATISTICS = (
    "chars",
    "words",
    "lines",
    "word_length_mean",
    "word_length_spread",
    "short_word_share",
    "words_per_line",
    "stutter_share",
    "repeated_line_share",
    *(f"repeated_{n}gram_share" for n in REPEATED_NGRAM_SIZES),
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
)

BYTE_KIND_MASKS = np.column_stack(
    [byte_class(members) for members in CHARACTER_KINDS.values()]
)
UTF8_START_BYTE = ~byte_class(bytes(range(0x80, 0xC0)))
NON_NEWLINE = ~byte_class(b"\n")


def text_statistics(chunk: Chunk) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. Ratios with a zero denominator are 0."""
    n_texts = len(chunk)
    data = chunk.bytes(lower=True)
    bin_indices = (
        np.repeat(np.arange(n_texts) * 256, chunk.sizes + 1) + chunk.bytes()[1:]
    )
    byte_counts = np.bincount(bin_indices, minlength=n_texts * 256).reshape(
        n_texts, 256
    )
    byte_counts[:, ord("\n")] -= 1
    char_counts = byte_counts @ UTF8_START_BYTE

    words = chunk.words()
    lines = chunk.words(NON_NEWLINE)
    hashes = hash_words(data, words)
    lengths = words.ends - words.starts
    text_indices = words.owners

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[: len(values)], values, n_texts) / np.maximum(
            words.counts, 1
        )

    mean_length = average_over_words(lengths)
    columns = [
        char_counts,
        words.counts,
        lines.counts,
        mean_length,
        np.sqrt(average_over_words((lengths - mean_length[text_indices]) ** 2)),
        average_over_words(lengths <= 3),
        words.counts / np.maximum(lines.counts, 1),
        average_over_words(
            (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
        ),
        _repeated_share(hash_words(data, lines), lines, 1),
        *(_repeated_share(hashes, words, n) for n in REPEATED_NGRAM_SIZES),
        byte_counts @ BYTE_KIND_MASKS / np.maximum(char_counts, 1)[:, None],
    ]
    return np.column_stack(columns)


def _repeated_share(hashes: np.ndarray, spans: WordSpans, n: int) -> np.ndarray:
    """Return, for each text, the fraction of n-grams over `spans` that duplicate an earlier n-gram."""
    ngrams = hashes[: max(len(hashes) - n + 1, 0)]
    for offset in range(1, n):
        ngrams = splitmix64_mix(ngrams) + hashes[offset : offset + len(ngrams)]
    counts = np.maximum(spans.counts - n + 1, 0)
    sorted_ngrams = (
        np.sort(ngrams[start : start + count])
        for start, count in zip(spans.bounds.tolist(), counts.tolist())
    )
    return np.array(
        [np.count_nonzero(row[1:] == row[:-1]) for row in sorted_ngrams]
    ) / np.maximum(counts, 1)
