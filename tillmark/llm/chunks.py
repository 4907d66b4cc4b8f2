"""Size-bounded chunks of whole texts as NumPy byte arrays, for operators that scan text in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 19
CHUNK_TEXTS = 1024


def byte_class(members: bytes) -> np.ndarray:
    """Return a boolean lookup table marking the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


NON_SPACE = ~byte_class(b" \t\n\v\f\r")


class WordSpans(NamedTuple):
    """Byte ranges of the words in a chunk. The words of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


class Chunk:
    """Texts in one UTF-8 buffer, with a newline before the first and after each. Nulls become empty strings."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.fill_null("")
        encoded = self.texts.cast(pa.large_binary()).to_pylist()
        self.raw = b"\n".join([b"", *encoded, b""])
        self.sizes = np.array([len(text) for text in encoded], np.int64)
        self.starts = np.concatenate([[1], 1 + np.cumsum(self.sizes + 1)])

    def __len__(self) -> int:
        return len(self.sizes)

    def bytes(self, lower: bool = False) -> np.ndarray:
        """Return the buffer as a uint8 array, lowercasing ASCII letters if `lower` is set."""
        return np.frombuffer(self.raw.lower() if lower else self.raw, np.uint8)

    def words(self, is_word: np.ndarray = NON_SPACE) -> WordSpans:
        """Tokenize into maximal runs of bytes in the `is_word` class, which must exclude the newline."""
        in_word = np.frombuffer(self.raw.translate(is_word.tobytes()), np.bool_)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        return WordSpans(
            boundaries[::2],
            boundaries[1::2],
            np.searchsorted(boundaries[::2], self.starts),
        )


def split_into_chunks(texts: pa.Array) -> Iterator[tuple[slice, Chunk]]:
    """Split a batch on text boundaries into chunks that fit in CPU cache. An oversized text gets its own chunk."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop_by_size = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + CHUNK_BYTES,
                "right",
            )
        )
        stop = min(max(stop_by_size, start + 1), start + CHUNK_TEXTS)
        yield slice(start, stop), Chunk(texts[start:stop])
        start = stop


def scan_texts(
    scan_chunk: Callable[[Chunk], list], schema_ddl: str, text: Column | str = "text"
) -> Column:
    """Build a `schema_ddl` struct column by applying `scan_chunk`, which returns one sequence per field, to each chunk."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def to_struct_array(columns: list) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [
            to_struct_array(scan_chunk(chunk)) for _, chunk in split_into_chunks(texts)
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    return arrow_udf(scan_batch, schema)(text)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each n in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_block(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return splitmix64_mix(
            splitmix64_mix(uint64_view[starts] << excess_bits)
            + remaining_bytes.astype(np.uint64)
        )

    lengths = words.ends - words.starts
    hashes = hash_block(words.starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    offsets = 8 + 8 * concat_ranges(extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_block(words.starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return hashes
