"""Byte-level BPE token counts for every prefix of a text, computed with dynamic programming.

Dropping the last token of a BPE encoding gives the encoding of the shorter text. A prefix's encoding is therefore
determined by its last token: of the tokens ending at that position, the only one that can follow the last token of
the preceding prefix. The token count is the preceding prefix's count plus one.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from pathlib import Path

import ahocorasick
import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

# Pre-tokenization pattern used by byte-level tokenizers. Merges never cross the resulting piece boundaries.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPACE_RUN_PATTERN = regex.compile(r"\s\s+")

MAX_CACHE_ENTRIES = 400_000


class Vocabulary:
    """Tokens loaded from a `tokenizers` JSON file, with ids assigned to single bytes first, then in merge order."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_bpe(spec, path)
        token_ids = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        self.tokens = [chr(byte) for byte in range(256)]
        self.halves: list[tuple[int, int] | None] = [None] * 256
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in token_ids or not {left, right} <= token_ids.keys():
                raise ValueError(
                    f"{path}: each token must be merged once, from earlier tokens"
                )
            token_ids[left + right] = len(self.tokens)
            self.halves.append((token_ids[left], token_ids[right]))
            self.tokens.append(
                self.tokens[token_ids[left]] + self.tokens[token_ids[right]]
            )
        self.special = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )


class PrefixCounter:
    """Per-task prefix token counter with bounded caches for pre-tokenized pieces and token pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self._halves = vocabulary.halves
        self._merged = {
            pair: token_id for token_id, pair in enumerate(self._halves) if pair
        }
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, vocabulary.special)) or '(?!)'})"
        )
        self._may_follow = _BoundedCache(
            lambda pair: self._stay_apart(*pair, len(self._halves))
        )
        self._piece_steps = _BoundedCache(self._steps_within)

        self._tokens_ending = ahocorasick.Automaton()
        reachable: list[bool] = []
        for token_id, (token, merge) in enumerate(zip(vocabulary.tokens, self._halves)):
            reachable.append(
                not merge
                or all(reachable[i] for i in merge)
                and self._stay_apart(*merge, token_id)
            )
            if reachable[token_id]:
                self._tokens_ending.add_word(token, (token_id, len(token)))
        self._tokens_ending.make_automaton()

    def counts(self, text: str) -> np.ndarray:
        """Return an array whose element i is the token count of the first i code points, tokenized on their own."""
        counts = [np.zeros(1, np.int64)]
        parts = self._special.split(text)
        for plain_text, special_token in zip(parts[::2], [*parts[1::2], ""]):
            offset = counts[-1][-1]
            plain_counts = self._plain_counts(plain_text)
            counts.append(offset + plain_counts[1:])
            if special_token:
                counts.append(
                    offset
                    + plain_counts[-1]
                    + self._counts_into(special_token, plain_text)
                )
        return np.concatenate(counts)

    def _plain_counts(self, text: str) -> np.ndarray:
        deltas = b"".join(map(self._piece_steps.__getitem__, _pretokenize(text)))
        counts = np.frombuffer(b"\0" + deltas, np.int8).cumsum(dtype=np.int64)
        # A whitespace run's last character normally joins the next word, but a run that ends a prefix is one piece.
        for run in SPACE_RUN_PATTERN.finditer(text):
            counts[run.end()] = counts[run.start()] + self._total(run[0])
        return counts

    def _counts_into(self, special_token: str, preceding_text: str) -> np.ndarray:
        """Return the number of tokens added by each prefix of a special token.

        An incomplete special token is tokenized as plain text, so it may merge with the pieces just before it.
        """
        tail = "".join(_pretokenize(preceding_text)[-2:])
        return np.array(
            [
                *(
                    self._total(tail + special_token[:n]) - self._total(tail)
                    for n in range(1, len(special_token))
                ),
                1,
            ]
        )

    def _total(self, text: str) -> int:
        return sum(
            memoryview(
                b"".join(map(self._piece_steps.__getitem__, _pretokenize(text)))
            ).cast("b")
        )

    def _steps_within(self, piece: str) -> bytes:
        """Return the token count delta for each code point of a piece, as signed bytes."""
        data = piece.encode().decode("latin-1")
        last_tokens, counts, may_follow = [-1], [0], self._may_follow
        for end, (token, length) in self._tokens_ending.iter(data):
            if end + 1 == len(counts) and (
                length > end or may_follow[last_tokens[-length], token]
            ):
                last_tokens.append(token)
                counts.append(counts[-length] + 1)
        if len(data) > len(piece):
            counts = [
                count
                for count, byte in zip(counts, data + " ")
                if not "\x80" <= byte < "\xc0"
            ]
        if piece in ("'re", "'ve", "'ll"):
            counts[2] = 2
        return bytes(
            [
                (current - previous) & 0xFF
                for previous, current in zip(counts, counts[1:])
            ]
        )

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the boundary while two adjacent tokens are built.

        Merges at the boundary are undone in reverse order. For equal ranks, the leftmost merge is applied first.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                left, rank_limit = self._halves[left][1], left
            else:
                right, rank_limit = self._halves[right][0], right + 1
        return False


class _BoundedCache(dict):
    """Memoization cache that evicts all entries when it would exceed `MAX_CACHE_ENTRIES`."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


def _pretokenize(text: str) -> list[str]:
    """Split text into pre-tokenized pieces.

    Regex engines disagree on recently added Unicode letters, so fall back to the tokenizer's slower engine for those.
    """
    if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
        return PRETOKENIZE_PATTERN.findall(text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _byte_symbols() -> list[str]:
    """Map bytes to vocabulary symbols: visible Latin-1 characters to themselves, the rest in order from U+0100."""
    placeholders = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    ]


def _require_plain_byte_bpe(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")
