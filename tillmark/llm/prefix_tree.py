"""Jaccard similarity join of two bounded collections of sets in a single prefix tree traversal.

Sets are token arrays sorted in ascending order. They are indexed in a path-compressed trie, which all probe sets
traverse together. A probe's overlap with a path is computed once for all sets below it. A subtree is pruned for a
probe once that overlap, plus the most the remaining tokens could add, is less than its smallest set requires.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

MAX_BITMAP_BYTES = 16 << 20


@dataclass
class Node:
    """A trie node. `edge` holds the tokens on the edge from its parent; the bounds cover all sets in its subtree."""

    edge: np.ndarray
    min_size: int
    max_tokens: int
    children: dict[int, Node] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)


class PrefixTree:
    """A trie of sets. A set's size may exceed its token count, as elements unique to that set can be omitted."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        self.vocabulary = np.unique(np.concatenate(sets))
        self.root = Node(np.empty(0, np.int64), 0, 0)
        for set_id, tokens in enumerate(sets):
            self._insert(
                set_id, self.vocabulary.searchsorted(tokens), int(sizes[set_id])
            )

    def join(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        percent: int,
        allowed_first_tokens: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe indices) for pairs with a Jaccard similarity of at least `percent`.

        Only pairs whose lowest common token is in `allowed_first_tokens` are reported. A stored set may be yielded
        more than once.
        """
        first_token_mask = self._bitmap(allowed_first_tokens)
        batch_size = max(1, MAX_BITMAP_BYTES // first_token_mask.nbytes)
        for start in range(0, len(probes), batch_size):
            bitmaps = np.stack(
                [self._bitmap(tokens) for tokens in probes[start : start + batch_size]]
            )
            for set_id, matched in self._walk(
                bitmaps, sizes[start : start + batch_size], percent, first_token_mask
            ):
                yield set_id, start + matched

    def _insert(self, number: int, path: np.ndarray, size: int) -> None:
        node, suffix = self.root, path
        while len(suffix):
            child = node.children.setdefault(
                int(suffix[0]), Node(suffix, size, len(path))
            )
            prefix_len = _common_prefix_length(child.edge, suffix)
            if prefix_len < len(child.edge):
                split_node = Node(
                    child.edge[:prefix_len],
                    child.min_size,
                    child.max_tokens,
                    {int(child.edge[prefix_len]): child},
                )
                child.edge = child.edge[prefix_len:]
                child = node.children[int(suffix[0])] = split_node
            child.min_size, child.max_tokens = min(child.min_size, size), max(
                child.max_tokens, len(path)
            )
            node, suffix = child, suffix[prefix_len:]
        node.ending.append(number)

    def _walk(
        self,
        bitmaps: np.ndarray,
        sizes: np.ndarray,
        percent: int,
        first_token_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return overlap * (100 + percent) >= percent * size_sum

        tokens_after_word = np.bitwise_count(bitmaps).cumsum(axis=1, dtype=np.int32)
        tokens_after_word = tokens_after_word[:, -1:] - tokens_after_word
        all_probes = np.arange(len(bitmaps))
        stack = [
            (child, 0, all_probes, np.zeros_like(all_probes))
            for child in self.root.children.values()
        ]
        while stack:
            node, depth, active, parent_overlap = stack.pop()
            depth += len(node.edge)
            words, edge_bits = _pack_bitset(node.edge)
            common_bits = bitmaps[np.ix_(active, words)] & edge_bits
            overlap = parent_overlap + np.bitwise_count(common_bits).sum(
                axis=1, dtype=np.int64
            )

            remaining_bits = (
                bitmaps[active, words[-1]]
                >> np.uint64(node.edge[-1] & 63)
                >> np.uint64(1)
            )
            remaining_tokens = tokens_after_word[active, words[-1]] + np.bitwise_count(
                remaining_bits
            )
            is_candidate = meets_threshold(
                overlap + np.minimum(remaining_tokens, node.max_tokens - depth),
                sizes[active] + node.min_size,
            )
            is_first_overlap = is_candidate & (parent_overlap == 0) & (overlap > 0)
            is_candidate[is_first_overlap] = _lowest_bit_is_in(
                common_bits[is_first_overlap], first_token_mask[words]
            )
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                for set_id in node.ending:
                    yield set_id, active[
                        meets_threshold(overlap, sizes[active] + self.sizes[set_id])
                    ]
                stack += [
                    (child, depth, active, overlap) for child in node.children.values()
                ]

    def _bitmap(self, tokens: np.ndarray) -> np.ndarray:
        """Encode tokens as a bitmap over the trie's vocabulary. Unknown tokens cannot overlap and are ignored."""
        ranks = np.minimum(
            self.vocabulary.searchsorted(tokens), len(self.vocabulary) - 1
        )
        words, bits = _pack_bitset(ranks[self.vocabulary[ranks] == tokens])
        bitmap = np.zeros(len(self.vocabulary) // 64 + 1, np.uint64)
        bitmap[words] = bits
        return bitmap


def _common_prefix_length(tokens: np.ndarray, other: np.ndarray) -> int:
    length = min(len(tokens), len(other))
    mismatches = np.flatnonzero(tokens[:length] != other[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _pack_bitset(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ascending bit positions into 64-bit words, returning the word indices and their bitmasks."""
    starts = np.flatnonzero(np.diff(ranks >> 6, prepend=-1))
    return ranks[starts] >> 6, np.bitwise_or.reduceat(
        np.uint64(1) << (ranks & 63).astype(np.uint64), starts
    )


def _lowest_bit_is_in(rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
    word_index = (rows != 0).argmax(axis=1)
    word = rows[np.arange(len(rows)), word_index]
    return word & -word & mask[word_index] != 0
