"""A trigram index over texts, and Boolean trigram queries that prefilter candidates for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts and patterns are ASCII-lowercased, so
that one index serves both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

import numpy as np

from tillmark.llm.chunks import Chunk

# Subpatterns that match more strings than these limits are not expanded; this only makes the query less selective.
MAX_STRINGS = 64
MAX_CLASS = 10


class Query(NamedTuple):
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset[bytes | Query]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that every text matching `pattern` satisfies, or `MATCH_ALL` if no trigram is required."""
    return _as_query(
        _analyze_sequence(parser.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


class TrigramIndex:
    """An inverted index from each queried trigram to the sorted indices of the chunk's texts that contain it."""

    def __init__(self, chunk: Chunk, queries: Iterable[Query]):
        self.all_texts = np.arange(len(chunk))
        trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
        codes = np.array(
            [int.from_bytes(trigram, "big") for trigram in trigrams], np.int64
        )
        is_queried = np.zeros(1 << 24, bool)
        is_queried[codes] = True

        data = chunk.bytes(lower=True).astype(np.int32)
        code_at = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        hits = np.flatnonzero(is_queried[code_at[1:]]) + 1
        entries = np.unique(
            codes.searchsorted(code_at[hits]) * len(chunk)
            + chunk.starts.searchsorted(hits + 1)
            - 1
        )
        postings = np.split(
            entries % len(chunk),
            entries.searchsorted(np.arange(1, len(codes)) * len(chunk)),
        )
        self.postings = dict(zip(trigrams, postings))

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy `query`. Posting lists are intersected shortest first."""
        if isinstance(query, bytes):
            return self.postings[query]
        postings = sorted(map(self.candidates, query.terms), key=len)
        if query.needs_all:
            return reduce(
                lambda a, b: np.intersect1d(a, b, True) if len(a) else a,
                postings or [self.all_texts],
            )
        return np.unique(np.concatenate(postings))


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> set[str] | Query:
    """Return the set of strings a node sequence can match if it is small, or else a query that all matches satisfy."""
    required, exact_strings = [], {""}
    for opcode, value in nodes:
        part = _analyze_node(opcode, value, flags)
        if isinstance(part, Query):
            required += [_as_query(exact_strings), part]
            exact_strings = {""}
        elif len(exact_strings) * len(part) > MAX_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        Query(True, frozenset([*required, _as_query(exact_strings)]) - {MATCH_ALL})
        if required
        else exact_strings
    )


def _analyze_node(opcode: object, value, flags: int) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL:
            return _expand_char_class([(opcode, value)], flags)
        case syntax.IN:
            return _expand_char_class(value, flags)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            _, added_flags, _, nodes = value
            return _analyze_sequence(nodes, flags | added_flags)
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(nodes, flags) for nodes in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, nodes = value
            if min_count == 0:
                return (
                    _merge_alternatives([{""}, _analyze_sequence(nodes, flags)])
                    if max_count == 1
                    else MATCH_ALL
                )
            required = _analyze_sequence(list(nodes) * min(min_count, 3), flags)
            return required if min_count == max_count <= 3 else _as_query(required)
    return MATCH_ALL


def _expand_char_class(members: list[tuple], flags: int) -> set[str] | Query:
    """Expand a small character class, except under Unicode case folding, which the index does not apply."""
    if (
        flags & re.IGNORECASE
        and flags & re.UNICODE
        or {opcode for opcode, _ in members} - {syntax.LITERAL, syntax.RANGE}
    ):
        return MATCH_ALL
    ranges = (
        value if opcode is syntax.RANGE else (value, value) for opcode, value in members
    )
    chars = {
        chr(code).lower() if code < 128 else chr(code)
        for low, high in ranges
        for code in range(low, high + 1)
    }
    return chars if len(chars) <= MAX_CLASS else MATCH_ALL


def _merge_alternatives(branches: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= MAX_STRINGS
    ):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(part: set[str] | Query) -> Query:
    if isinstance(part, Query):
        return part
    encoded = (text.encode(errors="surrogatepass") for text in part)
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in encoded
    )


def _any_of(queries: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping redundant conjunctions whose terms are a strict superset of another's."""
    branches = set(queries)
    conjunctions = [query.terms for query in branches if query.needs_all]
    minimal = {
        query
        for query in branches
        if not (query.needs_all and any(terms < query.terms for terms in conjunctions))
    }
    return MATCH_ALL if MATCH_ALL in minimal else Query(False, frozenset(minimal))
