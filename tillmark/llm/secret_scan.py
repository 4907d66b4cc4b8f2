"""Detect and mask credentials in text.

The trigram index is partitioned like the documents: each task indexes the texts it reads, looks up the candidate
texts for each rule, and runs the rule's regex only on those. No shuffle is needed, and an extra rule adds almost no
cost for texts that lack its trigrams. A rule with no required trigrams runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    lit,
    struct,
    substr,
    substring,
    when,
)

from tillmark.llm.chunks import Chunk, scan_texts
from tillmark.llm.frames import with_struct_fields, with_text
from tillmark.llm.trigrams import TrigramIndex, trigram_query


@dataclass(frozen=True)
class SecretRule:
    """Finds leftmost non-overlapping matches of `pattern`, skipping those whose `group` is shorter than `min_chars`."""

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0

    @property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        return (
            match.span()
            for match in self.regex.finditer(text)
            if len(match[self.group] or "") >= self.min_chars
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\w+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/@]+@"),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and exclusive `end` of each full match, as zero-based code point offsets.

    Matches are sorted by start, then by rule order; spans of different kinds may overlap. Null or empty texts have no
    matches, and long texts are scanned in full. Null ids and duplicate rows pass through, and empty input gives empty
    output. Other columns are preserved; an existing `secrets` column is overwritten.
    """
    queries = [trigram_query(rule.regex) for rule in rules]

    def scan(chunk: Chunk) -> list:
        index = TrigramIndex(chunk, queries)
        texts = chunk.texts.to_pylist()
        matches: list[list[tuple]] = [[] for _ in texts]
        for rule, query in zip(rules, queries):
            for text_idx in index.candidates(query).tolist():
                matches[text_idx] += [
                    (rule.kind, *span) for span in rule.spans(texts[text_idx])
                ]
        return [[sorted(spans, key=lambda span: span[1]) for spans in matches]]

    return with_struct_fields(
        docs,
        scan_texts(scan, "secrets array<struct<kind: string, start: int, end: int>>"),
    )


def mask_secrets(scanned_df: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the spans from `find_secrets` with `mask`, merging overlaps, and drop the `secrets` column."""

    def mask_span(acc: Column, span: Column) -> Column:
        segment = concat(
            substring("text", acc.end + 1, span.start - acc.end), lit(mask)
        )
        masked = when(span.start >= acc.end, concat(acc.masked, segment)).otherwise(
            acc.masked
        )
        return struct(masked.alias("masked"), greatest(acc.end, span.end).alias("end"))

    def append_remainder(acc: Column) -> Column:
        return concat(acc.masked, substr("text", acc.end + 1))

    initial = struct(lit("").alias("masked"), lit(0).alias("end"))
    return with_text(
        scanned_df, aggregate("secrets", initial, mask_span, append_remainder)
    ).drop("secrets")
