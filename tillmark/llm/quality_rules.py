"""Heuristic quality rules, with per-document metrics and results recorded in a ledger table.

Text metrics are computed once. Each rule sets its own bit in `failures`, and a policy is a bitmask over those bits.
Applying another policy version or measuring a rule's impact therefore only needs the ledger, not the text.
All checks are row-level built-in expressions, so building the ledger takes a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillmark.llm.frames import (
    WORD_PATTERN,
    unique_column_name,
    let,
    with_struct_fields,
)

WINDOW_WORDS = 5


@dataclass(frozen=True)
class Rule:
    """A quality rule. `fails` is a predicate on the metrics struct. Never reuse a `bit`: stored ledgers depend on it."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


RULES = (
    Rule(0, "too_short", lambda m: m.n_words < 10),
    Rule(1, "repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule(2, "symbols", lambda m: 100 * m.n_symbols > 25 * m.n_words),
    Rule(3, "repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    Rule(4, "capitals", lambda m: 100 * m.n_capitals > 60 * m.n_letters),
    Rule(5, "stutter", lambda m: 100 * m.n_stutters > 30 * m.n_words),
    Rule(6, "few_letters", lambda m: 100 * m.n_letters < 30 * m.word_chars),
    Rule(
        7,
        "odd_word_length",
        lambda m: ~m.word_chars.between(2 * m.n_words, 20 * m.n_words),
    ),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass to be kept."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def violations(self, failures_col: str = "failures") -> Column:
        return col(failures_col).bitwiseAND(self.mask)

    def keeps(self, failures_col: str = "failures") -> Column:
        return self.violations(failures_col) == 0


BASE_POLICY = Policy(1, RULES[:2])
CURRENT_POLICY = Policy(2, RULES)


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add text metrics and `failures`, a bitmask of the rules each document fails.

    * `n_words`, `word_chars`: runs of characters other than ASCII whitespace, and their total code points.
    * `n_symbols`: characters in `#*$%&|<>`. `n_letters`, `n_capitals`: Unicode letters and uppercase letters.
    * `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    * `n_repeat_words`: words covered by repeated five-word windows, including the first occurrence.
    * `n_stutters`: words equal to the previous word.

    A null or empty text gets 0 for every metric and so fails `too_short`. Long texts are not truncated. Each row is
    evaluated on its text alone, so null ids and duplicate rows pass through, and empty input gives an empty ledger.
    Other columns are preserved unless an output column overwrites them.
    """
    return with_struct_fields(docs, _build_ledger_entry(rules))


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add `policy_version` and a `kept` flag indicating whether the row passes the policy."""
    return ledger.withColumns(
        {"policy_version": lit(policy.version), "kept": policy.keeps()}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, preserving the input schema."""
    entry_col = unique_column_name(docs, "entry")
    evaluated = with_struct_fields(
        docs, struct(_build_ledger_entry(policy.rules).alias(entry_col))
    )
    return evaluated.where(policy.keeps(f"{entry_col}.failures")).drop(entry_col)


def ablate_rules(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return one row of ablation statistics per policy rule, computed in a single aggregation over `failures`.

    `n_failed` counts documents that fail the rule, `n_only` those that fail only that rule, and `n_kept_without` those
    that would be kept without it. `always_with` and `ever_with` are bitmasks of the other rules failed by all and by
    any of the rule's failing documents, respectively. An empty ledger gives zeros.
    """
    violations = policy.violations()

    def summarize_rule(rule: Rule) -> Column:
        failed = violations.bitwiseAND(1 << rule.bit) != 0
        other_failures = violations.bitwiseAND(~(1 << rule.bit))
        return struct(
            lit(rule.name).alias("rule"),
            count_if(failed).alias("n_failed"),
            count_if(failed & (other_failures == 0)).alias("n_only"),
            count_if(other_failures == 0).alias("n_kept_without"),
            coalesce(bit_and(when(failed, other_failures)), lit(0)).alias(
                "always_with"
            ),
            coalesce(bit_or(when(failed, other_failures)), lit(0)).alias("ever_with"),
        )

    return ledger.agg(array(*map(summarize_rule, policy.rules)).alias("rules")).select(
        inline("rules")
    )


def _build_ledger_entry(rules: Sequence[Rule]) -> Column:
    def add_failures(metrics: Column) -> Column:
        bits = (shiftleft(rule.fails(metrics).cast("long"), rule.bit) for rule in rules)
        return metrics.withField(
            "failures", reduce(lambda a, b: a.bitwiseOR(b), bits, lit(0).cast("long"))
        )

    text = coalesce("text", lit(""))
    return let(
        let(
            regexp_extract_all(text, lit(WORD_PATTERN), 0),
            lambda words: _compute_metrics(text, words),
        ),
        add_failures,
    )


def _compute_metrics(text: Column, words: Column) -> Column:
    def build_metrics(word_text: Column, lines: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return regexp_count(word_text, lit(pattern))

        metrics = {
            "n_words": size(words),
            "word_chars": length(word_text),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": length(word_text) - count_matches(r"\P{L}"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        concat_ws("", words),
        lambda word_text: let(
            non_blank_lines, lambda lines: build_metrics(word_text, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting the windows so that duplicates are adjacent.

    Most texts have no repeats, so a cheaper distinct check on the window hashes skips the sort for them.
    """
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def get_window(start: Column) -> Column:
        return F.slice(words, start + 1, WINDOW_WORDS)

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_equal(left: Column, right: Column) -> Column:
            return when(left["hash"] == right["hash"], left["words"] == right["words"])

        repeats = F.filter(
            sorted_windows,
            lambda w, i: is_equal(w, get(sorted_windows, i - 1))
            | is_equal(w, get(sorted_windows, i + 1)),
        )
        return sort_array(repeats["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = transform(
            repeat_starts,
            lambda start, i: least(
                start - get(repeat_starts, i - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda window_hash, i: struct(
                window_hash.alias("hash"),
                get_window(i).alias("words"),
                i.alias("start"),
            ),
        )
        covered_count = let(
            let(sort_array(windows), find_repeat_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            covered_count
        )

    window_hashes = transform(starts, lambda start: xxhash64(get_window(start)))
    return when(size(words) <= WINDOW_WORDS, 0).otherwise(
        let(window_hashes, count_from_hashes)
    )
