"""Removal of lines that repeat an earlier line of the corpus up to a few edits, with built-in expressions only.

A line is indexed under k + 1 disjoint segments. Whatever k edits do to it, they leave one segment whole and move it
only a little (Li et al., "Pass-Join", 2011), so a line finds all its matches by probing a few of its own substrings
in the indexes of nearby lengths. Only hashes are shuffled until the lines that share a segment are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillmark.functions.sql import quoted
from tillmark.llm.edit_distance import (
    bigram_parity,
    passes_parity_filter,
    within_edit_distance,
)
from tillmark.llm.frames import WORD_PATTERN, unique_column_name, settle, with_text
from tillmark.operators.joins import skew_join

DEFAULT_MAX_EDITS = 2
MIN_CHARS = 32

# Lines whose lengths fall in the same class of this width share an index, which saves most of the probes.
LENGTH_CLASS_WIDTH = 8

# The average number of indexed lines that one probe row meets; larger buckets are salted.
BUCKET_LINES = 256

LINE_KEY = ["doc_id", "line_no"]
FINGERPRINT_COLUMNS = ["first_hash", "second_hash"]


def dedup_lines(
    docs: DataFrame, edits: int = DEFAULT_MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove from `text` the lines of `duplicate_lines`, and add `n_lines` and `n_removed`.

    Every row stays. A null text stays null and has no lines; a text that loses all its lines becomes empty. Other
    columns are kept, and `n_chars` follows the text.
    """
    removed = unique_column_name(docs, "removed")
    by_document = (
        find_duplicate_lines(docs, edits, min_chars)
        .groupBy("doc_id")
        .agg(collect_set("line_no").alias(removed))
    )
    marked = docs.join(by_document, "doc_id", "left").select(
        *map(quoted, docs.columns), removed
    )
    lines = unique_column_name(marked, "lines")
    counted = marked.withColumn(lines, F.split("text", "\n")).withColumns(
        {
            "n_lines": coalesce(array_size(lines), lit(0)),
            "n_removed": coalesce(array_size(removed), lit(0)),
        }
    )
    kept = transform(
        array_except(sequence(lit(0), size(lines) - 1), removed),
        lambda no: get(lines, no),
    )
    text = when(isnull(removed), col("text")).otherwise(array_join(kept, "\n"))
    return with_text(counted, text).drop(removed, lines)


def find_duplicate_lines(
    docs: DataFrame,
    edits: int = DEFAULT_MAX_EDITS,
    min_chars: int = MIN_CHARS,
    bucket_lines: int = BUCKET_LINES,
) -> DataFrame:
    """The `doc_id` and `line_no` (from 0) of each line that matches an earlier one, and whether it is an `exact` copy.

    Lines end at line feeds and are ordered by id and number, which settles all ties. Two lines match if they are
    equal, or if both have `min_chars` characters or more and at most `edits` edits lie between them; between shorter
    lines a few edits make another text. The earlier line may itself be a duplicate. Long lines are compared whole.

    Blank lines, null texts and rows with a null id match nothing. Rows that share an id are taken to be copies of one
    document, not duplicates of each other. An empty table gives an empty result.
    """
    if min_chars // LENGTH_CLASS_WIDTH * LENGTH_CLASS_WIDTH <= edits:
        raise ValueError(
            f"lines of {min_chars} characters are too short for {edits + 1} segments"
        )
    docs = docs.select("doc_id", "text").where(isnotnull("doc_id"))
    keyed = settle(_build_line_keys(docs, edits, min_chars))

    firsts = keyed.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min(struct(*LINE_KEY)).alias("first"), count("*").alias("copies")
    )
    marked = skew_join(keyed, firsts.where("copies > 1"), FINGERPRINT_COLUMNS, "left")
    is_repeat = coalesce(struct(*LINE_KEY) > col("first"), lit(False))
    marked = settle(
        marked.select(
            *LINE_KEY,
            is_repeat.alias("exact"),
            when(~is_repeat, col("keys")).alias("keys"),
        )
    )

    entries = marked.select(*LINE_KEY, posexplode("keys").alias("key_no", "key"))
    entries = entries.select(
        *LINE_KEY, "key", (col("key_no") <= edits).alias("indexed")
    )
    candidates = settle(
        _join_line_text(settle(_filter_shared_buckets(entries).distinct()), docs)
    )
    near = settle(_find_near_duplicates(candidates, edits, bucket_lines))
    return (
        marked.where("exact").drop("keys").union(near.withColumn("exact", lit(False)))
    )


def _build_line_keys(docs: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Each line's 128-bit `FINGERPRINT` and the `keys` it probes; it is indexed under the first `edits` + 1 of them."""
    lines = docs.select(
        "doc_id", posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(
        (F.ascii("line") > 32) | col("line").rlike(WORD_PATTERN)
    ).withColumn("length", length("line"))
    own_class = expr(f"length DIV {LENGTH_CLASS_WIDTH}")
    shifts = [
        (i, shift)
        for i in range(edits + 1)
        for shift in range(-min(i, edits - i), min(i, edits - i) + 1)
    ]
    shifts.sort(key=lambda probe: probe[1] != 0)

    def probes(length_class: Column) -> Column:
        return array(
            *(
                _segment_key(length_class, segment, shift, edits)
                for segment, shift in shifts
            )
        )

    keys = [probes(own_class)]
    reach = -(-edits // LENGTH_CLASS_WIDTH)
    for step in (*range(-reach, 0), *range(1, reach + 1)):
        shortest = (own_class + step) * LENGTH_CLASS_WIDTH
        longest = shortest + LENGTH_CLASS_WIDTH - 1
        within_reach = col("length").between(shortest - edits, longest + edits) & (
            longest >= min_chars
        )
        keys.append(when(within_reach, probes(own_class + step)).otherwise(array()))
    return lines.select(
        *LINE_KEY,
        *(
            xxhash64(lit(seed), "line").alias(name)
            for seed, name in enumerate(FINGERPRINT_COLUMNS)
        ),
        when(col("length") >= min_chars, concat(*keys)).alias("keys"),
    )


def _segment_key(length_class: Column, segment: int, shift: int, edits: int) -> Column:
    """The hash of the line's substring where a line of `length_class` has that segment, moved by `shift`.

    Some segment i survives with at most i edits before it and `edits` - i after it. Counting the first segments from
    the line's start and the others from its end therefore bounds the shift by the smaller of the two.
    """
    width = floor(length_class * LENGTH_CLASS_WIDTH / (edits + 1)).cast("int")
    start = (
        width * segment
        if 2 * segment <= edits
        else col("length") - width * (edits + 1 - segment)
    )
    return xxhash64(
        length_class, lit(segment), substring("line", start + shift + 1, width)
    )


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """The entries whose key is indexed and has another entry, with the number of indexed ones as `bucket_size`."""
    buckets = entries.groupBy("key").agg(
        count("*").alias("entries"), count_if("indexed").alias("bucket_size")
    )
    return skew_join(
        entries,
        buckets.where("entries > 1 AND bucket_size > 0").drop("entries"),
        ["key"],
    )


def _join_line_text(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per line, with its text, the cheap tests of a match and its entries."""
    by_line = entries.groupBy(*LINE_KEY).agg(
        collect_list(struct("key", "indexed", "bucket_size")).alias("entries")
    )
    by_document = by_line.groupBy("doc_id").agg(
        collect_list(struct("line_no", "entries")).alias("wanted")
    )
    split = docs.join(by_document, "doc_id").select(
        "doc_id", "wanted", F.split("text", "\n").alias("lines")
    )
    lines = split.select("doc_id", "lines", inline("wanted")).withColumn(
        "line", get("lines", "line_no")
    )
    return lines.select(
        *LINE_KEY,
        "line",
        "entries",
        length("line").alias("length"),
        bigram_parity(col("line")).alias("parity"),
    )


def _find_near_duplicates(
    candidates: DataFrame, edits: int, bucket_lines: int
) -> DataFrame:
    """The lines that match an earlier line of one of their buckets. A semi join stops at a probe's first match."""
    line = struct(struct(*LINE_KEY).alias("place"), "length", "parity", "line")
    entries = candidates.select(line.alias("probe"), inline("entries"))
    salts = ceil(col("bucket_size") / bucket_lines)
    probes = entries.select(
        "probe", "key", explode(sequence(lit(0), salts - 1)).alias("salt")
    )
    index = entries.where("indexed").select(
        col("probe").alias("stored"),
        col("key").alias("stored_key"),
        pmod(xxhash64("probe.place"), salts).alias("stored_salt"),
    )
    probe, stored = col("probe"), col("stored")
    plausible = (
        (F.abs(probe.length - stored.length) <= edits)
        & passes_parity_filter(probe.parity, stored.parity, edits)
        & (stored.place < probe.place)
    )
    matches = when(plausible, within_edit_distance(probe.line, stored.line, edits))
    matched = probes.join(
        index, expr("key = stored_key AND salt = stored_salt") & matches, "semi"
    )
    return matched.select("probe.place.*").distinct()
