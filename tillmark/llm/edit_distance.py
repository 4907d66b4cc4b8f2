"""A bounded edit-distance test, made of built-in expressions only.

The test follows Hyyrö's diagonal form of Myers' bit-vector algorithm: the band of 2k + 1 diagonals that an alignment
of at most k edits can use is held in single integers, and each character advances the whole band at once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_get,
    bitwise_not,
    call_function,
    get,
    least,
    left,
    length,
    lit,
    log2,
    right,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from tillmark.llm.frames import let

MAX_EDITS = 30


def within_edit_distance(one: Column, other: Column, edits: int) -> Column:
    """Whether at most `edits` insertions, deletions and substitutions of code points turn one string into the other."""
    if not 0 <= edits <= MAX_EDITS:
        raise ValueError(f"the band fits one 64-bit word for 0 to {MAX_EDITS} edits")

    def compare(a: Column, b: Column) -> Column:
        banded = let(
            split(a, ""),
            lambda rows: let(
                split(b, ""),
                lambda columns: _banded_distance_check(rows, columns, edits),
            ),
        )
        return when((a == "") | (b == ""), True).otherwise(banded)

    trimmed = _trim_common_affix(
        one,
        other,
        left,
        right,
        lambda a, b: _trim_common_affix(a, b, right, left, compare),
    )
    return when(F.abs(length(one) - length(other)) <= edits, trimmed).otherwise(False)


def bigram_parity(text: Column) -> Column:
    """64 bits, of which each pair of neighbouring characters flips one. An edit therefore changes at most four."""

    def parity(chars: Column) -> Column:
        bits = transform(chars, lambda char, i: _bit(F.hash(char, get(chars, i + 1))))
        return aggregate(bits, _long(0), lambda total, bit: total.bitwiseXOR(bit))

    return let(split(text, ""), parity)


def passes_parity_filter(one: Column, other: Column, edits: int) -> Column:
    """False only if the strings with these `bigram_parity` values are more than `edits` apart."""
    return bit_count(one.bitwiseXOR(other)) <= 4 * edits


def _trim_common_affix(
    a: Column,
    b: Column,
    end: Callable,
    rest: Callable,
    body: Callable[[Column, Column], Column],
) -> Column:
    """`body` of both strings without what they share at one `end`, which is found by bisection and costs no edit."""

    def shared_length(shorter: Column) -> Column:
        def extend(known: Column, power: Column) -> Column:
            longer = least(known + _bit(power), shorter).cast("int")
            return when(end(a, longer) == end(b, longer), longer).otherwise(known)

        return aggregate(
            sequence(log2(shorter + 1).cast("int"), lit(0)), lit(0), extend
        )

    def remainders(shared: Column) -> Column:
        return let(
            rest(a, length(a) - shared),
            lambda x: let(rest(b, length(b) - shared), lambda y: body(x, y)),
        )

    return let(let(least(length(a), length(b)), shared_length), remainders)


def _banded_distance_check(rows: Column, columns: Column, edits: int) -> Column:
    """The test on two non-empty arrays of characters whose lengths differ by at most `edits`.

    In column j, bit d stands for row j + d - edits. `rises` and `falls` mark the rows whose distance is one more or
    one less than that of the row above; rows above the matrix fall, as a mirror image of those below. `cost` is the
    distance on the diagonal that ends in the last cell. It never decreases, so the scan idles once it is too high.
    """
    band = (1 << 2 * edits + 1) - 1
    above_matrix = (1 << edits) - 1
    slant = size(rows) - size(columns)

    def state(rises: Column, falls: Column, cost: Column) -> Column:
        return struct(rises.alias("rises"), falls.alias("falls"), cost.alias("cost"))

    def advance(before: Column, j: Column) -> Column:
        rises, falls = before["rises"], before["falls"]

        def diagonal_zeros(matches: Column) -> Column:
            return _bitwise_or_all(
                matches, falls, (matches.bitwiseAND(rises) + rises).bitwiseXOR(rises)
            ).bitwiseAND(band)

        def after(zeros: Column) -> Column:
            grows = _bitwise_or_all(falls, bitwise_not(_bitwise_or_all(zeros, rises)))
            shifted = shiftright(zeros, 1)
            return state(
                _bitwise_or_all(
                    zeros.bitwiseAND(rises),
                    bitwise_not(_bitwise_or_all(shifted, grows)),
                ).bitwiseAND(band),
                shifted.bitwiseAND(grows),
                before["cost"] + 1 - bit_get(zeros, edits + slant),
            )

        equal = (
            get(rows, j + (d - edits)) == get(columns, j) for d in range(2 * edits + 1)
        )
        matches = _bitwise_or_all(
            *(when(same, _long(1 << d)).otherwise(0) for d, same in enumerate(equal))
        )
        return when(before["cost"] > edits, before).otherwise(
            let(let(matches, diagonal_zeros), after)
        )

    start = state(_long(band - above_matrix), _long(above_matrix), F.abs(slant))
    return (
        aggregate(sequence(lit(0), size(columns) - 1), start, advance)["cost"] <= edits
    )


def _long(value: int) -> Column:
    return lit(value).cast("long")


def _bit(position: Column) -> Column:
    return call_function("shiftleft", _long(1), position)


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), masks)
