"""String expressions for names and codes."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    get,
    lit,
    right,
    split,
    substring_index,
    trim,
    try_element_at,
    upper,
)

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def last_characters(text: Column | str, length: int) -> Column:
    """Return the last `length` characters, or the whole string if it is shorter."""
    return right(text, lit(length))


def normalized_name(name: Column | str) -> Column:
    """Uppercase a name and trim surrounding spaces. Tabs and non-breaking spaces are not trimmed."""
    return upper(trim(name))


def last_word(text: Column | str) -> Column:
    """Return the substring after the last space, or the whole string if it has no spaces."""
    return substring_index(text, " ", -1)


def extract_title(full_name: Column | str) -> Column:
    """Extract the title from `Last, Title. First`, or return null if there is no comma.

    The title is the text between the first comma and the next comma or period.
    """
    after_comma = get(split(full_name, ",", 3), 1)
    return btrim(substring_index(after_comma, ".", 1), lit(ASCII_WHITE_SPACE))


def recode(
    value: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a value in a small mapping, returning `default` for unmapped values and nulls."""
    lookup_map = create_map(*(lit(entry) for pair in mapping.items() for entry in pair))
    return coalesce(try_element_at(lookup_map, value), lit(default))
