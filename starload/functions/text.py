"""Whitespace stripping, null token handling and other string helpers."""

import re
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    when,
)

# Unicode whitespace and the separators U+001C to U+001F, in code point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV files.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip_whitespace(text: Column) -> Column:
    """Strip all leading and trailing whitespace; `trim` only removes spaces."""
    return btrim(text, lit(WHITESPACE))


def strip_long_text(text: Column) -> Column:
    """Strip whitespace from long values, skipping the scan when both ends are visible ASCII."""
    last_byte = F.substring(text.cast("binary"), -1, 1)
    has_visible_ascii_ends = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(has_visible_ascii_ends, text).otherwise(strip_whitespace(text))


@cache
def _literals(values: tuple[str, ...]) -> list[Column]:
    return [lit(value) for value in values]


def is_null_token(text: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Return whether the value exactly matches a null token, including case and whitespace."""
    return text.isin(_literals(tokens))


def null_if_token(text: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Replace null tokens with null."""
    return when(~is_null_token(text, tokens), text)


def remove_substring(text: Column, substring: str) -> Column:
    """Remove every case-sensitive occurrence of `substring` in one left-to-right pass."""
    return replace(text, lit(substring))


def split_piece(text: Column, separator: str, index: int) -> Column:
    """Split the text and return the part at a zero-based index, or null if missing. Empty parts stay empty."""
    return get(split(text, re.escape(separator), index + 2), index)


def truncate_after(text: Column, marker: str) -> Column:
    """Keep the marker and delete the rest of its line."""
    return regexp_replace(text, f"({re.escape(marker)})[^\\n]*", "$1")


def recode(value: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `replacements`, leaving all others unchanged."""
    return coalesce(
        *[when(value == old, new) for old, new in replacements.items()], value
    )


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in mapping order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
