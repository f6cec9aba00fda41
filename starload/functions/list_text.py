"""Parsing and formatting of lists serialized as text, such as `['sql', "Bachelor's degree"]`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    transform,
    when,
)

_CONTROL_ESCAPES = {"\t": r"\t", "\r": r"\r", "\n": r"\n"}

# \G anchors each match to the end of the previous one, so parsing stops at an unterminated item.
_NEXT_ITEM_PATTERN = r"""(?s)\G[^'"]*+(['"])((?:[^'"\\]++|\\.|(?!\1)['"])*+)\1"""


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _quote(item: Column) -> Column:
    escaped = _replace(item, "\\", r"\\")
    for control, escape in _CONTROL_ESCAPES.items():
        escaped = _replace(escaped, control, escape)
    return (
        when(item.isNull(), "None")
        .when(
            item.contains("'") & ~item.contains('"'),
            concat(lit('"'), escaped, lit('"')),
        )
        .otherwise(concat(lit("'"), _replace(escaped, "'", r"\'"), lit("'")))
    )


def _unescape(item: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for control, escape in _CONTROL_ESCAPES.items():
            segment = _replace(segment, escape, control)
        return _replace(segment, "\\", "")

    segments = split(item, r"\\\\")
    decoded = array_join(transform(segments, unescape_segment), "\\")
    return when(item.contains("\\"), decoded).otherwise(item)


def _format_list(quoted_items: Column) -> Column:
    return concat(lit("["), array_join(quoted_items, ", "), lit("]"))


def to_list_text(items: Column) -> Column:
    """Serialize an array of strings with quotes and backslash escapes. Null items become `None`."""
    return _format_list(transform(items, _quote))


def from_list_text(text: Column) -> Column:
    """Extract and unescape single- or double-quoted items. Text between items is ignored."""
    return transform(regexp_extract_all(text, lit(_NEXT_ITEM_PATTERN), 2), _unescape)


def to_tag_text(tags: Column) -> Column:
    """Serialize tags in single quotes without escaping, the format `from_tag_text` expects."""
    return _format_list(transform(tags, lambda tag: concat(lit("'"), tag, lit("'"))))


def from_tag_text(text: Column) -> Column:
    """Extract the distinct, non-empty single-quoted tags, sorted by code point."""
    tags = regexp_extract_all(text, lit("'([^']*)'"), 1)
    return sort_array(array_distinct(array_remove(tags, "")))
