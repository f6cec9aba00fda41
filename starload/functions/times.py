"""Timestamp parsing and date truncation in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    date_from_unix_date,
    floor,
    lit,
    lower,
    overlay,
    regexp_extract,
    struct,
    timestamp_micros,
    to_csv,
    trunc,
    try_element_at,
    unix_micros,
    unix_seconds,
    when,
)

TIMESTAMP_TEXT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
MICROS_PER_HOUR = 3_600_000_000

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
)
_AGE_SECONDS = {
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
    "month": 2_592_000,
}
_AGE_PATTERN = rf"(?i)\A(\d{{1,4}}) ({'|'.join(_AGE_SECONDS)})s? ago\z"


def parse_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DD[ HH:MM:SS[.ffffff]]` as UTC, or return null if invalid. Also accepts a `T` separator."""
    # The template supplies missing time digits and the zone. It is not a valid date, so non-matching text gives null.
    template = lit("0000-00-00 00:00:00.000000Z")
    return overlay(
        template, regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 0), 1
    ).try_cast("timestamp")


def format_timestamp(timestamp: Column) -> Column:
    """Format as `YYYY-MM-DD HH:MM:SS.ffffff` in UTC, which round-trips through `parse_timestamp`."""
    return when(
        timestamp.isNotNull(), to_csv(struct(timestamp), TIMESTAMP_TEXT_OPTIONS)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400))


def utc_week(timestamp: Column) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`, negative if `end` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def subtract_age(timestamp: Column, age: Column) -> Column:
    """Subtract a relative age such as `3 days ago`, or return null if the age is not in that format."""
    seconds_by_unit = create_map(
        *[lit(item) for pair in _AGE_SECONDS.items() for item in pair]
    )
    amount = regexp_extract(age, _AGE_PATTERN, 1).try_cast("bigint")
    unit_seconds = try_element_at(
        seconds_by_unit, lower(regexp_extract(age, _AGE_PATTERN, 2))
    )
    return timestamp_micros(unix_micros(timestamp) - amount * unit_seconds * 1_000_000)
