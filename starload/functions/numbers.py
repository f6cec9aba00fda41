"""Strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(number: Column) -> Column:
    """Return whether the number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def is_positive(number: Column) -> Column:
    """Return whether the number is finite and positive. Uses a range to allow Parquet predicate pushdown."""
    return (number > 0) & (number < float("inf"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. Unlike a cast, rejects `1d`, `0x1p3` and `Infinity`."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & is_finite(number), number)
