"""Validation predicates that separate loadable rows from rejected rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions)


def any_null(required_columns: Sequence[str]) -> Column:
    """Check whether any required column is null."""
    return any_of(isnull(name) for name in required_columns)


def convert_types(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Parse string columns in place, keeping their raw values in the `texts` struct."""
    parsed = {name: parse(col(name)) for name, parse in parsers.items()}
    return df.withColumns({"texts": struct(*parsers), **parsed})


def failed_to_parse(column: str) -> Column:
    """Check whether `convert_types` failed to parse a non-null value in the column."""
    return col("texts")[column].isNotNull() & isnull(column)
