"""Conform DataFrames to the schema expected downstream. None of these operators shuffle."""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline_outer, lit, struct
from pyspark.sql.types import StructField, StructType


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not have the expected columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `SchemaMismatchError` if any of the columns are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaMismatchError(f"Missing columns {missing}; found {df.columns}.")


def drop_matching_columns(df: DataFrame, pattern: str) -> DataFrame:
    """Drop the columns whose names fully match a regular expression."""
    return df.drop(*[name for name in df.columns if re.fullmatch(pattern, name)])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising if any are missing; `DataFrame.drop` would silently ignore schema drift."""
    require_columns(df, columns)
    return df.drop(*columns)


def rename_positional(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename columns by position, skipping those listed in `keep`."""
    to_rename = [name for name in df.columns if name not in keep]
    if len(to_rename) != len(names):
        raise SchemaMismatchError(
            f"Expected {len(names)} columns, found {len(to_rename)}: {to_rename}."
        )
    new_names = iter(names)
    return df.toDF(*[name if name in keep else next(new_names) for name in df.columns])


def conform_to_schema(
    df: DataFrame, schema: StructType, fill_absent: bool = False
) -> DataFrame:
    """Select, order and cast columns by name to match `schema`. Missing ones raise, or are null if `fill_absent`."""
    if not fill_absent:
        require_columns(df, schema.names)
    source_types = dict(df.dtypes)

    def conform_column(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType.simpleString():
            return field.name
        value = col(field.name) if field.name in source_types else lit(None)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions."""
    return conform_to_schema(
        spark.range(1).drop("id").limit(0), schema, fill_absent=True
    )


def map_columns(
    df: DataFrame, func: Callable[[Column], Column], columns: Iterable[str]
) -> DataFrame:
    """Replace each of the given columns with the result of applying `func` to it."""
    return df.withColumns({name: func(col(name)) for name in columns})


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing expensive columns.

    Spark pushes a filter down by inlining the expression of every column it references.
    It cannot do so across a generator, so the columns are passed through a single-row generator.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline_outer(array(struct(*columns)))).select(
        *df.columns
    )
