"""Exact percentiles without buffering a group's values in one task, as `percentile` would."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from starload.operators.ordered import with_window_columns, sum_before, total
from starload.scratch import materialize


def rank_values(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's distinct values with their count (`copies`), zero-based `first_rank` and `group_size`.

    Aggregate the result by the same keys with `percentile_of`. Values must not be null.
    """
    counts = materialize(
        df.groupBy(*keys, value_column).agg(count("*").alias("copies"))
    )
    copies = col("copies")
    return with_window_columns(
        counts,
        keys,
        [value_column],
        first_rank=sum_before(copies),
        group_size=total(copies),
    )


def percentile_of(value_column: str, fraction: float) -> Column:
    """Aggregate the output of `rank_values` to the value at rank `fraction * (n - 1)`, interpolated linearly."""
    rank = (col("group_size") - 1) * fraction
    lower = F.max(when(col("first_rank") <= floor(rank), col(value_column)))
    upper = F.max(when(col("first_rank") <= ceil(rank), col(value_column)))
    weight = F.max(rank - floor(rank))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with its `group_size` and one percentile column per entry in `fractions`."""
    return (
        rank_values(df, keys, value_column)
        .groupBy(*keys)
        .agg(
            F.max("group_size").alias("group_size"),
            *[
                percentile_of(value_column, fraction).alias(name)
                for name, fraction in fractions.items()
            ],
        )
    )
