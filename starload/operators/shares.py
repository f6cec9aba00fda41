"""Item frequencies in an array column, as a share of each group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
)

from starload.operators.joins import lookup_join
from starload.scratch import materialize


def count_items(
    df: DataFrame, keys: Sequence[str], items: Column, *aggregates: Column
) -> DataFrame:
    """Return the row count (`rows`), `share` of the group and any extra aggregates per group and `item`.

    `items` must be distinct and non-null within a row. Rows without items still count towards their
    group: every row also emits a null sentinel, so one pass computes both item counts and group totals.
    """
    items_with_sentinel = array_append(items, lit(None))
    counts = materialize(
        df.withColumn("item", explode_outer(items_with_sentinel))
        .groupBy(*keys, "item")
        .agg(count("*").alias("rows"), *aggregates)
    )
    totals = counts.filter(isnull("item")).select(
        *keys, col("rows").alias("_group_rows")
    )
    item_counts = lookup_join(
        counts.filter(isnotnull("item")), totals, keys, spread_by=["item"]
    )
    return item_counts.withColumn("share", col("rows") / col("_group_rows")).drop(
        "_group_rows"
    )
