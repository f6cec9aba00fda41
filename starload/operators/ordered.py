"""Window functions for skewed keys that have too many rows for one task.

A standard window sends all rows of a key to one task. Here a bounded sample provides range boundaries
for each sampled key, splitting the key into blocks in proportion to its row count. Windows run within
each block, and one summary row per block carries results across the boundaries. The rows are shuffled
once, and the results are exact regardless of where the boundaries fall.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starload.operators.conform import prevent_filter_pushdown
from starload.operators.sizing import sample_rows, sample_size


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function that can be computed per block and combined across blocks."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    block_summary: Column
    combine: Callable[[Column, Column], Column] = coalesce


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_row(*columns: str) -> BlockWindowFunction:
    """Return the previous row's columns as a struct, or null for a key's first row."""
    row = struct(*columns)
    return BlockWindowFunction(
        row, lambda value, window: lag(value).over(window), max_by(row, "_place")
    )


def lead_row(*columns: str) -> BlockWindowFunction:
    """Return the next row's columns as a struct, or null for a key's last row."""
    row = struct(*columns)
    return BlockWindowFunction(
        row, lambda value, window: lead(value).over(window), min_by(row, "_place")
    )


def last_before(column: Column) -> BlockWindowFunction:
    """Return the last non-null value in the preceding rows."""
    return BlockWindowFunction(
        column,
        lambda value, window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        max_by(column, when(column.isNotNull(), col("_place"))),
    )


def max_before(column: Column) -> BlockWindowFunction:
    """Return the maximum over the preceding rows."""
    return BlockWindowFunction(
        column,
        lambda value, window: F.max(value).over(_preceding_frame(window)),
        F.max(column),
        greatest,
    )


def sum_before(column: Column) -> BlockWindowFunction:
    """Return the sum over the preceding rows, or zero for a key's first row."""
    return BlockWindowFunction(
        column,
        lambda value, window: F.sum(value).over(_preceding_frame(window)),
        F.sum(column),
        lambda block_value, carry: zeroifnull(block_value) + zeroifnull(carry),
    )


def total(column: Column) -> BlockWindowFunction:
    """Return the sum over all rows of the key."""
    return BlockWindowFunction(
        column,
        lambda value, window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        F.sum(column),
        lambda block_value, carry: coalesce(carry, block_value),
    )


def _with_blocks(rows: DataFrame, key: Column, sort_key: Column) -> DataFrame:
    """Add `_block` (the number of the key's boundaries at or before the row) and `_is_cut` (the key is split)."""
    sample = sample_rows(rows.select(key.alias("_cut_key"), sort_key.alias("_place")))
    boundaries = sample.groupBy("_cut_key").agg(
        sort_array(collect_list("_place")).alias("_cuts")
    )
    hot_keys = broadcast(boundaries.filter(size("_cuts") > 1))
    df = rows.join(hot_keys, key == col("_cut_key"), "left").withColumns(
        {"_place": sort_key, "_block": lit(0)}
    )
    # Unroll the binary search so it stays in generated code, which does not copy the boundary array.
    for bit in reversed(range(sample_size(rows).bit_length())):
        candidate = f"_block + {1 << bit}"
        df = df.withColumn(
            "_block",
            expr(f"if(get(_cuts, {candidate} - 1) <= _place, {candidate}, _block)"),
        )
    # A predicate on `_block` pushed down through the search would triple in size at every step.
    return prevent_filter_pushdown(
        df.select(*rows.columns, "_block", isnotnull("_cut_key").alias("_is_cut")),
        "_block",
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **window_funcs: BlockWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by `keys` and sorted by `order`, which must have no ties.

    The input is scanned three times, so materialize it first if it is expensive to compute.
    """
    key, sort_key = struct(*keys), struct(*order)
    block_rows = _with_blocks(rows, key, sort_key)

    # There are at most two blocks per sampled row, so the size of this broadcast is also bounded.
    summaries = (
        block_rows.filter("_is_cut")
        .withColumn("_place", sort_key)
        .groupBy(col("_block").alias("_carry_block"), key.alias("_carry_key"))
        .agg(*[func.block_summary.alias(name) for name, func in window_funcs.items()])
    )
    summary_window = Window.partitionBy("_carry_key").orderBy("_carry_block")
    carry_columns = [
        func.over(col(name), summary_window).alias(name)
        for name, func in window_funcs.items()
    ]
    carries = summaries.select(
        "_carry_key", "_carry_block", struct(*carry_columns).alias("_carried")
    )

    block_window = Window.partitionBy("_block_hash", *keys, "_block").orderBy(*order)
    same_block = (key == col("_carry_key")) & (col("_block") == col("_carry_block"))
    result_columns = [
        func.combine(col(name), col("_carried")[name]).alias(name)
        for name, func in window_funcs.items()
    ]
    return (
        block_rows.withColumn("_block_hash", xxhash64(*keys, "_block"))
        .withColumns(
            {
                name: func.over(func.value, block_window)
                for name, func in window_funcs.items()
            }
        )
        .join(broadcast(carries), same_block, "left")
        .select(*rows.columns, *result_columns)
    )
