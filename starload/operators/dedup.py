"""Deterministic deduplication. Each operator reduces its input before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    xxhash64,
)

from starload.operators.conform import union_by_name
from starload.operators.sizing import fits_broadcast, materialize_if_large

_COPIES_PER_CHUNK = 10_000


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run `groupBy(keys).agg(...)` for string or struct aggregates, which force sort-based aggregation.

    The sort is fast only if the first eight bytes of the first key distinguish rows. Opaque ids
    often share a longer prefix, so a hash of the keys is prepended to the grouping columns.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, with nulls first. All values come from the same row."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    return aggregate_by(df, keys, first_row).select(*keys, "_first.*")


def deduplicate_rows(df: DataFrame, position_col: str) -> DataFrame:
    """Deduplicate on all columns except `position_col`, keeping the row with the lowest position."""
    group_cols = [name for name in df.columns if name != position_col]
    return (
        df.groupBy(*group_cols)
        .agg(F.min(position_col).alias(position_col))
        .select(*df.columns)
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of `copies`. Nulls compare as equal."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def _prefilter_stored(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter stored rows to those whose hash matches an incoming row, if a broadcast can avoid the shuffle."""
    row_hash = xxhash64(*stored.columns)
    hashes = materialize_if_large(incoming.select(row_hash.alias("_hash")).distinct())
    if not fits_broadcast(hashes):
        return stored
    return stored.join(broadcast(hashes), row_hash == col("_hash"), "left_semi")


def find_missing_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows to append so that each occurs in `stored` at least as often as in `incoming`.

    An incoming row counts once, or `copies` times if that column is present.
    """
    if "copies" not in incoming.columns:
        incoming = incoming.withColumn("copies", lit(1))
    if not fits_broadcast(stored):
        stored = _prefilter_stored(stored, incoming)
    signed_counts = union_by_name(incoming, stored.withColumn("copies", lit(-1)))
    net_counts = signed_counts.groupBy(*stored.columns).agg(
        F.sum("copies").alias("copies")
    )
    return replicate_rows(net_counts.filter("copies > 0"))


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times. Large counts are split across tasks to avoid skew."""
    copies = col("copies")
    chunk_size = lit(_COPIES_PER_CHUNK)
    overflow_chunks = (
        df.filter(copies > chunk_size)
        .withColumn(
            "_left", explode(sequence(copies - chunk_size, lit(1), -chunk_size))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_left")
    )
    chunks = df.withColumn("_left", copies).unionByName(overflow_chunks)
    copy_index = explode(sequence(lit(1), least("_left", chunk_size)))
    return chunks.withColumn("_copy", copy_index).drop("copies", "_left", "_copy")
