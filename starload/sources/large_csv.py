"""Split very large CSV files into parts that can be read in parallel.

When quoted fields contain line breaks, a reader starting mid-file cannot find record boundaries, so
Spark assigns the whole file to one task. However, a line starts a record if and only if an even number
of quotes precedes it, and quotes can be counted across all blocks of the file in parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starload.operators.joins import lookup_join
from starload.operators.sizing import fits_broadcast
from starload.scratch import materialize
from starload.sources.files import FAST_GZIP

POSITION_BITS = 33
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+(?:"\r?|\z)|[^",]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"


def scan_position() -> Column:
    """Return the row index within a scan task, which follows row order within each file."""
    return monotonically_increasing_id() % (1 << POSITION_BITS)


def with_line_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line's `value` with its `file`, the file's `updated_at` and `size`, and its `block` and `line`."""
    aliases = {
        "file_path": "file",
        "file_modification_time": "updated_at",
        "file_block_start": "block",
    }
    metadata_cols = [
        col("_metadata")[field].alias(name) for field, name in aliases.items()
    ]
    return text_df.select(
        "value",
        *metadata_cols,
        col("_metadata.file_size").alias("size"),
        scan_position().alias("line"),
    )


def _has_odd_quote_count() -> Column:
    return (octet_length("value") - octet_length(replace("value", lit('"')))) % 2 == 1


def quote_count_aggregates() -> list[Column]:
    """Return the per-block aggregate expressions required by `write_parts`."""
    has_odd_quotes = _has_odd_quote_count()
    closing_line = F.min(when(has_odd_quotes, col("line")))
    return [
        count_if(has_odd_quotes).alias("odd_lines"),
        closing_line.alias("closing_line"),
        F.max("line").alias("last_line"),
    ]


def _plan_chunk_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Compute whether each block starts `inside_quotes`, its preceding part (`earlier_part`) and any `header_line`."""
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_part = ~col("inside_quotes") | isnotnull("closing_line")
    return blocks_df.withColumn(
        "inside_quotes", zeroifnull(F.sum("odd_lines").over(preceding_blocks)) % 2 == 1
    ).select(
        *("file", "block", "inside_quotes", "closing_line", "last_line"),
        F.max(when(starts_part, col("block")))
        .over(preceding_blocks)
        .alias("earlier_part"),
        when(count("first_line").over(preceding_blocks) == 0, col("first_line")).alias(
            "header_line"
        ),
    )


def _has_stray_quotes(chunked_df: DataFrame) -> bool:
    """Detect invalid quoting. Lines are checked as starting both inside and outside quotes, so only flags are shuffled."""
    quote_flags_df = chunked_df.filter(col("value").contains('"')).select(
        *("chunk", "block", "line"),
        _has_odd_quote_count().alias("toggles"),
        col("value").rlike(_VALID_QUOTING_PATTERN).alias("sound_outside"),
        concat(lit('"'), "value").rlike(_VALID_QUOTING_PATTERN).alias("sound_inside"),
    )
    preceding_lines = (
        Window.partitionBy("chunk")
        .orderBy("block", "line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quote_state_df = quote_flags_df.withColumn(
        "inside", count_if("toggles").over(preceding_lines) % 2 == 1
    )
    return (
        quote_state_df.filter("NOT if(inside, sound_inside, sound_outside)").count() > 0
    )


def write_parts(lines_df: DataFrame, blocks_df: DataFrame, output_dir: str) -> bool:
    """Write the records of the files in `blocks_df`, without headers, to a new directory partitioned by `chunk`.

    Each part is written by the task that reads its block. Only the tails of records that span blocks are shuffled.

    Return True if the parts were written. Return False without writing if any quoting violates RFC 4180,
    because quote counts then give unreliable record boundaries.
    """
    join_keys = ["file", "block"]
    boundaries_df = materialize(_plan_chunk_boundaries(blocks_df))
    is_data_line = expr("line IS DISTINCT FROM header_line")
    continues_record = col("inside_quotes") & (
        isnull("closing_line") | expr("line <= closing_line")
    )
    chunk_id = xxhash64(
        "file", when(continues_record, col("earlier_part")).otherwise(col("block"))
    )
    chunked_df = (
        lookup_join(lines_df, boundaries_df, join_keys, "inner", spread_by=["line"])
        .filter(is_data_line)
        .withColumn("chunk", chunk_id)
    )
    if _has_stray_quotes(chunked_df):
        return False

    record_tail = array_join(
        sort_array(collect_list(struct("block", "line", "value")))["value"], "\n"
    )
    record_tails_df = (
        chunked_df.filter(continues_record)
        .groupBy("file", "earlier_part")
        .agg(record_tail)
        .toDF(*join_keys, "ending")
    )
    boundaries_df = materialize(boundaries_df.join(record_tails_df, join_keys, "left"))
    block_lines_df = lookup_join(
        lines_df, boundaries_df, join_keys, "inner", spread_by=["line"]
    )
    if not fits_broadcast(boundaries_df):
        block_lines_df = block_lines_df.repartition(*join_keys)
    line_with_tail = concat_ws(
        "\n", "value", when(col("line") == col("last_line"), col("ending"))
    )
    (
        block_lines_df.filter(is_data_line & ~continues_record)
        .select(chunk_id.alias("chunk"), "line", line_with_tail.alias("value"))
        .sortWithinPartitions("chunk", "line")
        .select("chunk", "value")
        .write.partitionBy("chunk")
        .options(**FAST_GZIP, maxRecordsPerFile=0)
        .text(output_dir, lineSep="\n")
    )
    return True
