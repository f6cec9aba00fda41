"""Bin-pack document chunks into as few training sequences as possible.

Only the histogram of chunk lengths is collected to the driver. The resulting plan maps rank ranges of each
length to sequence slots, and each chunk's position is computed from its rank.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from starload.llm.patterns import Pattern, plan_sequences
from starload.llm.tasks import columns_except
from starload.operators.ordered import with_window_columns, sum_before
from starload.scratch import materialize

_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("length", "first_rank", "pieces", "first_sequence", "sequences", "at"),
        pa.int64(),
    )
)


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Build a table that maps rank ranges to sequences, with one row per pattern and chunk length."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in sorted(plan.items()):
        offset = 0
        for length, chunks_per_sequence in pattern:
            slot = (
                length,
                next_rank[length],
                chunks_per_sequence * n_sequences,
                first_sequence,
                n_sequences,
                offset,
            )
            slots.append(dict(zip(_SLOTS_SCHEMA.names, slot, strict=True)))
            next_rank[length] += chunks_per_sequence * n_sequences
            offset += chunks_per_sequence * length
        first_sequence += n_sequences
    return pa.Table.from_pylist(slots, _SLOTS_SCHEMA)


def pack_pieces(chunks: DataFrame, max_length: int) -> DataFrame:
    """Pack `chunks` (`doc_id`, `piece`, `length`) contiguously, adding a zero-based `sequence_id` and `offset`.

    Every row is assigned, including duplicates and rows with a null id. Chunks of equal length are ranked by
    a hash of `doc_id` and `piece`, so reruns are deterministic, and skewed lengths are ranked across many tasks.
    Raises `ValueError` if a length is null or outside 1 to `max_length`. Existing columns with the two output
    names are replaced and others pass through. Empty input stays empty.
    """
    row = struct(*columns_except(chunks, without=("sequence_id", "offset"))).alias(
        "row"
    )
    sort_keys = xxhash64("doc_id", "piece").alias(
        "draw"
    ), monotonically_increasing_id().alias("serial")
    materialized = materialize(chunks.select(row, "length", *sort_keys))
    histogram = dict(materialized.groupBy("length").count().take(max_length + 1))
    if any(length not in range(1, max_length + 1) for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {max_length}.")

    # Safe to broadcast: like the plan, the slot table's size is bounded by the sequence length.
    slots = broadcast(
        chunks.sparkSession.createDataFrame(
            _build_slot_table(plan_sequences(histogram, max_length))
        )
    )
    ranked = with_window_columns(
        materialized, ["length"], ["draw", "serial"], rank=sum_before(lit(1))
    )
    assigned = ranked.join(slots, "length").filter(
        "rank >= first_rank AND rank < first_rank + pieces"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) % sequences AS sequence_id",
        "at + (rank - first_rank) DIV sequences * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with `sequence_id`, the concatenated `ids`, `doc_ids` and their `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    ).alias("ids")
    metadata_cols = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", token_ids, *metadata_cols)
    )
