"""Near-duplicate detection with SimHash (Charikar, 2002) and the pigeonring filter (Qin and Xiao, 2018).

The 64 bits form a ring of m segments. If two fingerprints differ in at most d bits, there is a start segment
from which every chain of l consecutive segments contains at most l * d / m differing bits. Chains with a
threshold of zero provide the blocking keys for candidate generation. Longer chains prune the candidates, and
the whole ring is the exact Hamming distance check, so there are no false negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat_ws,
    first,
    format_string,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from starload.llm.links import union_components, with_tile_pairs
from starload.llm.tasks import annotate
from starload.llm.words import shingle_hashes
from starload.operators.components import connected_components, with_component
from starload.operators.joins import lookup_join
from starload.scratch import materialize

_HASH_BATCH_SIZE = 1 << 15


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: each bit is set if it is set in more than half of the shingle hashes."""
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


@dataclass(frozen=True)
class Ring:
    """Segment layout for a maximum Hamming distance d. With 2d + 1 segments, a chain's first two must match exactly."""

    max_distance: int

    @property
    def segments(self) -> int:
        return min(64, 2 * self.max_distance + 1)

    def chains(self, start: int) -> list[tuple[int, int]]:
        """Return (threshold, bit mask) for the longest chain from `start` at each distance threshold from 0 up."""
        masks, mask = {}, 0
        for length in range(1, self.segments + 1):
            segment = (start + length - 1) % self.segments
            mask |= (1 << 64 * (segment + 1) // self.segments) - (
                1 << 64 * segment // self.segments
            )
            masks[length * self.max_distance // self.segments] = mask
        return list(masks.items())


def _spanning_forest(
    chains: list[tuple[int, int]], low: np.ndarray, high: np.ndarray
) -> list[tuple[int, int]]:
    """Return a spanning forest of the matches between two tiles, or within `low` if `high` is empty."""
    nodes = np.concatenate([low, high])
    targets = high if len(high) else low
    diff_bits = (low[:, None] ^ targets).view(np.uint64).ravel()
    candidates = np.flatnonzero(diff_bits)
    for threshold, mask in chains[1:]:
        candidates = candidates[
            np.bitwise_count(diff_bits[candidates] & np.uint64(mask)) <= threshold
        ]
    roots, (src, dst) = np.arange(len(nodes)), np.divmod(candidates, len(targets))
    union_components(roots, src, dst + len(nodes) - len(targets))
    return [
        edge
        for edge in zip(nodes.tolist(), nodes[roots].tolist(), strict=True)
        if edge[0] != edge[1]
    ]


def _build_edges(distinct_df: DataFrame, ring: Ring, tile_rows: int) -> DataFrame:
    """Build edges `(a, b)` with the same connected components as the full match graph of distinct `simhash` values."""
    chains = [ring.chains(start) for start in range(ring.segments)]
    blocking_keys = [
        col("simhash").bitwiseAND(lit(np.uint64(chain[0][1]).view(np.int64)))
        for chain in chains
    ]
    keyed_df = distinct_df.select(
        "simhash", posexplode(array(*blocking_keys)).alias("start", "key")
    )
    buckets_df = keyed_df.groupBy("key", "start").count().filter("count > 1")
    candidates_df = lookup_join(keyed_df, buckets_df, ["key", "start"], "inner")

    tiled_df = with_tile_pairs(candidates_df, "simhash", ceil(col("count") / tile_rows))
    sides = [
        collect_list(when(col("in_low") == side, col("simhash")))
        for side in (True, False)
    ]
    tile_pairs_df = tiled_df.groupBy("key", "start", "low", "high").agg(
        sides[0].alias("lows"), sides[1].alias("highs")
    )

    @arrow_udf("array<struct<a: long, b: long>>")
    def build_forests(starts: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
        tiles = zip(
            starts.to_pylist(), lows.to_numpy(False), highs.to_numpy(False), strict=True
        )
        edges = [
            _spanning_forest(chains[start], np.sort(low), np.sort(high))
            for start, low, high in tiles
        ]
        return pa.array(edges, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))

    return tile_pairs_df.select(inline(build_forests("start", "lows", "highs")))


def _compute_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> tuple[DataFrame, ...]:
    """Return three DataFrames: `simhash` per row, `component` per simhash, and canonical row (`first`) per component."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    hashed_df = annotate(
        docs.select("doc_id", "text"),
        lambda text: (fingerprint(text, shingle_words),),
        "simhash long",
    )
    fingerprints_df = materialize(
        hashed_df.select("doc_id", xxhash64("text").alias("digest"), "simhash")
    )
    canonical = F.min(
        struct(isnull("doc_id").alias("unnumbered"), "doc_id", "digest")
    ).alias("first")
    distinct_df = materialize(fingerprints_df.groupBy("simhash").agg(canonical))
    components = connected_components(
        _build_edges(distinct_df, Ring(max_distance), tile_rows)
    )
    members_df = materialize(with_component(distinct_df, "simhash", components))
    return (
        fingerprints_df,
        members_df.drop("first"),
        members_df.groupBy("component").agg(F.min("first").alias("first")),
    )


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tile_rows: int = 1000,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints cover the full text and match within a Hamming distance of `max_distance`. They are
    deduplicated before the search, large buckets are split into tiles of about `tile_rows` rows, and tasks
    emit spanning forests instead of all matching pairs.

    Null, empty or blank text has fingerprint zero and is matched normally. Duplicate rows are preserved.
    `component_id` is null only if every id in the component is null. Empty input yields empty output,
    and other columns are ignored.
    """
    fingerprints_df, members_df, canonical_df = _compute_components(
        docs, shingle_words, max_distance, tile_rows
    )
    labels_df = lookup_join(members_df, canonical_df, ["component"]).select(
        "simhash", col("first.doc_id").alias("component_id")
    )
    labelled_df = lookup_join(fingerprints_df.drop("digest"), labels_df, ["simhash"])
    return labelled_df.select(
        "doc_id", format_string("%016x", "simhash").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tile_rows: int = 1000,
) -> DataFrame:
    """Keep the full row with the lowest id in each `group_by_simhash` group, breaking ties by lowest text hash."""
    _, _, canonical_df = _compute_components(
        docs, shingle_words, max_distance, tile_rows
    )
    keyed_df = docs.select(
        concat_ws(":", xxhash64("text"), "doc_id").alias("identity"),
        struct("*").alias("row"),
    )
    canonical_keys_df = canonical_df.select(
        concat_ws(":", "first.digest", "first.doc_id").alias("identity")
    )
    # Deduplicate on the join key so the text is shuffled only once.
    deduplicated_df = keyed_df.groupBy("identity").agg(first("row").alias("row"))
    return deduplicated_df.join(canonical_keys_df, "identity", "left_semi").select(
        "row.*"
    )
