"""A distributed Bloom filter, stored as a table so that it never has to fit on one machine.

This is a split-block filter (Putze, Sanders and Singler, 2007): a key sets one bit in each of the
eight words of one block, so a probe is a single equi-join on the block index. At 3 bytes per key,
the false positive rate is about 1 in 4,000.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 24


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks)).alias("block")


def _bit_masks(key: str) -> list[Column]:
    """Return the key's single-bit mask for each word, using six bits of a second hash per position."""
    key_hash = xxhash64(lit("bits"), key)
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(WORDS_PER_BLOCK)
    ]
    return [
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    ]


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over distinct keys, as a table of `block` indexes and their `words`.

    Empty blocks are omitted, except for the last, whose index records the block count.
    """
    num_blocks = max(1, math.ceil(df.count() / KEYS_PER_BLOCK))
    key_masks = df.select(
        _block_index(key, num_blocks), array(*_bit_masks(key)).alias("masks")
    )
    last_block = df.sparkSession.range(num_blocks - 1, num_blocks).select(
        "id", array_repeat(lit(0).cast("bigint"), WORDS_PER_BLOCK)
    )
    words = [bit_or(col("masks")[i]) for i in range(WORDS_PER_BLOCK)]
    return (
        key_masks.union(last_block).groupBy("block").agg(array(*words).alias("words"))
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` to rows with distinct keys; it is false only if the key is definitely absent."""
    num_blocks = bloom_filter.agg(F.max("block")).first()[0] + 1
    might_contain = isnotnull("words")
    for i, mask in enumerate(_bit_masks(key)):
        might_contain &= col("words")[i].bitwiseAND(mask) != 0
    joined = df.select("*", _block_index(key, num_blocks)).join(
        bloom_filter, "block", "left"
    )
    return joined.select(*df.columns, might_contain.alias(output_col))
