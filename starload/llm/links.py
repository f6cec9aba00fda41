"""Shared helpers for near-duplicate search: bounded-size tiling and union-find over the links."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)


def with_tile_pairs(df: DataFrame, node_col: str, n_tiles: Column) -> DataFrame:
    """Hash-partition rows into tiles by `node_col` and replicate each row for every pair containing its tile.

    Adds the tile pair as `low` and `high`, and an `in_low` flag. Any two rows are compared in exactly one pair:
    on opposite sides, or both on the low side when a tile is paired with itself.
    """
    tile = pmod(xxhash64(node_col), n_tiles)
    other_tile = col("other")
    replicated = df.withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
    pair_cols = {
        "low": least(tile, other_tile),
        "high": greatest(tile, other_tile),
        "in_low": tile <= other_tile,
    }
    return replicated.withColumns(pair_cols).drop("other")


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the endpoints of each link in place, setting each `roots` entry to its component's minimum index."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
