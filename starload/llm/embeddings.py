"""Find near-duplicate vectors by exact cosine similarity, using tiled comparisons along the principal axes.

After the leading coordinates, the rest of a dot product is bounded by the product of the residual norms. A row
or column of a block is pruned once that bound puts all its pairs below the threshold, and most blocks exit at
the first check. The rotation is only an optimization: every link is found and verified in double precision.
As in any exact search, the number of comparisons is quadratic in the number of distinct vectors.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from starload.llm.links import union_components, with_tile_pairs
from starload.llm.tasks import add_package_to_worker_path
from starload.operators.components import connected_components, with_component
from starload.operators.joins import lookup_join, lookup_joins
from starload.scratch import materialize

BLOCK_ROWS = 512
# Bounds are computed in single precision, whose rounding error stays far below this tolerance.
_TOLERANCE = 1e-3
_LINK_COUNTS_SCHEMA = "node long, links long, root long"


def _to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two so their squares cannot overflow or underflow."""
    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class Comparison:
    """Principal axes in descending order of variance, and the axis counts at which the bound is checked."""

    axes: np.ndarray
    checks: tuple[int, ...]
    threshold: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float) -> "Comparison":
        normalized = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        variances, axes = np.linalg.eigh(normalized.T @ normalized / len(normalized))
        unexplained = 1 - variances[::-1].cumsum()
        checks = {
            1 + int(np.count_nonzero(unexplained[:-1] > ratio * threshold))
            for ratio in (0.55, 0.25)
        }
        return cls(axes[:, ::-1], tuple(sorted(checks)), threshold)

    def stages(self, rotated: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the coordinates added at each check and the norm of the remaining coordinates."""
        return [
            (
                rotated[:, start:end].astype(np.float32),
                np.linalg.norm(rotated[:, end:], axis=1).astype(np.float32),
            )
            for start, end in pairwise((0, *self.checks))
        ]

    def survivors(
        self, stages: list, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and columns of a block that still contain candidate pairs after all checks."""
        products = np.float32(0)
        for coordinates, residuals in stages:
            products = products + coordinates[rows] @ coordinates[columns].T
            is_candidate = (
                products + np.outer(residuals[rows], residuals[columns])
                >= self.threshold - _TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            products = products[row_mask][:, column_mask]
            if not len(rows):
                break
        return rows, columns

    def tally(self, tiles: pa.Table) -> pa.Table:
        """Return the degree (`links`) and union-find `root` of each linked node within a tile pair."""
        vectors = _to_scaled_matrix(tiles["vector"])
        in_low = tiles["in_low"].to_numpy()
        nodes = tiles["node"].to_numpy()
        copies = tiles["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        stages = self.stages(vectors / norms[:, None] @ self.axes)
        # Sort by the first principal axis to concentrate similar vectors in a few blocks.
        order = np.lexsort((nodes, stages[0][0][:, 0]))
        sides = order[in_low[order]], order[~in_low[order]]
        low_blocks, high_blocks = (
            np.split(side, range(BLOCK_ROWS, len(side), BLOCK_ROWS)) for side in sides
        )
        same_tile = tiles["low"][0] == tiles["high"][0]
        degrees = np.zeros_like(copies)
        roots = np.arange(len(nodes))
        for i, low_block in enumerate(low_blocks):
            for high_block in low_blocks[i:] if same_tile else high_blocks:
                rows, columns = self.survivors(stages, low_block, high_block)
                linked = (
                    vectors[rows]
                    @ vectors[columns].T
                    / np.outer(norms[rows], norms[columns])
                    >= self.threshold
                )
                if high_block is low_block:
                    linked &= rows[:, None] < columns
                degrees[rows] += linked @ copies[columns]
                degrees[columns] += copies[rows] @ linked
                src, dst = np.nonzero(linked)
                union_components(roots, rows[src], columns[dst])
        return pa.table({"node": nodes, "links": degrees, "root": nodes[roots]}).filter(
            degrees > 0
        )


def _compare_tile_pairs(
    nodes: DataFrame,
    n_vectors: int,
    threshold: float,
    tile_values: int,
    sample_rows: int,
) -> DataFrame:
    """Compute link counts and roots for every tile pair of `n_vectors` distinct vectors of equal dimension."""
    sample = (
        nodes.select("vector").orderBy(xxhash64("vector")).limit(sample_rows).toArrow()
    )
    comparison = Comparison.fit(_to_scaled_matrix(sample["vector"]), threshold)
    # Each vector is shuffled once per tile, so use only as many tiles as memory and parallelism require.
    tiles_for_memory = math.ceil(n_vectors * len(comparison.axes) / tile_values)
    tiles_for_cores = min(
        math.isqrt(4 * nodes.sparkSession.sparkContext.defaultParallelism),
        n_vectors // BLOCK_ROWS,
    )
    tiled = with_tile_pairs(
        nodes.select("node", "vector", "copies"),
        "node",
        lit(max(tiles_for_memory, tiles_for_cores)),
    )
    return tiled.groupBy("low", "high").applyInArrow(
        lambda tiles: comparison.tally(tiles), _LINK_COUNTS_SCHEMA
    )


def _valid_vector_or_null(vector_col: str) -> Column:
    is_finite = forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return when(
        is_finite & exists(vector_col, lambda value: value != 0), col(vector_col)
    )


def group_by_cosine_similarity(
    vectors: DataFrame,
    threshold: float = 0.9,
    tile_values: int = 1 << 22,
    sample_rows: int = 4096,
) -> DataFrame:
    """Group the rows of `vectors` (`vec_id`, `embedding`) linked by a cosine similarity of at least `threshold`.

    For each row, returns `vec_id`, `n_links` (number of directly linked rows), `component_id` (minimum id in
    its connected component) and `kept` (whether the row has that id). Identical vectors are deduplicated first.
    Each task holds two tiles of about `tile_values` values and emits counts and union-find forests rather than
    pairs. The principal axes are fitted on at most `sample_rows` vectors.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked. Vectors
    of different dimensions are not compared. Duplicate rows count as separate vectors. A null id is never kept.
    Empty input returns an empty result, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    add_package_to_worker_path(spark := vectors.sparkSession)
    cleaned = vectors.select(
        "vec_id", _valid_vector_or_null("embedding").alias("vector")
    )
    distinct = cleaned.groupBy("vector").agg(
        count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    nodes = materialize(
        distinct.filter("vector IS NOT NULL").withColumn(
            "node", monotonically_increasing_id()
        )
    )

    counts_by_dim = [
        _compare_tile_pairs(
            nodes.filter(size("vector") == dim),
            n_vectors,
            threshold,
            tile_values,
            sample_rows,
        )
        for dim, n_vectors in nodes.groupBy(size("vector"))
        .count()
        .filter("count > 1")
        .collect()
    ]
    link_counts = materialize(
        reduce(
            DataFrame.unionByName,
            counts_by_dim or [spark.createDataFrame([], _LINK_COUNTS_SCHEMA)],
        )
    )
    components = connected_components(link_counts.selectExpr("node AS a", "root AS b"))
    members = materialize(with_component(nodes.drop("vector"), "node", components))
    degrees = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    component_ids = members.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    node_stats = lookup_joins(
        members, {("node",): degrees, ("component",): component_ids}
    ).select(
        "node",
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        "component_id",
    )

    labelled = lookup_join(
        cleaned,
        nodes.select("node", "vector").join(node_stats, "node"),
        ["vector"],
        spread_by=["vec_id"],
    )
    component_id = coalesce("component_id", "vec_id")
    is_canonical = coalesce(col("vec_id") == component_id, lit(False))
    return labelled.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )
