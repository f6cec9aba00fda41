"""Size estimation and skew sampling, used to choose a safe execution strategy."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from starload.scratch import materialize
from starload.session import target_parallelism

MIN_SAMPLE_ROWS = 64
MAX_SAMPLE_ROWS = 16_384
_HASH_RANGE = 1 << 62
# Text expands about tenfold when decoded from Parquet, and a task should still sort it in memory.
_STORED_BYTES_PER_SORT_TASK = 8 << 20


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimated_bytes(df) <= _sql_conf(df).autoBroadcastJoinThreshold()


def _is_full_table_scan(df: DataFrame) -> bool:
    """Return whether the plan is a plain table scan with no filters or column pruning."""
    plan = df._jdf.queryExecution().optimizedPlan()
    scan = plan.child() if plan.nodeName() == "Project" else plan
    return scan.nodeName() == "LogicalRelation" and scan.output().size() == len(
        df.columns
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize derived data that seems too large to broadcast, as estimates ignore filters and aggregation."""
    return df if fits_broadcast(df) or _is_full_table_scan(df) else materialize(df)


def with_join_hint(lookup: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Hint the cheapest join strategy for a lookup table with unique keys, based on its size.

    Prefer a broadcast join, then a shuffle hash join if each partition fits the broadcast threshold.
    Otherwise use Spark's default sort-merge join, which can spill. Pass `sized_like` to use another
    DataFrame's size estimate when the lookup's own is unreliable.
    """
    conf = _sql_conf(lookup)
    size_bytes = _estimated_bytes(sized_like or lookup)
    if size_bytes <= conf.autoBroadcastJoinThreshold():
        return broadcast(lookup)
    if size_bytes <= conf.autoBroadcastJoinThreshold() * conf.numShufflePartitions():
        return lookup.hint("shuffle_hash")
    return lookup


def straggler_threshold_bytes(scan: DataFrame) -> int:
    """Return the size above which a file read by one task exceeds twice the scan's average bytes per task."""
    conf = _sql_conf(scan)
    slots = max(
        scan.sparkSession.sparkContext.defaultParallelism, conf.numShufflePartitions()
    )
    min_bytes_to_split = min(
        4 * conf.filesOpenCostInBytes(), conf.filesMaxPartitionBytes()
    )
    return max(2 * _estimated_bytes(scan) // slots, min_bytes_to_split)


def estimate_scan_tasks(scan: DataFrame) -> int:
    """Estimate the maximum tasks a file scan needs by size. Spark starts one for every few files, however small."""
    full_splits = _estimated_bytes(scan) // _sql_conf(scan).filesMaxPartitionBytes()
    return max(target_parallelism(scan.sparkSession), 4 * full_splits)


def estimate_partial_scan_tasks(subset: DataFrame, scan: DataFrame) -> int:
    """Scale `estimate_scan_tasks` to a subset of the scan's files, in proportion to their size."""
    return max(
        1,
        math.ceil(
            estimate_scan_tasks(scan)
            * _estimated_bytes(subset)
            / max(1, _estimated_bytes(scan))
        ),
    )


def estimate_sort_tasks(df: DataFrame) -> int:
    """Estimate the tasks needed to sort a stored table without spilling, with at least one per core."""
    conf, size = _sql_conf(df), _estimated_bytes(df)
    num_tasks = (
        size // _STORED_BYTES_PER_SORT_TASK
        if _is_full_table_scan(df)
        else min(conf.numShufflePartitions(), size >> 20)
    )
    return max(df.sparkSession.sparkContext.defaultParallelism, num_tasks)


def sample_size(df: DataFrame) -> int:
    """Return a bounded sample size of four rows per shuffle partition, to detect keys too large for a partition."""
    return min(
        max(4 * _sql_conf(df).numShufflePartitions(), MIN_SAMPLE_ROWS), MAX_SAMPLE_ROWS
    )


def sample_rows(df: DataFrame) -> DataFrame:
    """Return a uniform sample of at most `sample_size` distinct rows, for detecting skew.

    The sample keeps the rows with the smallest hashes. Unlike a random sample it is deterministic, so
    retried tasks stay consistent with the others. A hash threshold derived from the row count filters
    out most rows during the scan, leaving only a few to sort.
    """
    size = sample_size(df)
    hashed = df.select(
        pmod(xxhash64(*df.columns), lit(_HASH_RANGE)).alias("_hash"), *df.columns
    )
    candidates = hashed.filter(
        col("_hash") <= _HASH_RANGE // max(1, df.count() // (2 * size))
    )
    return candidates.orderBy("_hash").limit(size).distinct().drop("_hash")
