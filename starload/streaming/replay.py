"""Replay a dataset's source tables through a streaming query in waves, restarting the query for each wave."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from starload.postings.export import land_export
from starload.postings.sandbox import Sandbox
from starload.postings.schema import FILE_VERSIONS, RESPONSES
from starload.scratch import temporary_folder
from starload.session import run_in_parallel
from starload.sources.files import watch_files
from starload.sources.json_files import append_json, watch_json
from starload.sources.parquet_files import ensure_parallelism
from starload.streaming.batches import Schedule

DEFAULT_NUM_BATCHES = 3


class ReplaySource(NamedTuple):
    """A table to replay, its ordering column, and the functions that write its files and read them as a stream."""

    table: str
    order: str
    land: Callable[[DataFrame, str], None]
    watch: Callable[[SparkSession, str], DataFrame]


EXPORT_SOURCE = ReplaySource(
    "posting_export", "row_id", partial(land_export, compressed=True), watch_files
)
FEED_SOURCE = ReplaySource(
    "search_responses",
    "response_id",
    append_json,
    partial(watch_json, schema=RESPONSES),
)
FILE_EVENTS_SOURCE = ReplaySource(
    "landing_files", "file_id", append_json, partial(watch_json, schema=FILE_VERSIONS)
)


def split_by_range(df: DataFrame, order_col: str, num_splits: int) -> list[DataFrame]:
    """Split `df` into consecutive ranges of `order_col` with roughly equal row counts."""
    quantiles = percentile_approx(
        order_col, [i / num_splits for i in range(num_splits)], 100
    )
    bounds = (df.agg(quantiles).first()[0] or [0] * num_splits)[1:]
    above_bounds = [
        lit(True),
        *[col(order_col) > bound for bound in bounds],
        lit(False),
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_bounds)
    ]


def replay(
    sandbox: Sandbox,
    start_query: Callable[..., StreamingQuery],
    *sources: ReplaySource,
    waves: int = DEFAULT_NUM_BATCHES,
) -> None:
    """For each wave, write its files, call `start_query(*streams, schedule=...)` and wait for the query to finish."""
    spark = sandbox.spark
    splits = {
        src: split_by_range(sandbox.read(src.table), src.order, waves)
        for src in sources
    }
    with temporary_folder(spark, "landing") as landing_root:
        folders = {src: f"{landing_root}/{src.table}" for src in sources}
        for wave in range(waves):
            write_tasks = [
                partial(
                    src.land,
                    ensure_parallelism(splits[src][wave], src.order),
                    folders[src],
                )
                for src in sources
            ]
            run_in_parallel(spark, *write_tasks)
            streams = [src.watch(spark, folders[src]) for src in sources]
            start_query(
                *streams, schedule=Schedule(sandbox.path("checkpoint"))
            ).awaitTermination()
