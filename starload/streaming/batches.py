"""Exactly-once table writes from micro-batches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starload.scratch import short_lived


class Schedule(NamedTuple):
    """Checkpoint location and trigger interval for a streaming query.

    If no interval (such as `5 minutes`) is set, the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    schedule: Schedule,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch and a label for idempotent table writes.

    The label is stable when Spark replays a batch, and unique across checkpoints.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "The stream's id is not known, so replays could not be recognised."
            )
        with short_lived():
            batch_handler(batch_df, f"{query_id}.{batch_id}")

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option("checkpointLocation", schedule.checkpoint)
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
