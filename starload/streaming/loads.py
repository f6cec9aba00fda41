"""Streaming versions of the loads. State is stored in the warehouse itself, so batch jobs can share it.

The export streams consume the file listing from `watch_files` and read each micro-batch with the batch reader.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starload.functions.text import strip_whitespace
from starload.operators.conform import union_by_name
from starload.operators.dedup import first_per_key
from starload.operators.joins import filter_new_keys, lookup_join, filter_matching_keys
from starload.operators.ordered import with_window_columns, sum_before
from starload.plans.daily import LoadOptions
from starload.plans.on_demand import (
    LAST_CHECK,
    period_conditions,
    is_watched,
    load_listed_files,
)
from starload.postings import feed
from starload.postings.cleaning import normalise
from starload.postings.export import check_export, is_valid, read_export
from starload.postings.landing import LandingZone
from starload.postings.sandbox import Sandbox
from starload.postings.schema import (
    FIELDS,
    REQUIRED_FIELDS,
    RESPONSES,
    STAGED,
    STAR_TABLES,
    STORED_TABLES,
)
from starload.postings.staging import (
    as_rejects,
    feed_to_staged_text,
    is_loadable,
    validate_export_rows,
)
from starload.postings.star import load_star
from starload.postings.warehouse import Warehouse
from starload.scratch import cached, materialize
from starload.session import run_in_parallel
from starload.sources.files import FILES_PER_BATCH, collect_reader_paths, watch_files
from starload.sources.json_files import append_json
from starload.sources.tables import Table
from starload.streaming.batches import Schedule, for_each_batch
from starload.streaming.replay import EXPORT_SOURCE, FEED_SOURCE, replay

# Postings loaded by the feed stream, each with the ID of the response that completed it.
COMPLETED_POSTINGS_SCHEMA = StructType(
    [RESPONSES["response_id"], *[STAGED[name] for name in FIELDS]]
)


def for_each_export_batch(
    file_stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    schedule: Schedule,
) -> StreamingQuery:
    """Read the export files listed in each micro-batch and pass their rows to `process_batch`."""

    def read_batch(files_df: DataFrame, batch_label: str) -> None:
        process_batch(
            read_export(file_stream.sparkSession, collect_reader_paths(files_df)),
            batch_label,
        )

    return for_each_batch(file_stream, read_batch, schedule)


def start_validation(
    file_stream: DataFrame, valid: Table, rejected: Table, schedule: Schedule
) -> StreamingQuery:
    """Append each row of the incoming export files to the valid or the rejected table."""

    def validate_batch(files_df: DataFrame, batch_label: str) -> None:
        export_df = read_export(
            valid.spark,
            collect_reader_paths(files_df),
            after=valid.read().union(rejected.read()),
        )
        rejected.append(
            valid.append_where(
                check_export(export_df), is_valid(), batch_label
            ).set_aside,
            batch_label,
        )

    return for_each_batch(file_stream, validate_batch, schedule)


def start_export_load(
    file_stream: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Stage each micro-batch of export files, load new postings into the star schema and reject invalid rows."""
    warehouse.require()

    def load_batch(export_df: DataFrame, batch_label: str) -> None:
        staged_df, rejected_df = warehouse.staged.replace_where(
            validate_export_rows(check_export(export_df)), is_loadable()
        )
        run_in_parallel(
            warehouse.spark,
            lambda: load_star(normalise(staged_df), warehouse),
            lambda: warehouse.rejects.append(as_rejects(rejected_df), batch_label),
        )

    return for_each_export_batch(file_stream, load_batch, schedule)


def start_load_on_arrival(
    spark: SparkSession,
    landing_root: str,
    responses_path: str | None,
    warehouse_root: str,
    schedule: Schedule,
    options: LoadOptions = LoadOptions(),
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Run the full daily load as watched export files arrive. Each file must have a new name."""

    def load_batch(files_df: DataFrame, batch_label: str) -> None:
        load_listed_files(
            files_df, landing_root, responses_path, warehouse_root, options
        )

    return for_each_batch(
        watch_files(spark, landing_root, files_per_batch), load_batch, schedule
    )


def _store_postings(
    postings_df: DataFrame, warehouse: Warehouse, batch_label: str
) -> None:
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.rejects.append(
            feed_to_staged_text(feed.flatten_keyless(postings_df)), batch_label
        ),
        lambda: warehouse.documents.upsert(
            feed.changed_documents(warehouse.documents.read(), postings_df), batch_label
        ),
    )


def start_document_upsert(
    responses: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Upsert postings into the documents table and reject those without a key. Responses must arrive in order."""
    warehouse.require()

    def upsert_batch(postings_df: DataFrame, batch_label: str) -> None:
        with cached(postings_df):
            _store_postings(postings_df, warehouse, batch_label)

    return for_each_batch(feed.explode_postings(responses), upsert_batch, schedule)


def _filter_unloaded_postings(postings_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return postings whose trimmed ID is not in the fact table. In steady state this is a small set."""
    keyed_df = postings_df.withColumn("posting_id", strip_whitespace(col("job_id")))
    ids_df = keyed_df.select(col("posting_id").alias("job_id")).distinct()
    new_ids_df = materialize(
        filter_new_keys(ids_df, facts_df, "job_id").toDF("posting_id")
    )
    return lookup_join(
        keyed_df, new_ids_df, ["posting_id"], "left_semi", spread_by=feed.DELIVERY_ORDER
    )


def get_first_complete_states(
    documents_df: DataFrame, postings_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Return each unloaded posting's snapshot as of the first response after which it has all required fields."""
    pending_df = _filter_unloaded_postings(postings_df, facts_df)
    snapshots_df = feed.document_snapshots(
        filter_matching_keys(documents_df, pending_df, "job_id"),
        pending_df,
        feed.DELIVERY_ORDER,
    )
    return first_per_key(
        snapshots_df.dropna(subset=["response_id", *REQUIRED_FIELDS]),
        ["job_id"],
        ["response_id", "doc_key"],
    )


def start_feed_load(
    responses: DataFrame, warehouse: Warehouse, completed: Table, schedule: Schedule
) -> StreamingQuery:
    """Upsert documents and load each into the star schema as soon as it has all required fields.

    The first complete snapshots are written to `completed` before any other table changes. A replayed
    micro-batch loads from that table, since the documents may have been updated in the meantime.
    """
    warehouse.require()

    def load_batch(postings_df: DataFrame, batch_label: str) -> None:
        with cached(postings_df):
            snapshots_df = get_first_complete_states(
                warehouse.documents.read(), postings_df, warehouse.facts.read()
            )
            completed_df = completed.append(snapshots_df, batch_label)
            run_in_parallel(
                warehouse.spark,
                lambda: load_star(
                    normalise(completed_df), warehouse, order=["response_id"]
                ),
                lambda: _store_postings(postings_df, warehouse, batch_label),
            )

    return for_each_batch(feed.explode_postings(responses), load_batch, schedule)


def stream_export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's export through validation and return both the valid and the rejected rows."""
    sandbox = Sandbox(spark, data_dir)
    schema = check_export(sandbox.read("posting_export")).schema
    valid, rejected = (
        Table(spark, sandbox.path(name), schema).create()
        for name in ("valid", "rejected")
    )
    replay(
        sandbox,
        partial(start_validation, valid=valid, rejected=rejected),
        EXPORT_SOURCE,
    )
    return valid.read().union(rejected.read()).drop("file_id")


def stream_document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's responses into its documents table and return the final documents."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse("posting_documents")
    replay(sandbox, partial(start_document_upsert, warehouse=warehouse), FEED_SOURCE)
    return feed.describe_documents(warehouse.documents.read())


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's export into its star schema and return the appended facts."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(*STAR_TABLES)
    replay(sandbox, partial(start_export_load, warehouse=warehouse), EXPORT_SOURCE)
    return warehouse.facts.read_appended()


def stream_feed_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's responses into its star schema and return the appended facts with their `response_id`."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse("posting_documents", *STAR_TABLES)
    completed = Table(
        spark, sandbox.path("completed"), COMPLETED_POSTINGS_SCHEMA
    ).create()
    replay(
        sandbox,
        partial(start_feed_load, warehouse=warehouse, completed=completed),
        FEED_SOURCE,
    )
    return warehouse.facts.read_appended().join(
        completed.read().select("job_id", "response_id"), "job_id"
    )


def _assign_unique_paths(versions_df: DataFrame) -> DataFrame:
    """Assign each file version a unique path and modification time, both ascending in arrival order."""
    ranked_df = with_window_columns(
        versions_df.withColumn("all", lit(0)),
        ["all"],
        ["file_id"],
        rank=sum_before(lit(1)),
    )
    path_col = format_string("exports/postings_%012d.csv", "rank").alias("path")
    time_cols = timestamp_seconds("rank").alias("updated_at"), col("updated_at").alias(
        "due_at"
    )
    return materialize(ranked_df.select("file_id", path_col, *time_cols))


def stream_load_on_arrival(
    spark: SparkSession, data_dir: str, batches_per_wave: int = 2
) -> DataFrame:
    """Replay a dataset's watched files and responses in two waves, restarting the query between them.

    Returns the appended facts, each with its `wave`, `source` and `file_id`.
    """
    sandbox = Sandbox(spark, data_dir)
    landing = LandingZone(spark)
    warehouse = sandbox.warehouse(*STORED_TABLES)
    schedule = Schedule(sandbox.path("checkpoint"))
    wave_dfs = []
    paths = landing.root, sandbox.path("feed"), warehouse.root
    versions_df = _assign_unique_paths(
        sandbox.read("landing_files").filter(is_watched())
    )
    period_filters = [
        period_conditions(time_col, LAST_CHECK) for time_col in ("due_at", "fetched_at")
    ]
    for wave, (is_due, is_fetched) in enumerate(
        zip(*period_filters, strict=True), start=1
    ):
        append_json(
            sandbox.responses().filter(is_fetched),
            sandbox.path("feed"),
            compressed=True,
        )
        landing.deliver(
            versions_df.filter(is_due), sandbox.export(), always_header=True
        )
        prior_origins_df = warehouse.origins.read()
        batch_size = max(1, -(-versions_df.filter(is_due).count() // batches_per_wave))
        start_load_on_arrival(
            spark, *paths, schedule, files_per_batch=batch_size
        ).awaitTermination()
        wave_dfs.append(
            filter_new_keys(
                warehouse.origins.read(), prior_origins_df, "job_id"
            ).withColumn("wave", lit(wave))
        )

    file_id_map_df = warehouse.loaded_files.read().join(
        versions_df.selectExpr("path", "file_id AS delivered_id"), "path"
    )
    origins_df = lookup_join(
        union_by_name(*wave_dfs),
        file_id_map_df.select("file_id", "delivered_id"),
        ["file_id"],
    )
    lineage_df = origins_df.selectExpr(
        "job_id", "wave", "source", "delivered_id AS file_id"
    )
    return warehouse.facts.read_appended().join(lineage_df, "job_id")
