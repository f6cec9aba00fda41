"""Streaming metrics on incoming data. Each monitor maintains a table that is readable after every micro-batch.

Monitor state never expires, because arbitrarily late rows are accepted. It is therefore kept in tables alongside
the output rather than in Spark's state store, where it would grow without bound on the executors.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lower,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starload.analytics.sightings import union_sightings
from starload.functions.times import hours_between, utc_date
from starload.operators.conform import union_by_name
from starload.operators.joins import filter_new_keys, filter_matching_keys
from starload.operators.ordered import max_before, with_window_columns
from starload.plans.on_demand import is_watched
from starload.postings.cleaning import without_via
from starload.postings.export import read_export, select_typed_fields
from starload.postings.sandbox import Sandbox
from starload.postings.schema import RESPONSES
from starload.scratch import cached, materialize
from starload.sources.files import collect_reader_paths
from starload.sources.tables import KeyedTable, Table
from starload.streaming.batches import Schedule, for_each_batch
from starload.streaming.loads import for_each_export_batch
from starload.streaming.replay import (
    EXPORT_SOURCE,
    FEED_SOURCE,
    FILE_EVENTS_SOURCE,
    replay,
)

MAX_GAP_HOURS = 48


def trigger_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for `start_file_triggers`, creating it if missing."""
    schema_ddl = "file_id bigint, path string, kind string, updated_at timestamp, previous_updated_at timestamp"
    return Table(spark, path, StructType.fromDDL(schema_ddl)).create()


def board_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for `start_board_counts`, creating it if missing."""
    schema_ddl = "day date, board string, postings bigint"
    return KeyedTable(
        spark, path, StructType.fromDDL(schema_ddl), ["day", "board"]
    ).create()


def spell_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for `start_listing_spells`, creating it if missing."""
    schema_ddl = (
        "job_id string, spell_start timestamp, spell_end timestamp, sightings bigint"
    )
    return KeyedTable(spark, path, StructType.fromDDL(schema_ddl), ["job_id"]).create()


def match_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for `start_source_match`, creating it if missing."""
    schema_ddl = "job_id string, export_first timestamp, feed_first timestamp, leader string, lead_hours double"
    return KeyedTable(spark, path, StructType.fromDDL(schema_ddl), ["job_id"]).create()


def detect_new_triggers(events_df: DataFrame, triggers_df: DataFrame) -> DataFrame:
    """Return the file events that are the first for their path or newer than all of its earlier events.

    The latest prior version has always fired a trigger, so the trigger table is the only state needed.
    """
    latest_df = triggers_df.groupBy("path").agg(F.max("updated_at").alias("updated_at"))
    versions = events_df.select("file_id", "path", "updated_at").unionByName(
        latest_df, allowMissingColumns=True
    )
    return (
        with_window_columns(
            versions,
            ["path"],
            ["file_id"],
            previous_updated_at=max_before(col("updated_at")),
        )
        .filter(
            "file_id IS NOT NULL AND (previous_updated_at IS NULL OR updated_at > previous_updated_at)"
        )
        .withColumn(
            "kind", when(isnull("previous_updated_at"), "created").otherwise("updated")
        )
    )


def start_file_triggers(
    versions: DataFrame, triggers: Table, schedule: Schedule
) -> StreamingQuery:
    """Append a trigger whenever a watched export file is created or updated."""

    def append_triggers(events_df: DataFrame, batch_label: str) -> None:
        with cached(events_df):
            triggers.append(
                detect_new_triggers(events_df, triggers.read()), batch_label
            )

    return for_each_batch(versions.filter(is_watched()), append_triggers, schedule)


def start_board_counts(
    file_stream: DataFrame, counts: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Maintain exact distinct posting counts per board and day from incoming export files, including late data."""
    schema = StructType.fromDDL("day date, board string, job_id string")
    state_table = Table(counts.spark, f"{counts.path}_counted", schema).create()

    def update_counts(export_df: DataFrame, batch_label: str) -> None:
        sightings_df = (
            select_typed_fields(export_df, "job_id", "via", "timestamp")
            .dropna()
            .select(
                utc_date(col("timestamp")).alias("day"),
                lower(without_via(col("via"))).alias("board"),
                "job_id",
            )
        )
        new_df = state_table.append(
            filter_new_keys(
                materialize(sightings_df.distinct()), state_table.read(), *schema.names
            ),
            batch_label,
        )
        totals_df = (
            new_df.groupBy("day", "board")
            .count()
            .join(counts.read(), ["day", "board"], "left")
        )
        counts.upsert(
            totals_df.withColumn("postings", zeroifnull("postings") + col("count")),
            batch_label,
        )

    return for_each_export_batch(file_stream, update_counts, schedule)


def merge_listing_spells(
    sightings_df: DataFrame, existing_spells_df: DataFrame
) -> DataFrame:
    """Recompute all spells for postings with new sightings, which may extend or merge existing spells.

    Sightings on the same day always belong to one spell, so they are pre-aggregated by day. The window
    therefore processes at most two rows per posting and day, regardless of the number of sightings.
    """
    daily_df = sightings_df.groupBy(
        "job_id", utc_date(col("timestamp")).alias("day")
    ).agg(
        F.min("timestamp").alias("spell_start"),
        F.max("timestamp").alias("spell_end"),
        count("*").alias("sightings"),
    )
    affected_spells_df = filter_matching_keys(
        existing_spells_df, sightings_df, "job_id"
    )
    posting_window = Window.partitionBy("id_hash", "job_id").orderBy("spell_start")
    max_previous_end = F.max("spell_end").over(
        posting_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_df.drop("day")
        .unionByName(affected_spells_df)
        .withColumn("id_hash", xxhash64("job_id"))
        .withColumn(
            "after_gap",
            hours_between(max_previous_end, col("spell_start")) > MAX_GAP_HOURS,
        )
        .withColumn("spell", count_if("after_gap").over(posting_window))
        .groupBy("id_hash", "job_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("sightings").alias("sightings"),
        )
        .drop("id_hash", "spell")
    )


def start_listing_spells(
    file_stream: DataFrame, spells: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Sessionize each posting's sightings into spells, starting a new spell after a gap of more than 48 hours.

    `session_window` is not used because, without a watermark, it would re-emit every spell in each micro-batch.
    """

    def update_spells(export_df: DataFrame, batch_label: str) -> None:
        sightings_df = materialize(
            select_typed_fields(export_df, "job_id", "timestamp")
            .select("job_id", "timestamp")
            .dropna()
        )
        spells.upsert(merge_listing_spells(sightings_df, spells.read()), batch_label)

    return for_each_export_batch(file_stream, update_spells, schedule)


def _build_source_matches(first_seen_df: DataFrame) -> DataFrame:
    lead_hours = hours_between(col("export_first"), col("feed_first"))
    leader = (
        when(lead_hours > 0, "export").when(lead_hours < 0, "feed").otherwise("tie")
    )
    return first_seen_df.dropna().withColumns(
        {"leader": leader, "lead_hours": F.abs(lead_hours)}
    )


def start_source_match(
    file_stream: DataFrame,
    responses: DataFrame,
    matches: KeyedTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Track whether each posting appeared first in the export or the feed, and by how many hours.

    State is limited to two timestamps per posting, whereas a stream-stream join would retain every row.
    """
    state_table = KeyedTable(
        matches.spark, f"{matches.path}_seen", matches.schema[:3], ["job_id"]
    ).create()
    time_cols = {
        f"{source}_first": when(col("source") == source, col("timestamp"))
        for source in ("export", "feed")
    }

    def get_first_seen(df: DataFrame) -> DataFrame:
        return df.groupBy("job_id").agg(
            *[F.min(name).alias(name) for name in time_cols]
        )

    def update_matches(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            export_df = read_export(
                batch_df.sparkSession, collect_reader_paths(batch_df)
            )
            first_seen_df = materialize(
                get_first_seen(
                    union_sightings(
                        export_df, batch_df.select(*RESPONSES.names)
                    ).withColumns(time_cols)
                )
            )
        merged_df = state_table.upsert(
            get_first_seen(
                first_seen_df.unionByName(
                    filter_matching_keys(state_table.read(), first_seen_df, "job_id")
                )
            ),
            batch_label,
        )
        matches.upsert(_build_source_matches(merged_df), batch_label)

    return for_each_batch(
        union_by_name(file_stream, responses), update_matches, schedule
    )


def stream_file_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's file versions and return the resulting load triggers."""
    sandbox = Sandbox(spark, data_dir)
    triggers = trigger_table(spark, sandbox.path("triggers"))
    replay(sandbox, partial(start_file_triggers, triggers=triggers), FILE_EVENTS_SOURCE)
    return triggers.read()


def stream_daily_board_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's export and return the distinct posting count per day and board."""
    sandbox = Sandbox(spark, data_dir)
    counts = board_count_table(spark, sandbox.path("counts"))
    replay(sandbox, partial(start_board_counts, counts=counts), EXPORT_SOURCE)
    return counts.read()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's export and return each posting's spells (periods of continuous listing)."""
    sandbox = Sandbox(spark, data_dir)
    spells = spell_table(spark, sandbox.path("spells"))
    replay(sandbox, partial(start_listing_spells, spells=spells), EXPORT_SOURCE)
    return spells.read()


def stream_feed_export_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's export and feed and return the earlier source for each posting present in both."""
    sandbox = Sandbox(spark, data_dir)
    matches = match_table(spark, sandbox.path("matches"))
    replay(
        sandbox,
        partial(start_source_match, matches=matches),
        EXPORT_SOURCE,
        FEED_SOURCE,
    )
    return matches.read()
