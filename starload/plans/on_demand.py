"""Incremental loads triggered by changed export files, instead of waiting for the daily run."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    struct,
    substr,
    when,
)

from starload.operators.conform import union_by_name
from starload.operators.joins import filter_matching_keys
from starload.plans.daily import LoadOptions, load_with_new_responses
from starload.postings.dataset import read_table
from starload.postings.export import read_export, read_export_versions, version_id
from starload.postings.landing import LandingZone
from starload.postings.sandbox import Sandbox
from starload.postings.schema import FILE_COUNTS, STORED_TABLES
from starload.postings.star import StarLoad
from starload.postings.warehouse import Warehouse
from starload.scratch import materialize, temporary_folder
from starload.session import target_parallelism, run_in_parallel
from starload.sources.files import (
    as_utc,
    list_files,
    collect_reader_paths,
    qualify_path,
)
from starload.sources.json_files import append_json

WATCHED_PREFIX = "exports/postings"
WATCHED_SUFFIX = ".csv"
LAST_CHECK = datetime(2024, 4, 1, tzinfo=UTC)
EARLIER_CHECK = datetime(2024, 2, 15, tzinfo=UTC)


def is_watched(prefix: str = WATCHED_PREFIX, suffix: str = WATCHED_SUFFIX) -> Column:
    """Return a case-sensitive predicate that matches export files by their `path` column."""
    return col("path").startswith(prefix) & col("path").endswith(suffix)


def period_conditions(time_col: str, *boundaries: datetime) -> list[Column]:
    """Split a timestamp column at `boundaries` and return one predicate per period. Upper bounds are inclusive."""
    period = sum((col(time_col) > boundary).cast("int") for boundary in boundaries)
    return [period == index for index in range(len(boundaries) + 1)]


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each path, with its `versions` count and `first_updated_at` timestamp."""
    latest = F.max(struct("updated_at", "file_id", "size_bytes")).alias("latest")
    by_path = versions.groupBy("path").agg(
        latest, count("*").alias("versions"), F.min("updated_at").alias("first")
    )
    return by_path.selectExpr(
        "path",
        "latest.file_id",
        "latest.updated_at",
        "latest.size_bytes",
        "versions",
        "first AS first_updated_at",
    )


def changed_files(
    versions: DataFrame,
    last_check: datetime,
    prefix: str = WATCHED_PREFIX,
    suffix: str = WATCHED_SUFFIX,
) -> DataFrame:
    """Return the current version of each watched path that was updated after `last_check`."""
    since = as_utc(last_check)
    changed = current_versions(versions.filter(is_watched(prefix, suffix))).filter(
        col("updated_at") > since
    )
    return changed.withColumn("is_new", col("first_updated_at") > since).drop(
        "first_updated_at"
    )


def load_changed_files(
    spark: SparkSession,
    landing_root: str,
    responses_path: str | None,
    warehouse_root: str,
    since: datetime | None = None,
    options: LoadOptions = LoadOptions(),
) -> StarLoad | None:
    """Run the daily load on the watched files in a landing folder that are new, overwritten or truncated.

    Changes are detected against the warehouse's file ledger; `since` only excludes files modified at or before it.
    If no files are pending, nothing is written and None is returned.
    """
    listing = list_files(spark, landing_root, since=since)
    return load_listed_files(
        listing, landing_root, responses_path, warehouse_root, options
    )


def load_listed_files(
    listing: DataFrame,
    landing_root: str,
    responses_path: str | None,
    warehouse_root: str,
    options: LoadOptions,
) -> StarLoad | None:
    """Like `load_changed_files`, but takes a file listing. The ledger is updated after the facts are written."""
    spark = listing.sparkSession
    warehouse = Warehouse(spark, warehouse_root)
    prefix = f"{qualify_path(spark, landing_root)}/"
    watched = (
        listing.coalesce(target_parallelism(spark))
        .filter(is_watched(prefix + WATCHED_PREFIX))
        .withColumns(
            {"name": substr("path", lit(len(prefix) + 1)), "file_id": version_id()}
        )
    )
    ledger = (
        warehouse.loaded_files.read()
        .groupBy(col("path").alias("name"))
        .agg(F.max("updated_at").alias("loaded"))
    )
    pending = materialize(
        watched.join(ledger, "name", "left").filter(
            "loaded IS NULL OR updated_at > loaded"
        )
    )
    if not (paths := collect_reader_paths(pending)):
        return None
    result = load_with_new_responses(
        lambda: read_export_versions(spark, paths), responses_path, warehouse, options
    )
    warehouse.loaded_files.append(_build_ledger_entries(pending, warehouse))
    return result


def _build_ledger_entries(pending: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build one ledger entry per file. Facts are counted from stored lineage to include those of interrupted runs."""
    indicators = union_by_name(
        warehouse.staged.read().selectExpr(
            "file_id", "1 AS records", "1 AS staged_rows"
        ),
        warehouse.staged.read_set_aside().selectExpr("file_id", "1 AS records"),
        filter_matching_keys(warehouse.origins.read(), pending, "file_id").selectExpr(
            "file_id", "1 AS new_facts"
        ),
    )
    counts = indicators.groupBy("file_id").agg(
        *[F.sum(name).alias(name) for name in FILE_COUNTS]
    )
    change_type = when(isnull("loaded"), "created").otherwise("updated")
    entries = pending.join(counts, "file_id", "left").fillna(0, list(FILE_COUNTS))
    return entries.withColumns(
        {"path": col("name"), "kind": change_type, "checked_at": current_timestamp()}
    )


def load_changed_versions(
    versions: DataFrame, responses_path: str, warehouse_root: str, last_check: datetime
) -> StarLoad | None:
    """Run the daily load on a versioned file archive if any file changed since `last_check`.

    `versions` lists every file version with the `location` of its data, which is null for an empty version.
    Only the current versions of changed files are read.
    """
    spark = versions.sparkSession
    changed = materialize(
        versions.join(changed_files(versions, last_check), "file_id", "left_semi")
    )
    if (
        not (paths := collect_reader_paths(changed.selectExpr("location AS path")))
        and changed.isEmpty()
    ):
        return None
    return load_with_new_responses(
        lambda: read_export(spark, paths),
        responses_path,
        Warehouse(spark, warehouse_root),
    )


def changed_export_files(
    spark: SparkSession, data_dir: str, last_check: datetime = LAST_CHECK
) -> DataFrame:
    """List a dataset's watched export files that changed since the last check."""
    return changed_files(read_table(spark, data_dir, "landing_files"), last_check)


def file_update_load(
    spark: SparkSession, data_dir: str, last_check: datetime = LAST_CHECK
) -> DataFrame:
    """Load a dataset's changed export files and return the appended facts with their lineage."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(*STORED_TABLES)
    with temporary_folder(spark, "landing") as landing:
        landed = run_in_parallel(
            spark,
            lambda: sandbox.land_versions(landing),
            lambda: sandbox.land_responses(landing),
        )
        result = load_changed_versions(*landed, warehouse.root, last_check)
    return (result or StarLoad.nothing(warehouse, warehouse.staged.read())).facts_with(
        "source", "file_id"
    )


def reload_overwritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's file arrivals and overwrites across three incremental loads and return the ledger."""
    sandbox = Sandbox(spark, data_dir)
    landing = LandingZone(spark)
    warehouse = sandbox.warehouse(*STORED_TABLES)
    feed_path = sandbox.path("feed")
    entries = []
    periods = [
        period_conditions(time_col, EARLIER_CHECK, LAST_CHECK)
        for time_col in ("updated_at", "fetched_at")
    ]
    for check_no, (file_filter, response_filter) in enumerate(
        zip(*periods, strict=True), start=1
    ):
        landing.deliver(
            current_versions(sandbox.read("landing_files").filter(file_filter)),
            sandbox.export(),
        )
        append_json(
            sandbox.responses().filter(response_filter), feed_path, compressed=True
        )
        ledger_before = warehouse.loaded_files.read()
        load_changed_files(spark, landing.root, feed_path, warehouse.root)
        entries.append(
            warehouse.loaded_files.read()
            .subtract(ledger_before)
            .withColumn("check_no", lit(check_no))
        )
    return union_by_name(*entries).select("check_no", "path", "kind", *FILE_COUNTS)
