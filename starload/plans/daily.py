"""Daily load of the CSV export and the search feed into all warehouse tables."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from starload.operators.conform import union_by_name
from starload.operators.dimensions import attach_names
from starload.postings.audit import count_stages
from starload.postings.cleaning import normalise
from starload.postings.export import check_export, read_export, with_record_numbers
from starload.postings.feed import (
    changed_documents,
    explode_postings,
    flatten,
    flatten_keyless,
    read_responses,
)
from starload.postings.landing import LandingZone
from starload.postings.sandbox import Sandbox
from starload.postings.schema import STAR_TABLES, STORED_TABLES
from starload.postings.staging import (
    as_rejects,
    is_loadable,
    validate_export_rows,
    validate_feed_rows,
    store_rejects,
)
from starload.postings.star import StarLoad, load_star
from starload.postings.warehouse import Warehouse
from starload.scratch import cached, materialize, temporary_folder
from starload.session import run_in_parallel
from starload.sources.files import collect_reader_paths, read_whole_files


class LoadOptions(NamedTuple):
    """Options that override the default load behaviour."""

    # Append per-stage row counts to the audit table.
    audit: bool = False
    # Reject rows in which a required column contains only whitespace.
    blank_is_missing: bool = False
    # Remove only a leading `via` from job board names. This changes their ids.
    prefix_only_boards: bool = False
    # Read responses as raw files from the search service, one response per file.
    raw_responses: bool = False
    # Fail before writing to the star schema if any row fails type conversion.
    strict: bool = False


class TypeConversionError(ValueError):
    """Raised when a strict load finds rows with an invalid id, timestamp or salary."""


def run_daily_load(
    spark: SparkSession,
    export_path: str | list[str],
    responses_path: str | None,
    warehouse_root: str,
    options: LoadOptions = LoadOptions(),
) -> StarLoad:
    """Load the CSV files and, if given, the landed responses into the warehouse at `warehouse_root`."""
    export_reader = partial(read_export, spark, export_path)
    return load_with_new_responses(
        export_reader, responses_path, Warehouse(spark, warehouse_root), options
    )


def load_with_new_responses(
    export_reader: Callable[[], DataFrame],
    responses_path: str | None,
    warehouse: Warehouse,
    options: LoadOptions = LoadOptions(),
) -> StarLoad:
    """Load the export files and any response files not yet applied by a completed load."""
    spark = warehouse.spark
    applied = warehouse.applied_responses
    if not responses_path:
        return load_deliveries(export_reader(), None, warehouse, options)
    landed_files = read_whole_files(spark, responses_path).select(*applied.schema.names)
    new_files = landed_files.join(applied.read(), applied.schema.names, "left_anti")
    export, pending_files = run_in_parallel(
        spark, export_reader, lambda: materialize(new_files)
    )
    if not (paths := collect_reader_paths(pending_files)):
        return load_deliveries(export, None, warehouse, options)
    result = load_deliveries(
        export, read_responses(spark, paths, options.raw_responses), warehouse, options
    )
    applied.append(pending_files)
    return result


def load_deliveries(
    export: DataFrame,
    responses: DataFrame | None,
    warehouse: Warehouse,
    options: LoadOptions = LoadOptions(),
) -> StarLoad:
    """Upsert the feed, restage both sources, reject invalid rows and append new rows to the star schema.

    The load is idempotent: every step either overwrites its table or appends only missing rows. A rerun
    completes a load that was interrupted at any point, and adds nothing after a completed load.
    """
    warehouse.require()
    validated_dfs = [
        validate_export_rows(check_export(export, options.blank_is_missing))
    ]
    postings = explode_postings(responses) if responses is not None else None
    with cached(postings):
        if postings is not None:
            warehouse.documents.upsert(
                changed_documents(warehouse.documents.read(), postings)
            )
            validated_dfs.append(validate_feed_rows(flatten_keyless(postings)))
        validated_dfs.append(validate_feed_rows(flatten(warehouse.documents.read())))
        staged = warehouse.staged.replace_where(
            union_by_name(*validated_dfs), is_loadable()
        )
        if options.strict and (
            num_type_errors := staged.set_aside.filter("problem = 'untypable'").count()
        ):
            raise TypeConversionError(f"{num_type_errors} export rows cannot be typed.")
        result, _ = run_in_parallel(
            warehouse.spark,
            lambda: load_star(
                normalise(staged.kept, options.prefix_only_boards), warehouse
            ),
            lambda: store_rejects(warehouse.rejects, as_rejects(staged.set_aside)),
        )
        if options.audit:
            warehouse.audit.append(
                count_stages(postings, staged, result).withColumn(
                    "run_at", current_timestamp()
                )
            )
    return result


def _build_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(*STORED_TABLES)
    with temporary_folder(spark, "landing") as landing:
        paths = run_in_parallel(
            spark,
            lambda: sandbox.land_export(landing),
            lambda: sandbox.land_responses(landing),
        )
        run_daily_load(spark, *paths, warehouse.root)
    return warehouse


def daily_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load on a dataset and return the fact table, with appended rows flagged by `is_new`."""
    facts = _build_loaded_warehouse(spark, data_dir).facts
    existing = facts.read_base().withColumn("is_new", lit(False))
    return existing.unionByName(facts.read_appended().withColumn("is_new", lit(True)))


def daily_reject_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load on a dataset and return the full reject table."""
    return _build_loaded_warehouse(spark, data_dir).rejects.read()


def single_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load on a dataset's export as one file without ids and return new facts with record numbers."""
    sandbox = Sandbox(spark, data_dir)
    landing = LandingZone(spark)
    warehouse = sandbox.warehouse(*STORED_TABLES)
    _, responses_path = run_in_parallel(
        spark,
        lambda: landing.deliver_as_one("postings.csv", sandbox.export()),
        lambda: sandbox.land_responses(sandbox.root),
    )
    result = run_daily_load(
        spark, f"{landing.root}/postings.csv", responses_path, warehouse.root
    )
    validated = warehouse.staged.read().union(warehouse.staged.read_set_aside())
    return with_record_numbers(
        result.facts_with("source", "stage_id"), validated, "stage_id"
    ).drop("stage_id")


def initial_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's export into an empty warehouse and return the facts with their dimension member names."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    with temporary_folder(spark, "landing") as landing:
        run_daily_load(spark, sandbox.land_export(landing), None, warehouse.root)
    return attach_names(warehouse.facts.read(), warehouse.members(), ["job_id"])


def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load on a dataset and return the row count for each stage."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse("posting_documents", *STAR_TABLES)
    load_deliveries(
        sandbox.export(), sandbox.responses(), warehouse, LoadOptions(audit=True)
    )
    return warehouse.audit.read().select("stage", "row_count")
