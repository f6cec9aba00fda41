"""Backfill months of source data in one pass, with the same result as loading it month by month.

Running the daily load once per month would rescan the documents and the facts every time. Instead
every row is tagged with the month in which it would have been staged. A posting is loaded in the first
month it is staged, and only its rows from that month add dimension members.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
)

from starload.functions.times import utc_month
from starload.operators.conform import union_by_name
from starload.operators.dedup import count_duplicates, find_missing_rows
from starload.operators.joins import lookup_join
from starload.postings.cleaning import normalise
from starload.postings.export import check_export
from starload.postings.feed import (
    DELIVERY_ORDER,
    changed_documents,
    document_snapshots,
    explode_postings,
    flatten_keyless,
)
from starload.postings.sandbox import Sandbox
from starload.postings.schema import FIELDS, STORED_TABLES
from starload.postings.staging import (
    as_rejects,
    is_loadable,
    validate_export_rows,
    validate_feed_rows,
)
from starload.postings.star import load_star
from starload.postings.warehouse import Warehouse
from starload.scratch import cached, create_scratch_dir
from starload.session import run_in_parallel
from starload.sources.splits import write_split
from starload.sources.tables import Table

_MONTHLY_ORDER = ("load_month", *DELIVERY_ORDER)


class Backlog(NamedTuple):
    """Backfill inputs: export rows, their source file versions, and search responses."""

    export: DataFrame
    versions: DataFrame
    responses: DataFrame


def run_backfill(backlog: Backlog, warehouse: Warehouse, run_id: str) -> DataFrame:
    """Load a backlog and return the appended facts with their `load_month` and `source`.

    Rerun with the same `run_id` to resume an interrupted run. All writes derive from the documents
    as they were before the backfill, so the documents are written last and mark the run as complete.
    """
    warehouse.require()
    file_months = backlog.versions.select(
        "file_id", utc_month(col("updated_at")).alias("load_month")
    )
    responses = backlog.responses.withColumn("load_month", utc_month(col("fetched_at")))
    source_months = file_months.select("load_month").union(
        responses.select("load_month")
    )
    months = sorted(row.load_month for row in source_months.distinct().collect())
    if not months or warehouse.documents.holds(run_id):
        null_columns = {
            "load_month": lit(None).cast("date"),
            "source": lit(None).cast("string"),
        }
        return warehouse.facts.read().limit(0).withColumns(null_columns)

    export = lookup_join(
        check_export(backlog.export), file_months, ["file_id"], "inner", ["row_id"]
    )
    postings = explode_postings(responses)
    documents = warehouse.documents.read()
    with cached(postings):
        staged_once = union_by_name(
            validate_export_rows(export),
            validate_feed_rows(flatten_keyless(postings, "load_month")),
        )
        validated = union_by_name(
            staged_once.withColumn("staged_months", array("load_month")),
            validate_feed_rows(
                _monthly_document_snapshots(documents, postings, months)
            ),
        )
        staged, rejected = write_split(
            validated,
            is_loadable(),
            f"{create_scratch_dir(warehouse.spark, 'backfill')}/rows",
        )
        result, *_ = run_in_parallel(
            warehouse.spark,
            lambda: load_star(normalise(staged), warehouse, runs=["load_month"]),
            lambda: _store_monthly_rejects(warehouse.rejects, rejected),
            lambda: warehouse.staged.replace(
                staged.filter(array_contains("staged_months", months[-1]))
            ),
        )
        warehouse.documents.upsert(
            changed_documents(documents, postings, _MONTHLY_ORDER), run_id
        )
    return result.facts_with("load_month", "source")


def _monthly_document_snapshots(
    documents: DataFrame, postings: DataFrame, months: list[date]
) -> DataFrame:
    """Return every document snapshot that a monthly run would stage, with its `staged_months`."""
    snapshots = document_snapshots(documents, postings, _MONTHLY_ORDER)
    staged_months = F.filter(
        lit(months),
        lambda month: (isnull("load_month") | (month >= col("load_month")))
        & (isnull("next_step") | (month < col("next_step"))),
    )
    return (
        snapshots.withColumn("staged_months", staged_months)
        .withColumn("load_month", get("staged_months", 0))
        .filter(isnotnull("load_month"))
        .drop("next_step")
    )


def _store_monthly_rejects(reject_table: Table, rejected: DataFrame) -> None:
    """Append each rejected row up to its highest monthly count, since a run only adds the missing duplicates."""
    monthly_counts = count_duplicates(
        as_rejects(rejected.withColumn("month", explode("staged_months")), "month")
    )
    target_counts = monthly_counts.groupBy(*FIELDS).agg(F.max("copies").alias("copies"))
    reject_table.append(find_missing_rows(target_counts, reject_table.read()))


def backfill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all of a dataset's source data and return the appended facts with their month and source."""
    sandbox = Sandbox(spark, data_dir)
    backlog = Backlog(
        sandbox.export(), sandbox.read("landing_files"), sandbox.responses()
    )
    return run_backfill(backlog, sandbox.warehouse(*STORED_TABLES), "backfill")
