"""Change history of postings and export files, which the insert-only star schema does not track."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from starload.functions.ids import fingerprint
from starload.operators.dedup import aggregate_by
from starload.operators.joins import lookup_join
from starload.operators.ordered import (
    lead_row,
    lag_row,
    with_window_columns,
    sum_before,
    total,
)
from starload.postings.dataset import read_table, read_tables
from starload.postings.export import select_clean_fields, select_typed_fields
from starload.postings.schema import FIELDS
from starload.scratch import materialize

VERSIONED_FIELDS = ("title", "company_name", "location", "salary")


def build_posting_versions(export: DataFrame) -> DataFrame:
    """Collapse each posting's consecutive unchanged rows into numbered versions with validity periods (SCD Type 2)."""
    order_by = ("timestamp", "row_id")
    rows = select_typed_fields(export, "job_id", "timestamp", *VERSIONED_FIELDS).drop(
        "file_id"
    )
    sightings = with_window_columns(
        materialize(rows).filter("job_id IS NOT NULL AND timestamp IS NOT NULL"),
        ["job_id"],
        order_by,
        before=lag_row(*VERSIONED_FIELDS),
        position=sum_before(lit(1)),
        all_sightings=total(lit(1)),
    )
    version_starts = sightings.filter(
        ~col("before").eqNullSafe(struct(*VERSIONED_FIELDS))
    ).drop("before")
    versions = with_window_columns(
        materialize(version_starts),
        ["job_id"],
        order_by,
        earlier_versions=sum_before(lit(1)),
        after=lead_row("timestamp", "position"),
    )
    return versions.select(
        "job_id",
        (col("earlier_versions") + 1).cast("int").alias("version"),
        *VERSIONED_FIELDS,
        col("timestamp").alias("valid_from"),
        col("after.timestamp").alias("valid_to"),
        (coalesce("after.position", "all_sightings") - col("position")).alias(
            "sightings"
        ),
    )


def diff_file_versions(export: DataFrame, file_versions: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged posting ids for each file overwrite."""
    linked_versions = materialize(
        with_window_columns(
            file_versions,
            ["path"],
            ["updated_at", "file_id"],
            before=lag_row("file_id"),
            after=lead_row("file_id"),
        ).selectExpr(
            "file_id",
            "before.file_id AS previous_file_id",
            "path",
            "after.file_id AS next_file_id",
        )
    )
    versions_to_diff = linked_versions.filter(
        "previous_file_id IS NOT NULL OR next_file_id IS NOT NULL"
    ).drop("path")
    rows = lookup_join(
        select_clean_fields(export, *FIELDS),
        versions_to_diff,
        ["file_id"],
        "inner",
        ["row_id"],
    )
    rows = rows.withColumn("content", fingerprint(*FIELDS[1:])).drop(*FIELDS[1:])

    # A row is on the new side of its own version's diff and on the old side of the next version's diff.
    overwrite_ids = array(
        when(isnotnull("previous_file_id"), col("file_id")), "next_file_id"
    )
    diff_rows = rows.withColumn("overwrite", explode(overwrite_ids)).dropna(
        subset=["overwrite", "job_id"]
    )
    is_new = col("overwrite") == col("file_id")
    postings = aggregate_by(
        diff_rows,
        ["overwrite", "job_id"],
        min_by("content", when(is_new, col("row_id"))).alias("new"),
        min_by("content", when(~is_new, col("row_id"))).alias("old"),
    )
    change_types = {
        "added": "old IS NULL",
        "removed": "new IS NULL",
        "changed": "old != new",
        "unchanged": "old = new",
    }
    counts = postings.groupBy(col("overwrite").alias("file_id")).agg(
        *[
            count_if(expr(condition)).alias(name)
            for name, condition in change_types.items()
        ]
    )
    overwrites = linked_versions.filter(isnotnull("previous_file_id")).drop(
        "next_file_id"
    )
    return overwrites.join(counts, "file_id", "left").fillna(0, list(change_types))


def posting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every posting in a dataset's export."""
    return build_posting_versions(read_table(spark, data_dir, "posting_export"))


def export_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes between consecutive versions of a dataset's export files."""
    return diff_file_versions(
        *read_tables(spark, data_dir, "posting_export", "landing_files")
    )
