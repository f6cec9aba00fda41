"""Reconciliation checks that compare tables by posting id to find dropped or stale data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from starload.functions.ids import fingerprint
from starload.functions.text import is_null_token, join_matching_names, strip_whitespace
from starload.operators.conform import union_by_name
from starload.operators.dedup import aggregate_by
from starload.operators.joins import semi_join_by_id
from starload.operators.sizing import materialize_if_large
from starload.postings.dataset import read_table, read_tables
from starload.postings.export import rename_export_columns, select_clean_fields
from starload.postings.feed import explode_postings
from starload.postings.schema import FIELDS, REQUIRED_FIELDS

EDITABLE_FIELDS = ("title", "description", "schedule_type", "wfh", "skills")


def count_id_overlap(
    export: DataFrame, responses: DataFrame, documents: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count the distinct trimmed ids in each combination of the four sources."""
    sources = {
        "in_export": rename_export_columns(export),
        "in_feed": explode_postings(responses),
        "in_documents": documents,
        "in_facts": facts,
    }
    job_id = strip_whitespace(col("job_id")).alias("job_id")
    ids = union_by_name(
        *[
            df.select(job_id, lit(source).alias("place"))
            for source, df in sources.items()
        ]
    )
    return (
        ids.groupBy(when(~is_null_token(col("job_id")), col("job_id")).alias("job_id"))
        .agg(*[bool_or(col("place") == source).alias(source) for source in sources])
        .groupBy(*sources)
        .agg(count("job_id").alias("job_ids"))
        .filter("job_ids > 0")
    )


def classify_reject_outcomes(
    rejects: DataFrame, export: DataFrame, facts: DataFrame
) -> DataFrame:
    """Classify each rejected id as `loaded`, `redelivered` with all required fields, or still `open`."""
    rejects_with_id = rejects.filter(~is_null_token(col("job_id")))
    complete_rows = select_clean_fields(export, *REQUIRED_FIELDS).dropna(
        subset=REQUIRED_FIELDS
    )
    redelivered = complete_rows.groupBy("job_id").agg(
        F.min("row_id").alias("complete_row_id")
    )
    status = (
        when(col("loaded"), "loaded")
        .when(isnotnull("complete_row_id"), "redelivered")
        .otherwise("open")
    )
    return (
        rejects_with_id.groupBy("job_id")
        .agg(count("*").alias("reject_rows"))
        .join(redelivered, "job_id", "left")
        .join(facts.select("job_id", lit(True).alias("loaded")), "job_id", "left")
        .select("job_id", status.alias("status"), "reject_rows", "complete_row_id")
    )


def find_stale_fields(facts: DataFrame, export: DataFrame) -> DataFrame:
    """Return each field whose non-null value in a posting's latest export row differs from the fact table."""
    latest_ids = (
        select_clean_fields(export, "job_id")
        .groupBy("job_id")
        .agg(F.max("row_id").alias("row_id"))
    )
    matched_ids = materialize_if_large(
        latest_ids.join(facts, "job_id", "left_semi").select("row_id")
    )
    latest_rows = select_clean_fields(
        semi_join_by_id(export, matched_ids, ["row_id"]), "job_id", *EDITABLE_FIELDS
    )
    field_comparisons = [
        struct(
            lit(name).alias("field"),
            col(name).alias("loaded_value"),
            col("latest")[name].alias("latest_value"),
        )
        for name in EDITABLE_FIELDS
    ]
    return (
        latest_rows.select("job_id", "row_id", struct(*EDITABLE_FIELDS).alias("latest"))
        .join(facts, "job_id")
        .select("job_id", inline(array(*field_comparisons)), "row_id")
        .filter(
            "latest_value IS NOT NULL AND latest_value IS DISTINCT FROM loaded_value"
        )
    )


def find_conflicting_ids(staged: DataFrame) -> DataFrame:
    """Return staged ids with conflicting rows, the differing fields, and whether deduplication would lose a salary."""
    hashed = staged.withColumn("description", fingerprint("description"))
    versions = hashed.groupBy(*FIELDS).agg(
        count("*").alias("copies"), F.min("stage_id").alias("first")
    )
    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in FIELDS[1:]
    }
    return aggregate_by(
        versions,
        ["job_id"],
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        F.min("first").alias("winner_stage_id"),
        join_matching_names(conflict_conditions).alias("differing_fields"),
        (min_by(isnull("salary"), "first") & (count("salary") > 0)).alias(
            "salary_lost"
        ),
    ).filter("distinct_rows > 1")


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the id overlap between a dataset's export, feed, documents and facts."""
    tables = ("posting_export", "search_responses", "posting_documents", "fact_job")
    return count_id_overlap(*read_tables(spark, data_dir, *tables))


def reject_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolution status of a dataset's rejected postings."""
    return classify_reject_outcomes(
        *read_tables(spark, data_dir, "posting_rejects", "posting_export", "fact_job")
    )


def changed_since_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields in a dataset's fact table that are stale relative to its export."""
    return find_stale_fields(
        *read_tables(spark, data_dir, "fact_job", "posting_export")
    )


def conflicting_posting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids in a dataset's staging table for which keeping only the first row loses information."""
    return find_conflicting_ids(read_table(spark, data_dir, "staged_postings"))
