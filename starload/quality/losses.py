"""Dry-run reports on the postings that a load would add or reject."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from starload.operators.conform import union_by_name
from starload.operators.joins import filter_new_keys
from starload.postings.dataset import read_tables
from starload.postings.export import check_export, select_clean_fields
from starload.postings.feed import flatten
from starload.postings.staging import (
    is_loadable,
    validate_export_rows,
    validate_feed_rows,
)
from starload.scratch import materialize


def count_reject_reasons(
    export: DataFrame, documents: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count the rows that staging rejects, and the postings lost as a result, per source and reject reason.

    A posting is lost if it is neither already loaded nor staged from any other row.
    """
    validated = union_by_name(
        validate_export_rows(check_export(export)),
        validate_feed_rows(flatten(documents)),
    )
    counts_by_id = materialize(validated.groupBy("job_id", "source", "problem").count())
    accepted_ids = (
        counts_by_id.filter(is_loadable())
        .select("job_id")
        .union(facts.select("job_id"))
        .distinct()
    )
    return (
        counts_by_id.filter(~is_loadable())
        .join(accepted_ids.withColumn("reached", lit(True)), "job_id", "left")
        .groupBy("source", "problem")
        .agg(
            F.sum("count").alias("row_count"),
            count("job_id").alias("postings"),
            (count("job_id") - count("reached")).alias("lost_postings"),
        )
    )


def count_new_postings_by_file(export: DataFrame, facts: DataFrame) -> DataFrame:
    """Count each file's rows and the postings that first appear in it and are not yet loaded."""
    rows = select_clean_fields(export, "job_id")
    first_files = (
        rows.groupBy("job_id")
        .agg(min_by("file_id", "row_id").alias("file_id"))
        .dropna()
    )
    counts = (
        filter_new_keys(first_files, facts, "job_id")
        .groupBy("file_id")
        .agg(count("*").alias("new_postings"))
    )
    return (
        rows.groupBy("file_id")
        .agg(count("*").alias("row_count"))
        .join(counts, "file_id", "left")
        .fillna(0, ["new_postings"])
        .withColumn("new_share", col("new_postings") / col("row_count"))
    )


def set_aside_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would be rejected, and postings lost, by staging a dataset's export and documents."""
    return count_reject_reasons(
        *read_tables(spark, data_dir, "posting_export", "posting_documents", "fact_job")
    )


def new_postings_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings in each of a dataset's export files that were not previously loaded or delivered."""
    return count_new_postings_by_file(
        *read_tables(spark, data_dir, "posting_export", "fact_job")
    )
