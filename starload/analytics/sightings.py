"""Posting lifetimes, daily open posting counts and estimated posting times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    isnotnull,
    lit,
)

from starload.functions.text import null_if_token, strip_whitespace
from starload.functions.times import subtract_age, utc_date
from starload.operators.calendar import fill_missing_dates
from starload.operators.conform import prevent_filter_pushdown
from starload.postings.dataset import read_table, read_tables
from starload.postings.export import select_typed_fields
from starload.postings.feed import explode_postings


def union_sightings(export: DataFrame, responses: DataFrame) -> DataFrame:
    """Union export rows and feed postings as `job_id`, `timestamp` and `source`, dropping null ids and timestamps."""
    export_rows = select_typed_fields(export, "job_id", "timestamp").select(
        "job_id", "timestamp", lit("export").alias("source")
    )
    feed_rows = explode_postings(responses).select(
        null_if_token(strip_whitespace(col("job_id"))).alias("job_id"),
        "fetched_at",
        lit("feed"),
    )
    return export_rows.union(prevent_filter_pushdown(feed_rows, "job_id")).dropna()


def compute_lifetimes(export: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute each posting's first and last seen times, observation counts by source, days seen and span in days."""
    first_seen = F.min("timestamp")
    last_seen = F.max("timestamp")
    return (
        union_sightings(export, responses)
        .groupBy("job_id")
        .agg(
            first_seen.alias("first_seen"),
            last_seen.alias("last_seen"),
            count_if(col("source") == "export").alias("export_sightings"),
            count_if(col("source") == "feed").alias("feed_sightings"),
            count_distinct(utc_date(col("timestamp"))).cast("int").alias("days_seen"),
            (date_diff(utc_date(last_seen), utc_date(first_seen)) + 1).alias(
                "span_days"
            ),
        )
    )


def count_daily_open_postings(export: DataFrame, responses: DataFrame) -> DataFrame:
    """Count opened (first seen), closed (last seen) and open postings per source and day.

    Each posting produces two events, so its processing cost does not depend on how long it stays open.
    """
    day = utc_date(col("timestamp"))
    grouped = union_sightings(export, responses).groupBy("source", "job_id")
    events = grouped.agg(
        F.min(day).alias("opened"), F.max(day).alias("closed")
    ).unpivot("source", ["opened", "closed"], "event", "day")
    counts = events.groupBy("source", "day").agg(
        *[
            count_if(col("event") == event).alias(event)
            for event in ("opened", "closed")
        ]
    )
    net_open = F.sum(col("opened") - col("closed")).over(
        Window.partitionBy("source").orderBy("day")
    )
    return fill_missing_dates(counts, "source", "day", step_days=1).withColumn(
        "open_postings", net_open + col("closed")
    )


def estimate_posting_times(export: DataFrame) -> DataFrame:
    """Return the earliest and latest posting time per job, estimated from relative ages such as `3 days ago`."""
    return (
        select_typed_fields(export, "job_id", "timestamp", "posted_at")
        .withColumn("estimate", subtract_age(col("timestamp"), col("posted_at")))
        .filter(isnotnull("job_id"))
        .groupBy("job_id")
        .agg(
            F.min("estimate").alias("posted_time"),
            F.max("estimate").alias("latest_estimate"),
            count("*").alias("sightings"),
            count("estimate").alias("estimates"),
        )
    )


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime of each posting in a dataset's export and feed."""
    return compute_lifetimes(
        *read_tables(spark, data_dir, "posting_export", "search_responses")
    )


def open_postings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open postings per day, separately for a dataset's export and feed."""
    return count_daily_open_postings(
        *read_tables(spark, data_dir, "posting_export", "search_responses")
    )


def estimated_posting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate when each job in a dataset's export was first posted."""
    return estimate_posting_times(read_table(spark, data_dir, "posting_export"))
