"""Schema drift in the search feed, and a change log of its updates to stored documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    map_entries,
    struct,
    transform,
)

from starload.functions.json_values import as_fields, json_type
from starload.functions.times import utc_month
from starload.operators.joins import filter_matching_keys
from starload.operators.ordered import last_before, lag_row, with_window_columns
from starload.operators.shares import count_items
from starload.postings.dataset import read_table, read_tables
from starload.postings.feed import (
    DELIVERY_ORDER,
    MAIN_FIELDS,
    explode_postings,
    field_history,
)
from starload.scratch import cached


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return the count and share of postings per month, top-level field and JSON type."""
    field_types = transform(
        map_entries(as_fields(col("doc"))),
        lambda entry: struct(
            entry["key"].alias("field"), json_type(entry["value"]).alias("json_type")
        ),
    )
    postings = explode_postings(responses).withColumn(
        "month", utc_month(col("fetched_at"))
    )
    field_counts = count_items(postings, ["month"], field_types)
    return field_counts.select(
        "month", "item.*", col("rows").alias("postings"), "share"
    )


def build_change_log(documents: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per change that a posting makes to a main text field of an existing document."""
    postings = explode_postings(responses)
    with cached(postings):
        deliveries = field_history(
            filter_matching_keys(documents, postings, "job_id"),
            postings,
            MAIN_FIELDS,
            DELIVERY_ORDER,
        )
    history = with_window_columns(
        deliveries,
        ["job_id"],
        DELIVERY_ORDER,
        before=lag_row("seen_at"),
        **{f"earlier_{name}": last_before(col(name)) for name in MAIN_FIELDS},
    )
    field_comparisons = [
        struct(
            lit(name).alias("field"),
            isnotnull(name).alias("carried"),
            col(f"earlier_{name}.value").alias("old_value"),
            col(f"{name}.value").alias("new_value"),
        )
        for name in MAIN_FIELDS
    ]
    return (
        history.filter(isnotnull("before"))
        .select(*DELIVERY_ORDER, "job_id", inline(array(*field_comparisons)))
        .filter("carried AND old_value IS DISTINCT FROM new_value")
        .select(*DELIVERY_ORDER, "field", "job_id", "old_value", "new_value")
    )


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in a dataset's responses by month."""
    return profile_fields(read_table(spark, data_dir, "search_responses"))


def feed_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that a dataset's responses make to its documents."""
    return build_change_log(
        *read_tables(spark, data_dir, "posting_documents", "search_responses")
    )
