"""Read search feed responses, extract their postings and merge those into documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    map_keys,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from starload.functions import json_values as json
from starload.functions.list_text import to_list_text
from starload.functions.text import null_if_token, strip_whitespace
from starload.operators.conform import map_columns, union_by_name
from starload.operators.documents import (
    body_fields,
    merge_updates,
    filter_changed,
    parse_documents,
)
from starload.operators.ordered import (
    lead_row,
    last_before,
    with_window_columns,
    sum_before,
)
from starload.postings.schema import FIELDS, RESPONSES
from starload.scratch import materialize
from starload.sources.files import read_whole_files
from starload.sources.json_files import read_json

MAIN_FIELDS = ("title", "company_name", "location", "via", "description")
_DETECTED_FIELDS = ("posted_at", "schedule_type")
DECLARED_FIELDS = (*MAIN_FIELDS, "extensions", *_DETECTED_FIELDS)
DELIVERY_ORDER = ("response_id", "pos")

# Posting fields that exist only in the export.
_ABSENT_FIELDS = {
    "wfh": "string",
    "salary_type": "string",
    "salary": "double",
    "skills": "string",
}


def _field_path(name: str) -> tuple[str, ...]:
    return ("detected_extensions", name) if name in _DETECTED_FIELDS else (name,)


def declared_field(name: str) -> Column:
    """Extract a field from the parsed `doc` column, or null if it is missing, null or of the wrong JSON type."""
    value = json.get_field(col("doc"), *_field_path(name))
    return (
        json.as_strings(value) if name == "extensions" else json.as_string(value)
    ).alias(name)


def read_responses(
    spark: SparkSession, paths: str | list[str], raw: bool = False
) -> DataFrame:
    """Read landed responses from JSON Lines (id, timestamp, body) or, if `raw`, one `.json` file per body.

    Raw responses use the file modification time as `fetched_at` and are ordered by that time, then path.
    """
    if not raw:
        return read_json(spark, paths, RESPONSES)
    files_df = read_whole_files(spark, paths, "*.json")
    listing_df = files_df.select(lit(0).alias("all"), "updated_at", "path")
    response_ids_df = with_window_columns(
        listing_df, ["all"], ["updated_at", "path"], response_id=sum_before(lit(1))
    )
    return files_df.join(
        response_ids_df.select("path", "response_id"), "path"
    ).selectExpr("response_id", "updated_at AS fetched_at", "string(content) AS body")


def _job_results(body: Column) -> Column:
    return json.as_array(json.get_field(body, "jobs_results"))


def describe_responses(responses_df: DataFrame) -> DataFrame:
    """Return each response with its `status` (`ok`, `no_results` or `malformed`) and `result_count`."""
    json.allow_duplicate_keys(responses_df.sparkSession)
    parsed_df = responses_df.withColumn("parsed", json.parse_json_strict(col("body")))
    status = (
        when(isnotnull("results"), "ok")
        .when(json.is_object(col("parsed")), "no_results")
        .otherwise("malformed")
    )
    return parsed_df.withColumn(
        "results", array_size(_job_results(col("parsed")))
    ).select(
        "response_id",
        "fetched_at",
        status.alias("status"),
        zeroifnull("results").alias("result_count"),
        "body",
    )


def explode_postings(responses_df: DataFrame) -> DataFrame:
    """Explode well-formed responses into one row per posting, with `pos`, `job_id` and the parsed `doc`.

    Response columns other than `body` pass through. `job_id` is null if the posting has no string id.
    """
    json.allow_duplicate_keys(responses_df.sparkSession)
    results = posexplode(_job_results(json.parse_json_strict(col("body")))).alias(
        "pos", "doc"
    )
    exploded_df = responses_df.select("*", results).drop("body")
    return exploded_df.filter(json.is_object(col("doc"))).select(
        "*", declared_field("job_id")
    )


def _keyed_postings(postings_df: DataFrame) -> DataFrame:
    return postings_df.filter(isnotnull("job_id")).withColumnRenamed(
        "fetched_at", "seen_at"
    )


def merge_postings(
    documents_df: DataFrame,
    postings_df: DataFrame,
    order_by: Sequence[str] = DELIVERY_ORDER,
) -> DataFrame:
    """Merge postings into documents and return the affected ones. Keys match exactly, without stripping."""
    return merge_updates(documents_df, _keyed_postings(postings_df), "job_id", order_by)


def changed_documents(
    documents_df: DataFrame,
    postings_df: DataFrame,
    order_by: Sequence[str] = DELIVERY_ORDER,
) -> DataFrame:
    """Return the documents inserted or changed by the postings. An upsert only needs to write these."""
    return filter_changed(merge_postings(documents_df, postings_df, order_by))


def describe_documents(documents_df: DataFrame) -> DataFrame:
    """Return each document's field names and main text fields alongside its JSON."""
    parsed_df = parse_documents(documents_df).withColumn(
        "fields", body_fields(col("doc"), "job_id")
    )
    return parsed_df.select(
        "job_id",
        "seen_at",
        array_join(sort_array(map_keys("fields")), ",").alias("field_names"),
        *[declared_field(name) for name in (*MAIN_FIELDS, "posted_at")],
        to_json("fields").alias("doc"),
    )


def _as_posting_fields(fields_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Map `job_id`, `seen_at` and the declared fields to `doc_key` and the 14 posting fields."""
    df = fields_df.withColumns(
        {
            "doc_key": col("job_id"),
            "timestamp": col("seen_at"),
            "extensions": to_list_text(col("extensions")),
            **{
                name: lit(None).cast(data_type)
                for name, data_type in _ABSENT_FIELDS.items()
            },
        }
    )
    df = map_columns(df, strip_whitespace, ("job_id", *MAIN_FIELDS))
    df = map_columns(df, null_if_token, ("job_id", *MAIN_FIELDS, *_DETECTED_FIELDS))
    return df.select("doc_key", *FIELDS, *passthrough_columns)


def _flatten_parsed(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    return _as_posting_fields(
        parsed_df.select("*", *map(declared_field, DECLARED_FIELDS)),
        *passthrough_columns,
    )


def flatten(documents_df: DataFrame) -> DataFrame:
    """Project stored documents to `doc_key` and the 14 posting fields."""
    return _flatten_parsed(parse_documents(documents_df))


def flatten_keyless(postings_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten the postings that cannot be stored because they have no `job_id`."""
    missing_key_df = postings_df.filter(isnull("job_id")).withColumnRenamed(
        "fetched_at", "seen_at"
    )
    return _flatten_parsed(missing_key_df, *passthrough_columns)


def field_history(
    documents_df: DataFrame,
    postings_df: DataFrame,
    field_names: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the history of the given fields: one row per posting and per stored document.

    Stored documents have null `order_by` columns. Each field is wrapped in a struct with a single
    `value`, and the struct itself is null if the field is absent from the row.
    """
    field_structs = [
        when(
            json.get_field(col("doc"), _field_path(name)[0]).isNotNull(),
            struct(declared_field(name).alias("value")),
        ).alias(name)
        for name in field_names
    ]
    history_df = union_by_name(
        parse_documents(documents_df), _keyed_postings(postings_df)
    )
    return materialize(
        history_df.select("job_id", "seen_at", *order_by, *field_structs)
    )


def document_snapshots(
    documents_df: DataFrame, postings_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return flattened snapshots of each document: as stored, and after each step that affects it.

    A step groups the postings that share a value of the first `order_by` column, such as one response.
    The result includes that column (null for the stored state) and `next_step` (null for the final state).
    """
    step_column = order_by[0]
    history_df = with_window_columns(
        field_history(documents_df, postings_df, DECLARED_FIELDS, order_by),
        ["job_id"],
        order_by,
        after=lead_row(step_column),
        **{f"earlier_{name}": last_before(col(name)) for name in DECLARED_FIELDS},
    )
    current_values = {
        name: coalesce(name, f"earlier_{name}")["value"] for name in DECLARED_FIELDS
    }
    snapshots_df = history_df.withColumns(
        {"next_step": col("after")[step_column], **current_values}
    )
    is_last_in_step = isnull("after") | ~col("next_step").eqNullSafe(col(step_column))
    return _as_posting_fields(
        snapshots_df.filter(is_last_in_step), step_column, "next_step"
    )
