"""Conform feed and export rows to one typed schema and flag rows that cannot be loaded.

Validated rows have the staging columns plus `problem`: null, `keyless`, `incomplete` or `untypable`.
Invalid rows keep their timestamp and salary as strings in `texts`, for the reject table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from starload.functions.text import is_null_token
from starload.functions.times import format_timestamp
from starload.operators.conform import map_columns
from starload.operators.dedup import find_missing_rows
from starload.operators.validate import any_of, convert_types, failed_to_parse, any_null
from starload.postings.export import PARSERS, is_valid
from starload.postings.schema import FIELDS, REQUIRED_FIELDS
from starload.sources.tables import Table


def _feed_source_columns() -> dict[str, Column]:
    return {"source": lit("feed"), "source_ref": col("doc_key")}


def _feed_text_columns() -> dict[str, Column]:
    return {
        "timestamp": format_timestamp(col("timestamp")),
        "salary": col("salary").cast("string"),
    }


def feed_to_staged_text(flattened_df: DataFrame) -> DataFrame:
    """Convert flattened documents to staging rows with string fields."""
    return flattened_df.withColumns(_feed_source_columns() | _feed_text_columns()).drop(
        "doc_key"
    )


def export_to_staged_text(checked_df: DataFrame) -> DataFrame:
    """Convert `check_export` rows to staging rows with string fields.

    In valid rows, values that are blank or another null token after stripping become null.
    """
    source_columns = {
        "source": lit("export"),
        "source_ref": col("row_id").cast("string"),
    }
    df = checked_df.withColumns(source_columns).withColumnRenamed("row_id", "stage_id")
    is_valid_row = is_valid()
    return map_columns(
        df, lambda column: when(~(is_valid_row & is_null_token(column)), column), FIELDS
    )


def type_error_conditions() -> dict[str, Column]:
    """Return the failure condition for each field that can mark a converted row as `untypable`."""
    return {"job_id": isnull("job_id")} | {
        name: failed_to_parse(name) for name in PARSERS
    }


def is_loadable() -> Column:
    """Return a predicate matching validated rows that can be loaded into the staging table."""
    return isnull("problem")


def _with_problem(
    df: DataFrame, reject_reason: Column, raw_values: Column
) -> DataFrame:
    return df.withColumn("problem", reject_reason).withColumn(
        "texts", when(~is_loadable(), raw_values)
    )


def validate_feed_rows(flattened_df: DataFrame) -> DataFrame:
    """Validate flattened documents and postings, flagging missing keys and missing required fields."""
    reject_reason = when(isnull("doc_key"), "keyless").when(
        any_null(REQUIRED_FIELDS), "incomplete"
    )
    raw_values = struct(
        *[column.alias(name) for name, column in _feed_text_columns().items()]
    )
    return _with_problem(
        flattened_df.withColumns(_feed_source_columns()), reject_reason, raw_values
    ).drop("doc_key")


def validate_export_rows(checked_df: DataFrame) -> DataFrame:
    """Convert `check_export` rows to their staging types, flagging missing required fields and type errors."""
    reject_reason = when(~is_valid(), "incomplete").when(
        any_of(type_error_conditions().values()), "untypable"
    )
    return _with_problem(
        convert_types(export_to_staged_text(checked_df), PARSERS),
        reject_reason,
        col("texts"),
    ).drop("status")


def as_rejects(invalid_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Project invalid rows to the reject table schema, where every field is a string."""
    return invalid_df.select(
        *[f"texts.{name}" if name in PARSERS else name for name in FIELDS],
        *passthrough_columns,
    )


def store_rejects(reject_table: Table, rejected_df: DataFrame) -> DataFrame:
    """Append rejected rows, skipping those already stored by earlier runs over the same deliveries."""
    return reject_table.append(
        find_missing_rows(rejected_df.select(*FIELDS), reject_table.read())
    )
