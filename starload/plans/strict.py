"""Strict loading, where a single row that fails type conversion rejects its entire file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from starload.operators.joins import lookup_join
from starload.operators.validate import any_of, convert_types
from starload.postings.export import PARSERS, check_export, is_valid
from starload.postings.sandbox import Sandbox
from starload.postings.schema import STAGED_WITH_SOURCE
from starload.postings.staging import export_to_staged_text, type_error_conditions
from starload.scratch import materialize
from starload.sources.tables import Table

_ERROR_COUNT_COLUMNS = {
    "job_id": "bad_ids",
    "timestamp": "bad_timestamps",
    "salary": "bad_salaries",
}


def validate_files(validated: DataFrame) -> DataFrame:
    """Return row counts, error counts and an `accepted` flag per file. Already rejected rows do not count as errors."""
    is_valid_row = is_valid()
    flagged = convert_types(export_to_staged_text(validated), PARSERS).withColumns(
        {
            _ERROR_COUNT_COLUMNS[name]: is_valid_row & condition
            for name, condition in type_error_conditions().items()
        }
    )
    has_error = any_of(map(col, _ERROR_COUNT_COLUMNS.values()))
    return (
        flagged.groupBy("file_id")
        .agg(
            count("*").alias("row_count"),
            count_if(is_valid_row).alias("valid_rows"),
            *[
                count_if(column).alias(column)
                for column in _ERROR_COUNT_COLUMNS.values()
            ],
            F.min(when(has_error, col("stage_id"))).alias("first_bad_row_id"),
        )
        .withColumn("accepted", isnull("first_bad_row_id"))
    )


def run_strict_staging(export: DataFrame, staging_table: Table) -> DataFrame:
    """Overwrite the staging table with the valid rows of accepted files and return each file's validation result."""
    validated = check_export(export)
    file_results = materialize(validate_files(validated))
    accepted_files = file_results.filter("accepted").select("file_id")
    accepted_rows = lookup_join(
        validated, accepted_files, ["file_id"], "left_semi", spread_by=["row_id"]
    )
    staging_table.replace(
        convert_types(export_to_staged_text(accepted_rows.filter(is_valid())), PARSERS)
    )
    return file_results


def strict_delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a dataset's export in strict mode and return each file's validation result."""
    sandbox = Sandbox(spark, data_dir)
    return run_strict_staging(
        sandbox.export(),
        Table(spark, sandbox.path("staged"), STAGED_WITH_SOURCE).create(),
    )
