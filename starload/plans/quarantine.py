"""Validate untrusted CSV files and quarantine any file or record whose columns could be misaligned."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from starload.operators.conform import SchemaMismatchError, map_columns, union_by_name
from starload.postings.export import (
    check_export,
    to_export_schema,
    empty_records,
    assign_delivery_ids,
    with_record_numbers,
)
from starload.postings.schema import EXPORT, FIELDS
from starload.scratch import materialize
from starload.session import for_wide_rows, run_in_parallel
from starload.sources.csv_delivery import CsvDelivery
from starload.sources.tables import replace_output

_OUTPUTS = {"valid": FIELDS, "rejected": FIELDS, "ragged": ("content",)}


def run_quarantine(
    spark: SparkSession, export_path: str | list[str], output_root: str
) -> DataFrame:
    """Overwrite four tables under `output_root` and return each record's `path`, `record_no`, `status` and fields.

    `bad_header` lists the files that lack an unused column or do not have 14 other columns, with the `reason`.
    `ragged` holds the `content` of records with more values than their header. In both cases the fields are
    null. All other records go to `valid` or `rejected`, so no file affects the rows of another.
    """
    delivery = CsvDelivery(spark, export_path)
    record_dfs = [empty_records(spark).withColumn("refused", lit(False))]
    header_errors = [spark.range(0).selectExpr("'' AS path", "'' AS reason")]
    for layout in delivery.layouts(EXPORT):
        try:
            record_dfs.append(to_export_schema(layout.records))
        except SchemaMismatchError as error:
            record_dfs.append(
                layout.records.select("_chunk", "_position", lit(True).alias("refused"))
            )
            header_errors.append(layout.files.withColumn("reason", lit(str(error))))

    error_type = (
        when(col("refused"), "bad_header")
        .when(isnotnull("_malformed"), "ragged")
        .alias("fault")
    )
    df = assign_delivery_ids(union_by_name(*record_dfs), delivery).select(
        *EXPORT.names, "path", error_type, "_malformed"
    )
    validated = check_export(
        df, carried=("path", "fault", "_malformed")
    ).withColumnRenamed("_malformed", "content")
    masked = map_columns(
        validated, lambda column: when(isnull("fault"), column), FIELDS
    )
    with for_wide_rows(spark):
        materialized = materialize(
            masked.withColumn("status", coalesce("fault", "status"))
        )
    numbered = with_record_numbers(materialized, materialized)

    outputs = {
        status: numbered.filter(col("status") == status).select(
            "path", "record_no", *columns
        )
        for status, columns in _OUTPUTS.items()
    } | {"bad_header": union_by_name(*header_errors)}
    run_in_parallel(
        spark,
        *[
            partial(replace_output, df, f"{output_root}/{name}")
            for name, df in outputs.items()
        ],
    )
    return numbered.select("path", "record_no", "status", *FIELDS)
