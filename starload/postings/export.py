"""Read the CSV export, map its columns to posting fields and validate required fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from starload.functions.numbers import parse_number
from starload.functions.text import null_if_token, strip_long_text, strip_whitespace
from starload.functions.times import parse_timestamp
from starload.operators.conform import (
    drop_columns,
    drop_matching_columns,
    empty_table,
    prevent_filter_pushdown,
    map_columns,
    rename_positional,
    require_columns,
    union_by_name,
)
from starload.operators.joins import lookup_join
from starload.operators.sizing import estimate_sort_tasks
from starload.operators.validate import any_null
from starload.postings.schema import (
    DELIVERY_IDS,
    EXPORT,
    EXPORT_COLUMNS,
    FIELDS,
    REQUIRED_FIELDS,
)
from starload.scratch import materialize
from starload.sources.csv_delivery import RECORD_COLUMNS, CsvDelivery
from starload.sources.csv_files import ROWS_PER_FILE, append_csv, to_csv_record
from starload.sources.large_csv import POSITION_BITS
from starload.sources.named_files import write_named_files

PARSERS = {"timestamp": parse_timestamp, "salary": parse_number}

_UNNAMED_PATTERN = r"(?i)unnamed.*|_c\d+"
_USED_COLUMNS = [
    name.removeprefix("raw_") for name in EXPORT_COLUMNS if name.startswith("raw_")
]
_UNUSED_COLUMNS = [name for name in EXPORT_COLUMNS[1:] if not name.startswith("raw_")]
_HEADER = [*DELIVERY_IDS, "", *EXPORT_COLUMNS[1:]]


def land_export(export: DataFrame, output_dir: str, compressed: bool = False) -> None:
    """Write export rows in the source CSV format, with the delivery ids as leading columns."""
    append_csv(
        export.select(*EXPORT.names).toDF(*_HEADER), output_dir, compressed=compressed
    )


def land_export_versions(
    export: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Like `land_export`, but partitioned into `version=<file_id>`. Large versions are split across tasks."""
    part_counts_df = export.groupBy("file_id").agg(
        ceil(count("*") / rows_per_file).alias("parts")
    )
    part_counts_df = materialize(part_counts_df.filter(isnotnull("file_id")))
    file_key = concat_ws("_", "file_id", "part").alias("file")
    parts_df = part_counts_df.selectExpr(
        "file_id", "explode(sequence(0, parts - 1)) AS part"
    )
    paths_df = parts_df.select(
        file_key,
        format_string("version=%d/part-%05d.csv", "file_id", "part").alias("path"),
    )
    headers_df = parts_df.select(file_key, lit(",".join(_HEADER)).alias("line"))
    df = lookup_join(
        export, part_counts_df.filter("parts > 1"), ["file_id"], spread_by=["row_id"]
    )
    df = df.withColumn("part", expr("pmod(xxhash64(row_id), coalesce(parts, 1))"))
    record = to_csv_record(array(*[col(name).cast("string") for name in EXPORT.names]))
    records_df = df.select(
        file_key, zeroifnull("row_id").alias("place"), record.alias("line")
    )
    write_named_files(
        paths_df,
        union_by_name(records_df, headers_df),
        output_dir,
        estimate_sort_tasks(export),
    )


def empty_records(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the export columns and the CSV record metadata columns."""
    return empty_table(spark, EXPORT).selectExpr(
        "*", "0L AS _chunk", "0L AS _position", "'' AS _malformed"
    )


def to_export_schema(records_df: DataFrame) -> DataFrame:
    """Map CSV columns to the export schema: unused columns by name, the other 14 by position.

    Raises `SchemaMismatchError` if an unused column is missing or the remaining named column count is not 14.
    """
    require_columns(records_df, _UNUSED_COLUMNS)
    passthrough_columns = [*DELIVERY_IDS, *_UNUSED_COLUMNS, *RECORD_COLUMNS]
    return rename_positional(
        drop_matching_columns(records_df, _UNNAMED_PATTERN),
        [f"raw_{name}" for name in _USED_COLUMNS],
        keep=passthrough_columns,
    )


def assign_delivery_ids(
    records_df: DataFrame, delivery: CsvDelivery, offset: int = 0
) -> DataFrame:
    """Assign `file_id` and `row_id` ordered by path and position, and add `path` and `updated_at`."""
    # The join key is not skewed: a chunk holds at most the rows read by one task.
    joined_df = lookup_join(records_df, delivery.chunks(), ["_chunk"], balanced=True)
    row_id = shiftleft(col("chunk_no") + offset, POSITION_BITS) + col("_position")
    return joined_df.withColumns({"row_id": row_id, "file_id": col("file_no") + offset})


def with_record_numbers(
    df: DataFrame, all_rows_df: DataFrame, row_id_column: str = "row_id"
) -> DataFrame:
    """Add `record_no`, the 1-based position of each row in its file.

    `all_rows_df` must contain every row from the same `assign_delivery_ids` call.
    """
    chunk_no = shiftright(row_id_column, POSITION_BITS).alias("chunk_no")
    chunk_stats_df = all_rows_df.groupBy("file_id", chunk_no).agg(
        F.max(row_id_column).alias("last"), count("*").alias("records")
    )
    offset = F.sum("records").over(
        Window.partitionBy("file_id").orderBy("chunk_no")
    ) - col("last")
    offsets_df = materialize(chunk_stats_df.select("chunk_no", offset.alias("shift")))
    joined_df = lookup_join(
        df.select("*", chunk_no),
        offsets_df,
        ["chunk_no"],
        spread_by=[row_id_column, "job_id"],
    )
    return joined_df.select(
        *df.columns, (col(row_id_column) + col("shift")).alias("record_no")
    )


def _as_export(records_df: DataFrame) -> DataFrame:
    """Select the export columns.

    Malformed records get a null job id so that they are rejected, and keep their raw text as the description.
    """
    job_id = when(isnull("_malformed"), col("raw_job_id"))
    flagged_df = records_df.withColumns(
        {
            "raw_job_id": job_id,
            "raw_description": coalesce("_malformed", "raw_description"),
        }
    )
    return flagged_df.select(*EXPORT.names)


def read_export(
    spark: SparkSession, paths: str | list[str], after: DataFrame | None = None
) -> DataFrame:
    """Read CSV files with all values as strings. Raises `SchemaMismatchError` if any file's columns differ.

    Unless every file has `row_id` and `file_id`, ids are assigned by file path and row position,
    continuing from the rows in `after`. Records with too many fields are rejected downstream.
    """
    delivery = CsvDelivery(spark, paths)
    layout_dfs = [
        to_export_schema(layout.records) for layout in delivery.layouts(EXPORT)
    ]
    records_df = union_by_name(empty_records(spark), *layout_dfs)
    if not all(name in df.columns for df in layout_dfs for name in DELIVERY_IDS):
        max_row_id = None if after is None else after.agg(F.max("row_id")).first()[0]
        records_df = assign_delivery_ids(
            records_df,
            delivery,
            0 if max_row_id is None else (max_row_id >> POSITION_BITS) + 1,
        )
    return _as_export(records_df)


def version_id() -> Column:
    """Hash `path` and `updated_at` into a file version id that is stable across runs."""
    return xxhash64("path", "updated_at")


def read_export_versions(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Like `read_export`, but always assign `row_id` by path and position, and use `version_id` as `file_id`."""
    delivery = CsvDelivery(spark, paths)
    records_df = union_by_name(
        empty_records(spark),
        *[to_export_schema(layout.records) for layout in delivery.layouts(EXPORT)],
    )
    return _as_export(
        assign_delivery_ids(records_df, delivery).withColumn("file_id", version_id())
    )


def rename_export_columns(export: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop unnamed columns and unused columns not in `extra_columns`, then rename the other 14 by position.

    Raises `SchemaMismatchError` if an unused column is missing or the remaining column count is not 14.
    """
    pruned_df = drop_columns(
        drop_matching_columns(export, _UNNAMED_PATTERN),
        [name for name in _UNUSED_COLUMNS if name not in extra_columns],
    )
    return rename_positional(
        pruned_df, _USED_COLUMNS, keep=[*DELIVERY_IDS, *extra_columns]
    ).select(*DELIVERY_IDS, *FIELDS, *extra_columns)


def _strip_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {
            name: (strip_long_text if name == "description" else strip_whitespace)(
                col(name)
            )
            for name in columns
        }
    )


def check_export(
    export: DataFrame, blank_is_missing: bool = False, carried: Sequence[str] = ()
) -> DataFrame:
    """Strip all fields and add `status`: `rejected` if a required field is missing, otherwise `valid`.

    Missing values are detected before stripping, so a whitespace-only value passes as an empty string
    unless `blank_is_missing` is set. The `carried` columns pass through unchanged.
    """
    df = rename_export_columns(export, *carried)
    if blank_is_missing:
        df = _strip_columns(df, FIELDS)
    df = map_columns(df, null_if_token, FIELDS)
    status = (
        when(any_null(REQUIRED_FIELDS), "rejected").otherwise("valid").alias("status")
    )
    return map_columns(
        df.select(*DELIVERY_IDS, status, *FIELDS, *carried), strip_long_text, FIELDS
    )


def is_valid() -> Column:
    """Return a predicate matching `check_export` rows that have all required fields."""
    return col("status") == "valid"


def _clean_fields(export: DataFrame, field_names: Sequence[str]) -> DataFrame:
    df = rename_export_columns(
        export, *[name for name in field_names if name not in FIELDS]
    )
    return map_columns(
        _strip_columns(df.select(*DELIVERY_IDS, *field_names), field_names),
        null_if_token,
        field_names,
    )


def select_clean_fields(export: DataFrame, *field_names: str) -> DataFrame:
    """Select the delivery ids and the given fields, stripping whitespace and replacing null tokens with nulls."""
    return prevent_filter_pushdown(_clean_fields(export, field_names), *field_names)


def select_typed_fields(export: DataFrame, *field_names: str) -> DataFrame:
    """Like `select_clean_fields`, but parse `timestamp` and `salary`. Unparseable values become null."""
    parsed_columns = {
        name: parse(col(name)) for name, parse in PARSERS.items() if name in field_names
    }
    return prevent_filter_pushdown(
        _clean_fields(export, field_names).withColumns(parsed_columns), *field_names
    )
