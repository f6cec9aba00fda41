"""Read and write RFC 4180 CSV: UTF-8, a header row, quotes escaped by doubling, and multiline quoted fields."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat,
    isnull,
    lit,
    raise_error,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StructType

from starload.operators.conform import (
    SchemaMismatchError,
    conform_to_schema,
    empty_table,
    union_by_name,
)
from starload.sources import files
from starload.sources.csv_delivery import DIALECT, RECORD_COLUMNS, CsvDelivery

# Multiline CSV is not splittable, so file size determines the size of a read task.
ROWS_PER_FILE = 100_000

_WRITE_OPTIONS = {
    **DIALECT,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": ROWS_PER_FILE,
}


def _read_validated_records(
    spark: SparkSession, paths: str | list[str], declared_schema: StructType
) -> list[DataFrame]:
    """Return one DataFrame per layout. Malformed records raise an error when the DataFrame is evaluated."""
    malformed_error = raise_error(concat(lit("Malformed record: "), "_malformed"))
    is_valid = when(isnull("_malformed"), True).otherwise(malformed_error)
    file_groups = CsvDelivery(spark, paths).layouts(declared_schema)
    return [
        group.records.filter(is_valid).drop(*RECORD_COLUMNS) for group in file_groups
    ] or [empty_table(spark, declared_schema)]


def read_csv(
    spark: SparkSession, paths: str | list[str], declared_schema: StructType
) -> DataFrame:
    """Read CSV files that share a header, allowing different line endings. Undeclared columns are strings.

    Columns are returned in file order; a blank column name becomes `_c` plus its index. If no file
    has a header, return an empty DataFrame with the declared schema.
    """
    first_df, *other_dfs = _read_validated_records(spark, paths, declared_schema)
    for other_df in other_dfs:
        if other_df.columns != first_df.columns:
            raise SchemaMismatchError(
                f"A header does not conform to {first_df.columns}: {other_df.columns}."
            )
    return union_by_name(first_df, *other_dfs)


def read_csv_batches(
    spark: SparkSession, directories: Sequence[str], target_schema: StructType
) -> DataFrame:
    """Union CSV files with different headers, filling missing columns with null and dropping extra ones."""
    layout_dfs = _read_validated_records(spark, list(directories), target_schema)
    return union_by_name(
        *[conform_to_schema(df, target_schema, fill_absent=True) for df in layout_dfs]
    )


def to_csv_record(fields: Column) -> Column:
    """Format a string array as one CSV record without a line ending. Nulls become empty fields."""

    def quote_field(field: Column) -> Column:
        escaped = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        # A byte search is much cheaper than decoding every field for a regex match.
        has_separator = reduce(or_, map(field.contains, ",\n\r"))
        quoted = concat(lit('"'), field, lit('"'))
        return (
            when(field.contains('"'), escaped)
            .when(has_separator, quoted)
            .otherwise(field)
        )

    return array_join(transform(fields, quote_field), ",", "")


def append_csv(
    df: DataFrame, output_dir: str, *partition_cols: str, compressed: bool = False
) -> None:
    """Append CSV files to a directory. All values round-trip except empty strings, which read back as null."""
    options = _WRITE_OPTIONS | (files.FAST_GZIP if compressed else {})
    df.write.mode("append").options(**options).partitionBy(*partition_cols).csv(
        output_dir
    )


def overwrite_csv(df: DataFrame, output_dir: str) -> None:
    """Overwrite previous CSV output. Raise `FileExistsError` if the directory contains anything else."""
    for location in files.glob(df.sparkSession, f"{output_dir}/*"):
        name = location.rsplit("/", 1)[1]
        if name != "_SUCCESS" and not (
            name.startswith("part-") and name.endswith(".csv")
        ):
            raise FileExistsError(f"{location} is not part of an earlier CSV output.")
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(output_dir)
