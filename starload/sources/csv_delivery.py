"""Read external CSV files with per-file header and line ending detection, splitting large files for parallel reads."""

import csv
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnotnull,
    least,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from starload.functions.times import TIMESTAMP_TEXT_OPTIONS
from starload.operators.conform import union_by_name
from starload.operators.ordered import with_window_columns, sum_before
from starload.operators.sizing import (
    estimate_scan_tasks,
    estimate_partial_scan_tasks,
    straggler_threshold_bytes,
)
from starload.scratch import materialize, materialize_with_metrics, create_scratch_dir
from starload.session import run_in_parallel
from starload.sources import files
from starload.sources.large_csv import (
    with_line_metadata,
    scan_position,
    quote_count_aggregates,
    write_parts,
)

DIALECT = {"escape": '"', "encoding": "UTF-8", **TIMESTAMP_TEXT_OPTIONS}
# Metadata columns on each record: its file chunk, its position in that chunk, and its raw text if it
# has too many fields or a value that does not match its declared type.
RECORD_COLUMNS = ("_chunk", "_position", "_malformed")

_LINE_ENDINGS = ("\n", "\r\n", "\r")
_CELL_PATTERN = r'[\r\n]*"(?:[^"]++|"")*+"|[^,]++'
_FIRST_LINE_PATTERN = r"\A\uFEFF?+(?:\r?\n)*+([^\n]*+)"
# Uncompressed files up to this size are read whole to get the header, which is much cheaper than one row per line.
_MAX_UNSPLIT_BYTES = 4 << 20
# The CSV parser allocates a buffer of this many characters per file unless a smaller size is configured.
_PARSER_BUFFER = 1 << 20
_MAX_CONCURRENT_LAYOUTS = 16


class CsvFileGroup(NamedTuple):
    """The `path`s and records of files that share a layout (header and line ending)."""

    files: DataFrame
    records: DataFrame


def _is_non_empty_line() -> Column:
    return ~col("value").isin("", "\r")


def _parse_header_line() -> tuple[Column, Column]:
    """Return a line's text before any carriage return, and the index of its line ending in `_LINE_ENDINGS`."""
    header = substring_index("value", "\r", 1)
    return header, least(octet_length("value") - octet_length(header), lit(2))


def _aggregate_block_stats(lines_df: DataFrame, *aggregates: Column) -> DataFrame:
    line_position = when(_is_non_empty_line(), col("line"))
    first_line_aggs = F.min(line_position).alias("first_line"), min_by(
        xxhash64(*_parse_header_line()), line_position
    ).alias("layout")
    return lines_df.groupBy("file", "updated_at", "block").agg(
        *first_line_aggs, F.max("size").alias("size"), *aggregates
    )


def _normalise_column_names(header: list[str]) -> list[str]:
    return [
        (
            f"_c{index}"
            if not name
            else f"{name}_{index}" if name in header[:index] else name
        )
        for index, name in enumerate(header)
    ]


class CsvDelivery:
    """A set of CSV files whose headers and line endings are detected in an initial pass on the executors.

    Files large enough to cause straggler tasks are split into parts in the shared scratch directory.
    Gzipped files are not split, because each must be decompressed by a single task.
    """

    def __init__(self, spark: SparkSession, paths: str | list[str]):
        files.limit_listing_parallelism(spark)
        binary_df = files.load(spark.read.format("binaryFile"), paths)
        self._spark = spark
        self._paths = paths
        self._whole = binary_df
        num_tasks = estimate_scan_tasks(binary_df)
        file_name = col("_metadata.file_name")
        file_size = col("_metadata.file_size")
        self._is_large = (
            file_size > straggler_threshold_bytes(binary_df)
        ) & ~file_name.endswith(".gz")
        can_read_whole = (
            lower(file_name).endswith(".csv")
            & (file_size <= _MAX_UNSPLIT_BYTES)
            & ~self._is_large
        )
        headers_df = binary_df.select(
            regexp_extract(col("content").cast("string"), _FIRST_LINE_PATTERN, 1).alias(
                "value"
            )
        )
        # List the files again only if some must be read line by line.
        text_df = (
            headers_df
            if binary_df.filter(~can_read_whole).isEmpty()
            else spark.read.text(paths, lineSep="\n")
        )
        self._large_lines = with_line_metadata(text_df.filter(self._is_large))
        small_file_dfs = headers_df.filter(can_read_whole), text_df.filter(
            ~can_read_whole & ~self._is_large
        )
        small_lines_df = union_by_name(
            *[with_line_metadata(df).coalesce(num_tasks) for df in small_file_dfs]
        )
        self._blocks, self._found = materialize_with_metrics(
            union_by_name(
                _aggregate_block_stats(small_lines_df),
                _aggregate_block_stats(self._large_lines, *quote_count_aggregates()),
            ),
            largest=F.max("size"),
            layouts=size(collect_set(when(col("block") == 0, zeroifnull("layout")))),
            large_blocks=count("odd_lines"),
            example=F.min(when(isnotnull("layout"), col("file"))),
        )

    def chunks(self) -> DataFrame:
        """Return each `_chunk` with its file's `path` and `updated_at`, plus `chunk_no` and `file_no` in path order."""
        blocks_df = self._blocks.withColumns(
            {"path": files.decode_location(col("file")), "all": lit(0)}
        )
        running_counts = {
            "chunk_no": sum_before(lit(1)),
            "files_before": sum_before(expr("int(block = 0)")),
        }
        numbered_df = with_window_columns(
            blocks_df, ["all"], ["path", "block"], **running_counts
        )
        derived_exprs = (
            "xxhash64(file, block) AS _chunk",
            "files_before - int(block > 0) AS file_no",
        )
        return materialize(
            numbered_df.selectExpr("path", "updated_at", "chunk_no", *derived_exprs)
        )

    def layouts(self, declared_schema: StructType) -> Iterator[CsvFileGroup]:
        """Yield one file group per layout, with record columns in file order followed by `RECORD_COLUMNS`.

        Types are not inferred: undeclared columns are strings. A blank column name becomes `_c` plus its index,
        and missing fields are null. Files without a header have no records and belong to no group.
        """
        file_layouts_df = (
            self._blocks.filter("layout IS NOT NULL")
            .groupBy("file")
            .agg(
                min_by("layout", "block").alias("layout"),
                (count("odd_lines") > 0).alias("large"),
            )
        )
        if self._found["layouts"] > 1:
            groups = (
                file_layouts_df.groupBy("layout")
                .agg(sort_array(collect_list("file")), bool_or("large"))
                .collect()
            )

            def read_group(
                layout_hash: int, locations: list[str], has_large_files: bool
            ) -> CsvFileGroup:
                paths = [files.escape_glob(unquote(location)) for location in locations]
                return self._layout(
                    file_layouts_df.filter(col("layout") == layout_hash),
                    paths,
                    paths[0],
                    has_large_files,
                    declared_schema,
                )

            for batch in batched(
                sorted(groups, key=lambda group: group[1][0]), _MAX_CONCURRENT_LAYOUTS
            ):
                yield from run_in_parallel(
                    self._spark, *[partial(read_group, *group) for group in batch]
                )
        elif sample_path := self._found["example"]:
            has_large_files = self._found["large_blocks"] > 0
            yield self._layout(
                file_layouts_df,
                self._paths,
                files.escape_glob(unquote(sample_path)),
                has_large_files,
                declared_schema,
            )

    def _layout(
        self,
        group_files_df: DataFrame,
        paths,
        sample_path: str,
        has_large_files: bool,
        declared_schema: StructType,
    ) -> CsvFileGroup:
        header, line_ending_index = (
            self._spark.read.text(sample_path, lineSep="\n")
            .filter(_is_non_empty_line())
            .select(*_parse_header_line())
            .first()
        )
        column_names = _normalise_column_names(next(csv.reader([header])))
        declared_types = {field.name: field.dataType for field in declared_schema}
        fields = [
            StructField(f"_{index}", declared_types.get(name, StringType()))
            for index, name in enumerate(column_names)
        ]
        delimiter_count = length(regexp_replace("_text", _CELL_PATTERN, ""))
        malformed_text = when(
            isnotnull(fields[-1].name) | (delimiter_count >= len(fields) - 1),
            col("_text"),
        )

        def read_records(locations, has_header: bool) -> DataFrame:
            reader = self._spark.read.schema(
                StructType([*fields, StructField("_text", StringType())])
            )
            reader = reader.options(
                **DIALECT,
                multiLine=True,
                columnPruning=False,
                columnNameOfCorruptRecord="_text",
            )
            reader = reader.options(
                header=has_header,
                lineSep=_LINE_ENDINGS[line_ending_index],
                inputBufferSize=buffer_size,
            )
            return files.load(reader.format("csv"), locations)

        buffer_size = min(self._found["largest"] + 1024, _PARSER_BUFFER)
        source_df = read_records(paths, True)
        num_tasks = estimate_partial_scan_tasks(source_df, self._whole)

        def with_record_metadata(df: DataFrame, chunk_id: Column) -> DataFrame:
            columns = (
                *(field.name for field in fields),
                chunk_id,
                scan_position(),
                malformed_text,
            )
            return (
                df.select(*columns)
                .toDF(*column_names, *RECORD_COLUMNS)
                .coalesce(num_tasks)
            )

        paths_df = group_files_df.select(
            files.decode_location(col("file")).alias("path")
        )
        file_path = col("_metadata.file_path")
        file_chunk_id = xxhash64(file_path, lit(0).cast("long"))
        if has_large_files and _LINE_ENDINGS[line_ending_index] != "\r":
            parts_dir = f"{create_scratch_dir(self._spark, 'csv')}/parts"
            if write_parts(
                self._large_lines,
                self._blocks.join(group_files_df.filter("large"), "file", "left_semi"),
                parts_dir,
            ):
                part_chunk_id = regexp_extract(
                    file_path, r"/chunk=(-?\d+)/[^/]*$", 1
                ).cast("long")
                records_df = with_record_metadata(
                    read_records(parts_dir, False), part_chunk_id
                ).union(
                    with_record_metadata(
                        source_df.filter(~self._is_large), file_chunk_id
                    )
                )
                return CsvFileGroup(paths_df, records_df)
        return CsvFileGroup(paths_df, with_record_metadata(source_df, file_chunk_id))
