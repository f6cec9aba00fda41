"""An isolated landing zone that simulates the producer's export file deliveries for trial runs."""

from contextlib import closing

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, greatest, lit

from starload.operators.conform import union_by_name
from starload.operators.joins import lookup_join
from starload.operators.sizing import estimate_sort_tasks
from starload.postings.schema import EXPORT_COLUMNS
from starload.scratch import create_scratch_dir, temporary_folder
from starload.sources import files
from starload.sources.csv_files import to_csv_record
from starload.sources.named_files import publish_file, write_named_files

_HEADER = ",".join(["", *EXPORT_COLUMNS[1:]])


def _export_csv_record() -> Column:
    return to_csv_record(array(*EXPORT_COLUMNS)).alias("record")


class LandingZone:
    """A scratch directory of files with exact names and modification times, and only the 27 export columns."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = create_scratch_dir(spark, "landing")

    def deliver(
        self, versions_df: DataFrame, export_df: DataFrame, always_header: bool = False
    ) -> None:
        """Write the export rows of each file version (`file_id`, `path`, `updated_at`), overwriting earlier ones.

        A version with no rows produces a zero-byte file unless `always_header` is set.
        Modification times are rounded up to the millisecond.
        """
        file_ids_df = versions_df.select("file_id")
        matched_df = lookup_join(
            export_df, file_ids_df, ["file_id"], "left_semi", ["row_id"]
        )
        header_files_df = (
            file_ids_df if always_header else matched_df.select("file_id").distinct()
        )
        lines_df = union_by_name(
            matched_df.select("file_id", "row_id", _export_csv_record()),
            header_files_df.withColumn("record", lit(_HEADER)),
        )
        mtime_ms = greatest(lit(0), expr("(unix_micros(updated_at) + 999) DIV 1000"))
        paths_df = versions_df.select("file_id", "path", mtime_ms).toDF(
            "file", "path", "millis"
        )
        write_named_files(
            paths_df,
            lines_df.toDF("file", "place", "line"),
            self.root,
            estimate_sort_tasks(export_df),
        )

    def deliver_as_one(self, path: str, export_df: DataFrame) -> None:
        """Write all export rows to a single file, ordered by `row_id`.

        Each task sorts and writes one range partition. The part files are then concatenated after the header.
        """
        partitioned_df = export_df.select(
            "row_id", _export_csv_record()
        ).repartitionByRange(estimate_sort_tasks(export_df), "row_id")
        records_df = partitioned_df.sortWithinPartitions("row_id").select("record")
        with temporary_folder(self.spark, "incoming") as temp_dir:
            records_df.write.options(maxRecordsPerFile=0, compression="none").text(
                parts_dir := f"{temp_dir}/files"
            )
            part_files = files.glob(
                self.spark, f"{files.escape_glob(parts_dir)}/part-*"
            )
            part_files.sort(
                key=lambda part_file: int(part_file.rpartition("/")[2].split("-")[1])
            )
            files.write_marker(
                self.spark, header_file := f"{parts_dir}/header", f"{_HEADER}\n"
            )
            publish_file(
                self.spark, [self._join(header_file, part_files)], self.root, path
            )

    def _join(self, header_file: str, part_files: list[str]) -> str:
        """Concatenate the header and part files and return the resulting path.

        Falls back to a streaming copy if the file system does not support `concat`.
        """
        filesystem, header_path = files.locate(self.spark, header_file)
        part_paths = (
            files.locate(self.spark, part_file)[1] for part_file in part_files
        )
        if not (
            non_empty_paths := [
                path for path in part_paths if filesystem.getFileStatus(path).getLen()
            ]
        ):
            return header_file
        hadoop = self.spark._jvm.org.apache.hadoop
        source_paths = self.spark.sparkContext._gateway.new_array(
            hadoop.fs.Path, len(non_empty_paths)
        )
        for index, path in enumerate(non_empty_paths):
            source_paths[index] = path
        try:
            filesystem.concat(header_path, source_paths)
            return header_file
        except UnsupportedOperationException:
            with closing(
                filesystem.create(output_path := header_path.suffix("-joined"), False)
            ) as output_stream:
                for path in [header_path, *non_empty_paths]:
                    with closing(filesystem.open(path)) as input_stream:
                        input_stream.transferTo(output_stream)
            return output_path.toString()
