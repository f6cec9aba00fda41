"""Write text files in bulk with exact names and modification times, which Spark's writers do not support."""

import os
import uuid
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, isnull, lit, split

from starload.operators.conform import union_by_name
from starload.scratch import temporary_folder
from starload.session import for_wide_rows
from starload.sources import files

# Sentinel that leaves a file's modification time as the time it was written.
USE_WRITE_TIME = -1
_BUFFER_BYTES = 1 << 18


def write_named_files(
    manifest_df: DataFrame, lines_df: DataFrame, root: str, num_tasks: int
) -> None:
    """Write one file per row of `manifest_df` (`file` key, `path` relative to `root`, optional mtime in `millis`).

    Each file contains the `line` values for its `file` key, ordered by `place` with nulls first. Files are
    published once complete, overwriting existing ones. On a mounted file system, executors do all the work.
    On other file systems, executors write the files and the driver renames them and sets their mtimes.
    """
    spark = manifest_df.sparkSession
    if unsafe_row := manifest_df.filter(
        array_contains(split("path", "/"), "..")
    ).first():
        raise ValueError(f"{unsafe_row.path} leads out of the landing folder.")
    manifest_df = manifest_df.select(
        "file",
        "path",
        "millis" if "millis" in manifest_df.columns else lit(USE_WRITE_TIME),
    )
    manifest_df = manifest_df.toDF("file", "path", "millis")
    lines_df = lines_df.select("file", "place", "line")
    files.make_folder(spark, root)
    if local_root := files.mounted_path(files.qualify_path(spark, root)):
        _write_files_on_executors(
            union_by_name(manifest_df, lines_df).repartition(num_tasks, "file"),
            local_root,
        )
        return
    sorted_df = (
        lines_df.repartition(num_tasks, "file")
        .sortWithinPartitions("file", "place")
        .drop("place")
    )
    with temporary_folder(spark, "incoming") as staging_dir:
        sorted_df.write.partitionBy("file").option("maxRecordsPerFile", 0).text(
            f"{staging_dir}/files"
        )
        for file_key, path, mtime_ms in manifest_df.toLocalIterator():
            publish_file(
                spark,
                files.glob(spark, f"{staging_dir}/files/file={file_key}/part-*"),
                root,
                path,
                mtime_ms,
            )


def _write_files_on_executors(df: DataFrame, root: str) -> None:
    """Write files, sorting each manifest row before its lines. Readers skip the hidden temp files, so retries are safe."""

    def write_partition(batches) -> Iterator:
        partition_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_numpy(False) for column in batch.columns))
        )
        for _, file_rows in groupby(partition_rows, lambda row: row[0]):
            _, path, mtime_ms, _ = next(file_rows)
            if path is None:
                continue
            target = os.path.normpath(f"{root}/{path}")
            os.makedirs(parent_dir := os.path.dirname(target), exist_ok=True)
            with open(
                temp_path := f"{parent_dir}/.{uuid.uuid4().hex}", "xb", _BUFFER_BYTES
            ) as output:
                output.writelines(row[3] + b"\n" for row in file_rows)
            if mtime_ms != USE_WRITE_TIME:
                os.utime(temp_path, ns=(int(mtime_ms) * 1_000_000,) * 2)
            os.replace(temp_path, target)
        return iter(())

    sorted_df = df.sortWithinPartitions("file", isnull("path"), "place")
    # NumPy would convert integer columns containing nulls to floats, losing precision.
    columns = "string(file)", "path", "zeroifnull(millis)", "binary(line)"
    with for_wide_rows(df.sparkSession):
        sorted_df.selectExpr(*columns).mapInArrow(
            write_partition, "path string"
        ).collect()


def publish_file(
    spark: SparkSession,
    staged_paths: list[str],
    root: str,
    path: str,
    mtime_ms: int = USE_WRITE_TIME,
) -> None:
    """Move a staged file to `path` under `root` and set its mtime. Create an empty file if none was staged."""
    if ".." in path.split("/"):
        raise ValueError(f"{path} leads out of the landing folder.")
    filesystem, target = files.locate(spark, f"{root}/{path}")
    filesystem.mkdirs(target.getParent())
    if not staged_paths:
        filesystem.create(target, True).close()
    elif not filesystem.rename(
        source := files.locate(spark, staged_paths[0])[1], target
    ):
        hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop.FileUtil.copy(
            filesystem, source, filesystem, target, False, True, filesystem.getConf()
        )
    filesystem.setTimes(target, mtime_ms, -1)
