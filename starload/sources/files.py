"""File listings and marker files on any Hadoop-compatible file system."""

import os
import re
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from starload.session import target_parallelism, set_conf_if_unset

FILES_PER_BATCH = 10_000
# Writer options for text files that are read soon after they are written.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "THREE"}
# Above this many paths, transferring one joined string is cheaper than one JVM call per path.
_MAX_INDIVIDUAL_LOOKUPS = 8
_LISTING_COLUMNS = ("path", "length AS size_bytes", "modificationTime AS updated_at")


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism so that a reader given many paths does not launch one task per path."""
    set_conf_if_unset(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        target_parallelism(spark),
    )


def load(reader: DataFrameReader, paths: str | list[str]) -> DataFrame:
    """Load like `reader.load`, but send long path lists to the JVM in one call instead of one per path."""
    if isinstance(paths, str) or len(paths) <= _MAX_INDIVIDUAL_LOOKUPS:
        return reader.load(paths)
    separator = getattr(reader._spark._jvm, "java.util.regex.Pattern").compile("\0")
    return DataFrame(
        reader._jreader.load(separator.split("\0".join(paths), -1)), reader._spark
    )


def read_whole_files(
    spark: SparkSession, paths: str | list[str], pattern: str = "*"
) -> DataFrame:
    """Recursively read non-empty files as rows of `path`, `size_bytes`, `updated_at` and `content`.

    No file is opened unless `content` is used.
    """
    limit_listing_parallelism(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(paths).selectExpr(*_LISTING_COLUMNS, "content")


def decode_location(location: Column) -> Column:
    """Decode a URL-encoded location to the path format used in file listings."""
    return regexp_replace(
        url_decode(replace(location, lit("+"), lit("%2B"))), r"\A([^:/]+:)///", "$1/"
    )


def _to_scala_seq(spark: SparkSession, jvm_array):
    return spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(jvm_array)


def _get_modification_time_ms(spark: SparkSession, location: str) -> int:
    if local_path := mounted_path(location):
        return os.stat(local_path).st_mtime_ns // 1_000_000
    filesystem, path = locate(spark, location)
    return filesystem.getFileStatus(path).getModificationTime()


def _find_empty_files(scan_df: DataFrame) -> list[tuple]:
    """Return the path and modification time in milliseconds of each input file that yields no rows."""
    spark = scan_df.sparkSession
    dataset_args = (
        _to_scala_seq(spark, scan_df._jdf.inputFiles()),
        spark._jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    all_paths_df = DataFrame(
        spark._jsparkSession.createDataset(*dataset_args).toDF(), spark
    ).select(decode_location(col("value")))
    empty_files = all_paths_df.subtract(scan_df.select("path")).collect()
    return [
        (location, _get_modification_time_ms(spark, location))
        for (location,) in empty_files
    ]


def list_files(
    spark: SparkSession,
    directory: str,
    pattern: str = "*",
    since: datetime | None = None,
) -> DataFrame:
    """Recursively list `path`, `size_bytes` and `updated_at` of files, including empty ones, without opening them."""
    listing_df = (
        read_whole_files(spark, directory, pattern)
        .drop("content")
        .coalesce(target_parallelism(spark))
    )
    if empty_files := _find_empty_files(listing_df):
        empty_files_df = spark.createDataFrame(
            empty_files, "path string, millis bigint"
        )
        listing_df = listing_df.union(
            empty_files_df.selectExpr("path", "0L", "timestamp_millis(millis)")
        )
    return listing_df.filter(col("updated_at") > as_utc(since)) if since else listing_df


def watch_files(
    spark: SparkSession, directory: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a listing of non-empty files arriving under a directory, oldest first and regardless of age."""
    limit_listing_parallelism(spark)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .options(**options)
        .load(directory)
        .selectExpr(*_LISTING_COLUMNS)
    )


def collect_reader_paths(listing_df: DataFrame) -> list[str]:
    """Collect a listing's paths to the driver and glob-escape them, since readers need paths as a list."""
    return [
        escape_glob(path) for (path,) in listing_df.select("path").dropna().collect()
    ]


def as_utc(timestamp: datetime) -> datetime:
    """Interpret a naive datetime as UTC, leaving timezone-aware values unchanged."""
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def locate(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    # Dotted attribute access would trigger a failed JVM class lookup for each package name.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    filesystem, path = locate(spark, location)
    return filesystem.makeQualified(path).toString()


def mounted_path(location: str) -> str | None:
    """Return the OS path for a location from `qualify_path`, or None if it is only accessible through Hadoop."""
    return location.removeprefix("file:") if re.match("file:/(?!/)", location) else None


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = locate(spark, pattern)
    statuses = filesystem.globStatus(path) or []
    if len(statuses) <= _MAX_INDIVIDUAL_LOOKUPS:
        return sorted(status.getPath().toString() for status in statuses)
    matches = _to_scala_seq(
        spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return sorted(matches.mkString("\0").split("\0"))


def escape_glob(location: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    filesystem, path = locate(spark, location)
    filesystem.mkdirs(path)


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a marker file, failing if it already exists."""
    filesystem, path = locate(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the contents of a file created by `write_marker`."""
    filesystem, path = locate(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
