"""Read and write JSON Lines files with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starload.sources.files import FAST_GZIP

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Gzip is not splittable, so file size determines the size of a read task.
_COMPRESSED_WRITE_OPTIONS = {**FAST_GZIP, "maxRecordsPerFile": 5_000}


def append_json(rows: DataFrame, output_dir: str, compressed: bool = False) -> None:
    """Append rows to a directory as JSON Lines, writing nulls explicitly."""
    options = _JSON_OPTIONS | (_COMPRESSED_WRITE_OPTIONS if compressed else {})
    rows.write.mode("append").options(**options, ignoreNullFields=False).json(
        output_dir
    )


def read_json(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read JSON Lines files, failing on any record that does not match the schema."""
    return (
        spark.read.schema(schema).options(timeZone="UTC", mode="FAILFAST").json(paths)
    )


def watch_json(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream JSON Lines files arriving in a directory, oldest first."""
    reader = spark.readStream.schema(schema).options(timeZone="UTC", mode="FAILFAST")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(directory)
