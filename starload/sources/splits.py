"""Write accepted and rejected rows in a single pass over the input."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from starload.session import DEFAULT_SETTINGS, set_conf_if_unset
from starload.sources import files

KEPT_PARTITION = "kept=true"
_SPLIT_PARTITIONS = (KEPT_PARTITION, "kept=false")
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Tables contain long strings, which Zstandard compresses much better than Spark's default codec.
TABLE_CODEC = "zstd"


class Split(NamedTuple):
    """Accepted and rejected rows. Each input row appears in exactly one of the two DataFrames."""

    kept: DataFrame
    set_aside: DataFrame


def write_split(rows: DataFrame, keep: Column, output_dir: str) -> Split:
    """Write rows as Parquet to a new directory, partitioned by `keep`, and read both partitions back.

    Two filters would parse the input twice or require caching all of it. Concurrent writers let each task keep
    a file open per output partition; otherwise Spark would first sort all rows by the partition column.
    """
    set_conf_if_unset(
        rows.sparkSession,
        _MAX_CONCURRENT_WRITERS_KEY,
        DEFAULT_SETTINGS[_MAX_CONCURRENT_WRITERS_KEY],
    )
    rows.withColumn("kept", keep.eqNullSafe(True)).write.partitionBy("kept").parquet(
        output_dir, compression=TABLE_CODEC
    )
    for partition in _SPLIT_PARTITIONS:
        files.make_folder(rows.sparkSession, f"{output_dir}/{partition}")
    return read_split(rows.sparkSession, output_dir, rows.schema)


def read_split(spark: SparkSession, directory: str, schema: StructType) -> Split:
    """Read both partitions written by `write_split`."""
    return Split(
        *(
            spark.read.schema(schema).parquet(f"{directory}/{partition}")
            for partition in _SPLIT_PARTITIONS
        )
    )
