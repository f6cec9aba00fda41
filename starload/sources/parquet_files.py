"""Increase parallelism for Parquet inputs with too few row groups."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starload.sources import files

# Below this uncompressed size, running light work in a single task is faster than shuffling.
MIN_REPARTITION_BYTES = 32 << 20


def _get_row_group_sizes(spark: SparkSession, location: str) -> list[int]:
    parquet = spark._jvm.org.apache.parquet.hadoop
    filesystem, path = files.locate(spark, unquote(location))
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(path, filesystem.getConf())
    )
    try:
        return [row_group.getTotalByteSize() for row_group in reader.getRowGroups()]
    finally:
        reader.close()


def ensure_parallelism(
    df: DataFrame, *partition_cols: str, min_bytes: int = 0
) -> DataFrame:
    """Repartition a Parquet-backed DataFrame across all cores if its scan would leave most of them idle.

    Each row group is read by a single task, regardless of size. Large tables have enough row groups and
    are not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    # Count in the JVM to avoid transferring a long file list to Python.
    if 2 * len(df._jdf.inputFiles()) > num_cores:
        return df
    row_group_sizes = [
        size
        for location in df.inputFiles()
        for size in _get_row_group_sizes(spark, location)
    ]
    return (
        df
        if 2 * len(row_group_sizes) > num_cores or sum(row_group_sizes) < min_bytes
        else df.repartition(num_cores, *partition_cols)
    )
