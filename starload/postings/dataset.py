"""Read a dataset: a directory with one `NAME.parquet` per source or warehouse table."""

from pyspark.sql import DataFrame, SparkSession

from starload.operators.dimensions import Dimension, Members
from starload.postings import schema
from starload.sources.parquet_files import MIN_REPARTITION_BYTES, ensure_parallelism

TABLES = {
    "posting_export": schema.EXPORT,
    "landing_files": schema.FILE_VERSIONS,
    "search_responses": schema.RESPONSES,
    "posting_documents": schema.DOCUMENTS,
    "staged_postings": schema.STAGED,
    "posting_rejects": schema.REJECTS,
    "fact_job": schema.FACTS,
    **{
        dimension.table: schema.member_schema(dimension)
        for dimension in schema.DIMENSIONS
    },
}

# Minimum size in bytes at which to repartition tables that cost more to parse than to shuffle.
_REPARTITION_THRESHOLDS = {
    "search_responses": 0,
    **dict.fromkeys(
        ("posting_export", "posting_documents", "staged_postings"),
        MIN_REPARTITION_BYTES,
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps without a time zone are treated as UTC."""
    df = spark.read.schema(TABLES[table_name]).parquet(table_path(data_dir, table_name))
    return (
        ensure_parallelism(
            df, df.columns[0], min_bytes=_REPARTITION_THRESHOLDS[table_name]
        )
        if table_name in _REPARTITION_THRESHOLDS
        else df
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, name) for name in table_names]


def read_members(spark: SparkSession, data_dir: str, *dimensions: Dimension) -> Members:
    """Read the given dimension tables, or all four by default."""
    return {
        d: read_table(spark, data_dir, d.table) for d in dimensions or schema.DIMENSIONS
    }
