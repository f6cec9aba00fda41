"""Helpers for running this package's Python code on executors as Arrow UDFs."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's package root to the workers' PYTHONPATH so they can import it without installation."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def columns_except(df: DataFrame, without: tuple[str, ...] = ()) -> list[Column]:
    """Return all columns, with their names escaped, except those listed in lowercase in `without`."""
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in without
    ]


def annotate(
    df: DataFrame, func: Callable[[str], tuple], schema_ddl: str, text: str = "text"
) -> DataFrame:
    """Apply `func` to each row's full text and add the results as the columns declared in `schema_ddl`.

    Null text is treated as empty and invalid UTF-8 is decoded as U+FFFD. Existing columns with the output
    names are replaced. Only the text column is sent to Python workers, and no shuffle is needed.
    """
    add_package_to_worker_path(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def annotate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func((raw.as_py() or b"").decode(errors="replace")) for raw in texts],
            arrow_type,
        )

    # The generator blocks predicate pushdown, so a downstream filter cannot cause the UDF to run twice.
    annotations = inline(array(annotate_batch(col(text).cast("string").cast("binary"))))
    return df.select(*columns_except(df, without=tuple(schema.names)), annotations)
