"""Zero-fill missing periods in a time series of counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_diff,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_dates(
    counts: DataFrame, key: str, date_col: str, step_days: int
) -> DataFrame:
    """Add zero-filled rows for the missing dates between each key's first and last date.

    `counts` has one row per key and date, so the date range bounds the size of each window partition.
    """
    next_date = lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    days_to_next = coalesce(date_diff(next_date, date_col), lit(1))
    value_cols = [name for name in counts.columns if name not in (key, date_col)]
    return (
        counts.withColumn("_days", days_to_next)
        .withColumn(
            "_offset", explode(sequence(lit(0), col("_days") - 1, lit(step_days)))
        )
        .select(
            key,
            date_add(date_col, "_offset").alias(date_col),
            *[
                when(col("_offset") == 0, col(name)).otherwise(0).alias(name)
                for name in value_cols
            ],
        )
    )
