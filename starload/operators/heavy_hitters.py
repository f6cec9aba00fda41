"""Find the most frequent values of a column without shuffling all of its distinct values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    inline,
    row_number,
    spark_partition_id,
)

# Per-task sketches are merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 64


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return `field`, `value` and `rows` for the non-null strings that occur in at least `min_share` of the rows.

    Each task builds a frequent-items sketch per column (Misra and Gries, 1982). A two-level merge leaves
    at most `4 / min_share` candidates per column, including every heavy hitter. A second pass computes
    exact counts for those candidates only.
    """
    cells = df.unpivot([], list(columns), "field", "cell")
    top_k = round(4 / min_share)
    sketches = (
        cells.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field", "group")
        .agg(
            expr(f"approx_top_k(coalesce(cell, ''), {top_k}, {4 * top_k})").alias(
                "frequent"
            )
        )
    )
    estimates = (
        sketches.select("field", inline("frequent"))
        .groupBy("field", "item")
        .sum("count")
    )
    rank = row_number().over(
        Window.partitionBy("field").orderBy(desc("sum(count)"), "item")
    )
    candidates = (
        estimates.withColumn("rank", rank)
        .filter(col("rank") <= top_k)
        .selectExpr("field", "item AS cell")
    )
    counts = (
        cells.join(
            broadcast(candidates.withColumn("value", col("cell"))),
            ["field", "cell"],
            "left",
        )
        .groupBy("field", "value")
        .agg(count("*").alias("rows"))
    )
    # Non-candidates were counted under a null value, so each field's counts sum to the total row count.
    share = col("rows") / F.sum("rows").over(Window.partitionBy("field"))
    return (
        counts.withColumn("share", share)
        .filter(col("share") >= min_share)
        .dropna()
        .drop("share")
    )
