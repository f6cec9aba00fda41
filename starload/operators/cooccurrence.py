"""Exact co-occurrence counts over sets drawn from a vocabulary, such as skills or job boards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from starload.operators.joins import lookup_join
from starload.scratch import materialize_with_metrics


def count_cooccurrences(itemsets: DataFrame) -> DataFrame:
    """For each item pair `a` < `b`, count the sets `with_both`, `with_a` and `with_b`, and all non-empty `sets`.

    The `items` column must hold sorted arrays without duplicates. The input is never self-joined,
    and identical sets are aggregated before they are exploded, so the exploded size does not grow
    with the number of rows that share a set.
    """
    weighted = itemsets.groupBy("items").agg(count("*").alias("weight"))
    exploded = weighted.select("*", posexplode("items").alias("place", "a"))
    # Also pair each item with itself to get its individual count in the same pass.
    items_suffix = F.slice("items", col("place") + 1, size("items"))
    counts, metrics = materialize_with_metrics(
        exploded.withColumn("b", explode(items_suffix))
        .groupBy("a", "b")
        .agg(
            F.sum("weight").alias("with_both"),
            F.sum(when(expr("place = 0 AND a = b"), col("weight"))).alias(
                "sets_started"
            ),
        ),
        sets=zeroifnull(F.sum("sets_started")),
    )
    pair_counts = counts.filter("a != b").drop("sets_started")
    for side in "ab":
        item_counts = counts.filter("a = b").select(
            side, col("with_both").alias(f"with_{side}")
        )
        pair_counts = lookup_join(
            pair_counts, item_counts, [side], spread_by=["a", "b"]
        )
    return pair_counts.withColumn("sets", lit(metrics["sets"]).cast("bigint"))
