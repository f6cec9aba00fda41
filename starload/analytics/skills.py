"""Skill demand, co-occurrence and frequent itemset reports."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size, sort_array

from starload.analytics.measures import average_pay, skill_set
from starload.functions.list_text import to_tag_text
from starload.functions.times import utc_month
from starload.operators.conform import prevent_filter_pushdown
from starload.operators.cooccurrence import count_cooccurrences
from starload.operators.shares import count_items
from starload.postings.dataset import read_table
from starload.scratch import materialize_with_metrics

MIN_SUPPORT_PERCENT = 1


def monthly_demand(facts: DataFrame) -> DataFrame:
    """Compute the posting count, share of postings with a skill list, and average salary per month and skill."""
    with_skills = facts.dropna(subset=["timestamp", "skills"]).withColumn(
        "month", utc_month(col("timestamp"))
    )
    counts = count_items(with_skills, ["month"], skill_set(), average_pay())
    return counts.selectExpr(
        "month", "item AS skill", "rows AS postings", "share", "avg_salary"
    )


def skill_lifts(facts: DataFrame) -> DataFrame:
    """Compute the lift of each pair of co-occurring skills."""
    return count_cooccurrences(facts.select(skill_set().alias("items"))).selectExpr(
        "a AS skill_a",
        "b AS skill_b",
        "with_both AS postings",
        "with_a AS postings_a",
        "with_b AS postings_b",
        "double(with_both) * sets / (double(with_a) * with_b) AS lift",
    )


def find_frequent_itemsets(
    facts: DataFrame, min_support_percent: float = MIN_SUPPORT_PERCENT
) -> DataFrame:
    """Find all skill sets contained in at least `min_support_percent` percent of the postings with skills."""
    baskets, metrics = materialize_with_metrics(
        prevent_filter_pushdown(
            facts.select(skill_set().alias("items")), "items"
        ).filter("size(items) > 0"),
        baskets=count("*"),
    )
    # Floating-point error can push support * count just above an integer, so lower minSupport and then filter exactly.
    itemsets = (
        FPGrowth(minSupport=min_support_percent / 100 * (1 - 1e-9))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(
        col("freq") * 100 >= min_support_percent * metrics["baskets"]
    ).select(
        to_tag_text(sort_array("items")).alias("skill_set"),
        size("items").alias("set_size"),
        col("freq").alias("postings"),
        (col("freq") / metrics["baskets"]).alias("support"),
    )


def skill_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly demand and average salary for each skill in a dataset's facts."""
    return monthly_demand(read_table(spark, data_dir, "fact_job"))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurring skill pairs in a dataset's facts."""
    return skill_lifts(read_table(spark, data_dir, "fact_job"))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill sets with at least 1% support among a dataset's facts with skills."""
    return find_frequent_itemsets(read_table(spark, data_dir, "fact_job"))
