"""Star schema integrity checks for orphan foreign keys and dimension members with ambiguous ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull, lit, zeroifnull

from starload.functions.ids import mint_id
from starload.operators.conform import union_by_name
from starload.operators.dimensions import Members, stack_keys, stack_members
from starload.postings.dataset import read_members, read_table


def find_orphan_keys(facts: DataFrame, members: Members) -> DataFrame:
    """Return each null or unmatched foreign key, with its fact count and first and last timestamps."""
    fact_keys = (
        stack_keys(facts, members, "timestamp")
        .groupBy("dimension", "id")
        .agg(
            count("*").alias("facts"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    dimension_keys = stack_members(members).select("dimension", "id").distinct()
    return fact_keys.join(dimension_keys, ["dimension", "id"], "left_anti")


def audit_dimensions(facts: DataFrame, members: Members) -> DataFrame:
    """Count each dimension's rows, members, names with multiple ids, unused members and ids not derived from names."""
    fact_keys = stack_keys(facts, members).distinct().withColumn("used", lit(True))
    counts_by_name = (
        stack_members(members)
        .groupBy("dimension", "id", "name")
        .count()
        .join(fact_keys, ["dimension", "id"], "left")
        .groupBy("dimension", "name")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("members"),
            (count("*") > 1).cast("bigint").alias("ambiguous_names"),
            count_if(isnull("used")).alias("unused_members"),
            count_if(col("id") != mint_id(col("name"))).alias("foreign_ids"),
        )
    )
    dimension_names = explode(lit([dimension.name for dimension in members])).alias(
        "dimension"
    )
    placeholder_rows = facts.sparkSession.range(1).select(dimension_names)
    totals = [
        zeroifnull(F.sum(metric)).alias(metric) for metric in counts_by_name.columns[2:]
    ]
    return (
        union_by_name(counts_by_name, placeholder_rows)
        .groupBy("dimension")
        .agg(*totals)
    )


def dangling_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in a dataset's fact table that have no matching dimension row."""
    return find_orphan_keys(
        read_table(spark, data_dir, "fact_job"), read_members(spark, data_dir)
    )


def dimension_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a dataset's four dimension tables."""
    return audit_dimensions(
        read_table(spark, data_dir, "fact_job"), read_members(spark, data_dir)
    )
