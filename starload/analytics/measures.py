"""Measure definitions shared by all reports and models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, when

from starload.functions.list_text import from_tag_text
from starload.functions.numbers import is_positive
from starload.operators.dimensions import Dimension, attach_names
from starload.postings.dataset import read_members, read_table


def read_facts_with_names(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> DataFrame:
    """Read a dataset's fact table and join the member names of the given dimensions."""
    facts = read_table(spark, data_dir, "fact_job")
    return attach_names(facts, read_members(spark, data_dir, *dimensions), ["job_id"])


def has_pay() -> Column:
    """Check whether the salary is a valid amount; the export uses 0 and -1 as placeholders."""
    return is_positive(col("salary"))


def average_pay() -> Column:
    """Return the mean of the valid salaries."""
    return avg(when(has_pay(), col("salary"))).alias("avg_salary")


def is_remote() -> Column:
    """Check whether the posting's work-from-home flag is set."""
    return col("wfh").eqNullSafe("True")


def skill_set() -> Column:
    """Return a posting's distinct skills as a sorted array, or null if it has no skill list."""
    return from_tag_text(col("skills"))
