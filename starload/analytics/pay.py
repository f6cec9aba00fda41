"""Salary percentiles, outlier detection and regression-adjusted pay effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, ln, lower, when

from starload.analytics.measures import has_pay, is_remote
from starload.functions.numbers import is_finite
from starload.operators.joins import lookup_join
from starload.operators.percentiles import exact_percentiles
from starload.operators.ridge import fit_effects
from starload.postings.dataset import read_table
from starload.scratch import materialize

MIN_SALARIES_FOR_MEDIAN = 5
OUTLIER_FACTOR = 3
EFFECT_PENALTY = 10.0
EFFECT_TOLERANCE = 9e-4


def pay_bands(facts: DataFrame) -> DataFrame:
    """Compute exact salary percentiles per lowercased title, separately for remote and on-site postings."""
    salaries = facts.filter(isnotnull("title") & has_pay()).select(
        lower("title").alias("title"), is_remote().alias("remote"), "salary"
    )
    bands = exact_percentiles(
        salaries, ["title", "remote"], "salary", {"p10": 0.1, "median": 0.5, "p90": 0.9}
    )
    return bands.withColumnRenamed("group_size", "postings")


def flag_outliers(facts: DataFrame) -> DataFrame:
    """Return each finite salary with its title's median and an outlier label in `verdict`."""
    salaries = facts.filter(isnotnull("title") & is_finite(col("salary"))).select(
        "job_id", lower("title").alias("title"), "salary"
    )
    medians = exact_percentiles(
        salaries.filter(has_pay()), ["title"], "salary", {"median_salary": 0.5}
    )
    reliable_medians = materialize(
        medians.filter(col("group_size") >= MIN_SALARIES_FOR_MEDIAN).drop("group_size")
    )
    salary = col("salary")
    median = col("median_salary")
    outlier_label = (
        when(median.isNull(), "unknown")
        .when(salary > median * OUTLIER_FACTOR, "high")
        .when(salary * OUTLIER_FACTOR < median, "low")
        .otherwise("usual")
    )
    return lookup_join(
        salaries, reliable_medians, ["title"], spread_by=["job_id"]
    ).withColumn("verdict", outlier_label)


def fit_pay_multipliers(facts: DataFrame) -> DataFrame:
    """Fit a pay multiplier for each employer, title and state, controlling for the other two factors.

    The ridge penalty shrinks levels with few postings towards a multiplier of 1.
    """
    salaries = facts.filter(has_pay()).selectExpr(
        "company_id AS company", "title", "state_id AS state", "salary"
    )
    effects = fit_effects(
        salaries.dropna(),
        ["company", "title", "state"],
        ln("salary"),
        EFFECT_PENALTY,
        EFFECT_TOLERANCE,
    )
    return effects.selectExpr(
        "factor", "level", "rows AS postings", "exp(effect) AS multiplier"
    )


def salary_percentiles_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary percentiles by title for a dataset's facts."""
    return pay_bands(read_table(spark, data_dir, "fact_job"))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's salaries, flagging outliers relative to the median for their title."""
    return flag_outliers(read_table(spark, data_dir, "fact_job"))


def adjusted_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of employer, title and state on pay in a dataset's facts."""
    return fit_pay_multipliers(read_table(spark, data_dir, "fact_job"))
