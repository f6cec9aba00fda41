"""Job market reports by location, employer and job board."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lag,
    lit,
    months_between,
    row_number,
    sort_array,
    try_divide,
    when,
)

from starload.analytics.measures import has_pay, is_remote, read_facts_with_names
from starload.functions.list_text import from_list_text
from starload.functions.numbers import is_finite
from starload.functions.times import utc_month, utc_week
from starload.operators.calendar import fill_missing_dates
from starload.operators.cooccurrence import count_cooccurrences
from starload.operators.dedup import aggregate_by
from starload.operators.shares import count_items
from starload.postings.schema import BOARD, COMPANY, STATE

TOP_EMPLOYERS = 10
VACANCY_KEY = ("company_id", "title", "city_id", "state_id")


def pay_by_state_and_board(postings: DataFrame) -> DataFrame:
    """Count postings and average their finite salaries per `state` and `via`."""
    salary = when(is_finite(col("salary")), col("salary"))
    return postings.groupBy("state", "via").agg(
        count("*").alias("postings"),
        count(salary).alias("with_salary"),
        avg(salary).alias("avg_salary"),
    )


def rank_employers(postings: DataFrame, top_n: int = TOP_EMPLOYERS) -> DataFrame:
    """Return each state's top employers by posting count, with their share of the state's postings."""
    counts = (
        postings.dropna(subset=["state", "company_name"])
        .groupBy("state", "company_name")
        .agg(count("*").alias("postings"))
    )
    totals = counts.groupBy("state").agg(F.sum("postings").alias("total"))
    # Filtering directly on the rank lets each task shuffle only its local top N rows per state.
    rank_window = Window.partitionBy("state").orderBy(desc("postings"), "company_name")
    top_employers = counts.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_n
    )
    share = col("postings") / col("total")
    return top_employers.join(totals, "state").select(
        "state", "rank", "company_name", "postings", share.alias("share")
    )


def weekly_volumes(postings: DataFrame) -> DataFrame:
    """Count postings per board and week, including empty weeks, with week-over-week change and a moving average."""
    counts = (
        postings.dropna(subset=["via", "timestamp"])
        .groupBy("via", utc_week(col("timestamp")).alias("week"))
        .agg(count("*").alias("postings"))
    )
    week_window = Window.partitionBy("via").orderBy("week")
    return fill_missing_dates(counts, "via", "week", step_days=7).withColumns(
        {
            "change": col("postings") - lag("postings").over(week_window),
            "avg_4_weeks": avg("postings").over(week_window.rowsBetween(-3, 0)),
        }
    )


def cube_postings(postings: DataFrame) -> DataFrame:
    """Build a cube over state, schedule type and month; `level` is the grouping id."""
    dimensions = ("state", "schedule_type", "month")
    pay = when(has_pay(), col("salary"))
    aggregates = {
        "facts": count("*"),
        "remote": count_if(is_remote()),
        "paid": count(pay),
        "pay": F.sum(pay),
    }
    return (
        postings.withColumn("month", utc_month(col("timestamp")))
        .groupBy(*dimensions, "company_id")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("facts").alias("postings"),
            count_distinct("company_id").alias("employers"),
            (F.sum("remote") / F.sum("facts")).alias("remote_share"),
            try_divide(F.sum("pay"), F.sum("paid")).alias("avg_salary"),
        )
        .select(
            "level", *dimensions, "postings", "employers", "remote_share", "avg_salary"
        )
    )


def cohort_retention(postings: DataFrame) -> DataFrame:
    """Compute monthly employer retention, with cohorts defined by the month of the first posting."""
    monthly_activity = (
        postings.dropna(subset=["company_name", "timestamp"])
        .groupBy("company_name", utc_month(col("timestamp")).alias("month"))
        .count()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("company_name"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_size = F.max("employers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_activity.groupBy("cohort_month", months_since)
        .agg(count("*").alias("employers"), F.sum("count").alias("postings"))
        .withColumn("retention", col("employers") / cohort_size)
    )


def count_tags(postings: DataFrame) -> DataFrame:
    """Count the benefit and condition tags in `extensions` per state, excluding the posting's age."""
    tags = array_except(from_list_text(col("extensions")), array(lit(""), "posted_at"))
    return count_items(postings, ["state"], tags).selectExpr(
        "state", "item AS tag", "rows AS postings", "share"
    )


def shared_vacancies(postings: DataFrame) -> DataFrame:
    """Compute the shared vacancy count and Jaccard similarity for each pair of boards."""
    boards = sort_array(collect_set("via")).alias("items")
    vacancies = aggregate_by(
        postings.dropna(subset=[*VACANCY_KEY, "via"]), VACANCY_KEY, boards
    )
    return count_cooccurrences(vacancies).selectExpr(
        "a AS via_a",
        "b AS via_b",
        "with_both AS shared",
        "with_a AS vacancies_a",
        "with_b AS vacancies_b",
        "with_both / (with_a + with_b - with_both) AS jaccard",
    )


def salary_by_state_and_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting count and average salary per state and job board in a dataset's star schema."""
    return pay_by_state_and_board(read_facts_with_names(spark, data_dir, STATE, BOARD))


def top_employers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten employers by posting count for each state in a dataset's star schema."""
    return rank_employers(read_facts_with_names(spark, data_dir, STATE, COMPANY))


def weekly_board_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly posting volume of each job board in a dataset's star schema."""
    return weekly_volumes(read_facts_with_names(spark, data_dir, BOARD))


def posting_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of a dataset's facts over state, schedule type and month."""
    return cube_postings(read_facts_with_names(spark, data_dir, STATE))


def employer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort retention for the employers in a dataset's star schema."""
    return cohort_retention(read_facts_with_names(spark, data_dir, COMPANY))


def extension_tags_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the benefit and condition tags per state in a dataset's star schema."""
    return count_tags(read_facts_with_names(spark, data_dir, STATE))


def board_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vacancy overlap between job boards in a dataset's star schema."""
    return shared_vacancies(read_facts_with_names(spark, data_dir, BOARD))
