"""Validity, completeness and timeliness checks on the CSV export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    length,
    lit,
    octet_length,
    size,
    split,
    when,
    zeroifnull,
)

from starload.functions.ids import fingerprint
from starload.functions.numbers import is_positive, parse_number
from starload.functions.text import is_null_token, strip_whitespace
from starload.functions.times import hours_between, utc_week
from starload.operators.joins import lookup_join
from starload.operators.percentiles import percentile_of, rank_values
from starload.operators.validate import any_of
from starload.postings.dataset import read_table, read_tables
from starload.postings.export import (
    rename_export_columns,
    select_clean_fields,
    select_typed_fields,
)
from starload.postings.schema import DELIVERY_IDS, REQUIRED_FIELDS
from starload.sources.parquet_files import ensure_parallelism

LATE_AFTER_HOURS = 168
# Paid periods in a year of full-time work.
PERIODS_PER_YEAR = {
    "an hour": 2080,
    "a day": 260,
    "a week": 52,
    "a month": 12,
    "a year": 1,
}
MAX_CONVERSION_ERROR = 1.5
_FINGERPRINT_BYTES = 32
_CELL_KINDS = ("null", "token", "blank", "padded", "plain")


def _cells(
    df: DataFrame, id_columns: list[str], value_columns: list[str], variable_column: str
) -> DataFrame:
    return df.unpivot(id_columns, value_columns, variable_column, "cell")


def _cell_kind() -> Column:
    """Classify the `cell` column as the first matching kind in `_CELL_KINDS`."""
    cell = col("cell")
    return (
        when(cell.isNull(), "null")
        .when(is_null_token(cell), "token")
        .when(strip_whitespace(cell) == cell, "plain")
        .when(is_null_token(strip_whitespace(cell)), "blank")
        .otherwise("padded")
    )


def profile_columns(export: DataFrame) -> DataFrame:
    """Return the cell counts by kind, exact distinct count and maximum length of each raw column.

    Values at least as long as their fingerprint are hashed to reduce shuffle size.
    """
    columns = [name for name in export.columns if name not in DELIVERY_IDS]
    value = when(
        octet_length("cell") >= _FINGERPRINT_BYTES, fingerprint("cell")
    ).otherwise(expr("binary(cell)"))
    group_keys = (
        value.alias("value"),
        _cell_kind().alias("kind"),
        length("cell").alias("length"),
    )
    value_counts = (
        _cells(export, [], columns, "column_name")
        .groupBy("column_name", *group_keys)
        .count()
    )
    placeholder_rows = export.sparkSession.range(1).select(
        explode(lit(columns)).alias("column_name")
    )
    kind_counts = [
        zeroifnull(F.sum(when(col("kind") == kind, col("count")))).alias(
            f"{kind}_cells"
        )
        for kind in _CELL_KINDS
    ]
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *kind_counts,
            count("value").alias("distinct_values"),
            F.max("length").alias("max_length"),
        )
    )


def missing_fields_by_week(export: DataFrame, file_versions: DataFrame) -> DataFrame:
    """Count missing (rejected) and blank (accepted) values per delivery week and required field."""
    counts_by_file = (
        _cells(
            rename_export_columns(export), ["file_id"], list(REQUIRED_FIELDS), "field"
        )
        .withColumn("kind", _cell_kind())
        .groupBy("file_id", "field")
        .agg(
            count("*").alias("row_count"),
            count_if(col("kind").isin("null", "token")).alias("missing"),
            count_if(col("kind") == "blank").alias("blank"),
        )
    )
    return (
        counts_by_file.join(file_versions, "file_id", "left")
        .groupBy(utc_week(col("updated_at")).alias("week"), "field")
        .agg(
            *[
                F.sum(metric).alias(metric)
                for metric in ("row_count", "missing", "blank")
            ]
        )
        .withColumn("missing_share", col("missing") / col("row_count"))
    )


def find_nonstandard_locations(export: DataFrame) -> DataFrame:
    """Return locations not in `City, State` format, with their `shape`, row count and posting count."""
    parts = split("location", ", ")
    shape = (
        when(size(parts) > 2, "extra_pieces")
        .when(size(parts) == 1, "one_piece")
        .when(array_contains(parts, ""), "empty_piece")
        .when(get(parts, 1).contains("("), "state_suffix")
    )
    return (
        select_clean_fields(export, "job_id", "location")
        .withColumn("shape", shape)
        .filter(isnotnull("shape"))
        .groupBy("location", "shape")
        .agg(count("*").alias("row_count"), count_distinct("job_id").alias("postings"))
    )


def compute_arrival_lags(export: DataFrame, file_versions: DataFrame) -> DataFrame:
    """Compute exact lag statistics per delivery week, in hours from event time to file arrival."""
    arrivals = file_versions.select("file_id", "updated_at")
    rows = lookup_join(
        select_typed_fields(export, "timestamp"),
        arrivals,
        ["file_id"],
        "inner",
        ["row_id"],
    )
    lags = rows.select(
        utc_week(col("updated_at")).alias("week"),
        hours_between(col("timestamp"), col("updated_at")).alias("hours"),
    )
    late_count = when(col("hours") > LATE_AFTER_HOURS, col("copies")).otherwise(0)
    return (
        rank_values(lags.filter(isnotnull("hours")), ["week"], "hours")
        .groupBy("week")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(late_count).alias("late_rows"),
            percentile_of("hours", 0.5).alias("median_hours"),
            percentile_of("hours", 0.95).alias("p95_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def find_misconverted_salaries(export: DataFrame) -> DataFrame:
    """Return rows whose annual salary is inconsistent with the quoted pay, which the load ignores.

    `kind` is `placeholder` for a salary of 0 or less, `wrong_period` if it matches the quoted pay
    under a different pay period, and `mismatch` otherwise.
    """
    periods = coalesce(
        *[
            when(col("salary_type") == period, n)
            for period, n in PERIODS_PER_YEAR.items()
        ]
    )
    salary = col("salary")
    expected = col("expected_salary")

    def is_within_tolerance(amount: Column) -> Column:
        return (salary <= amount * MAX_CONVERSION_ERROR) & (
            salary * MAX_CONVERSION_ERROR >= amount
        )

    matches_any_period = any_of(
        is_within_tolerance(col("quoted") * n) for n in PERIODS_PER_YEAR.values()
    )
    kind = (
        when(salary <= 0, "placeholder")
        .when(matches_any_period, "wrong_period")
        .otherwise("mismatch")
    )
    return (
        select_typed_fields(export, "job_id", "salary_type", "salary_avg", "salary")
        .select(
            "row_id",
            "job_id",
            "salary_type",
            parse_number(col("salary_avg")).alias("quoted"),
            "salary",
        )
        .withColumn("expected_salary", col("quoted") * periods)
        .filter(is_positive(expected) & ~is_within_tolerance(expected))
        .withColumn("kind", kind)
    )


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of a dataset's export."""
    return profile_columns(
        ensure_parallelism(read_table(spark, data_dir, "posting_export"), "row_id")
    )


def reject_reasons_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing required fields in a dataset's export by week."""
    return missing_fields_by_week(
        *read_tables(spark, data_dir, "posting_export", "landing_files")
    )


def location_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations in a dataset's export that do not split cleanly into city and state."""
    return find_nonstandard_locations(read_table(spark, data_dir, "posting_export"))


def arrival_lag_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by week how long a dataset's postings took to arrive in an export file."""
    return compute_arrival_lags(
        *read_tables(spark, data_dir, "posting_export", "landing_files")
    )


def pay_conversion_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of a dataset's export whose salary is inconsistent with their quoted pay."""
    return find_misconverted_salaries(read_table(spark, data_dir, "posting_export"))
