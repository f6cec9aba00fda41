"""Publish data for analysts and downstream systems."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starload.functions.times import utc_month
from starload.operators.dimensions import Members, attach_names
from starload.operators.validate import any_of
from starload.postings.dataset import read_members
from starload.postings.sandbox import Sandbox
from starload.postings.schema import DETAIL_FIELDS, STAGED
from starload.sources.csv_files import read_csv, overwrite_csv
from starload.sources.files import list_files
from starload.sources.tables import replace_output


def _month_filter(month: date) -> Column:
    """Match a month with a range filter on `timestamp`, which allows Parquet predicate pushdown."""
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    return (col("timestamp") >= start) & (
        col("timestamp") < (start + timedelta(31)).replace(day=1)
    )


def denormalize_postings(
    facts: DataFrame, members: Members, months: Sequence[date] | None = None
) -> DataFrame:
    """Replace the facts' dimension keys with names and add a `month` column, optionally filtering to `months`."""
    if months is not None:
        facts = facts.filter(any_of([lit(False), *map(_month_filter, months)]))
    attributes = [dimension.attribute for dimension in members]
    month = utc_month(col("timestamp")).alias("month")
    return attach_names(facts, members, ["job_id"]).select(
        "job_id", *attributes, *DETAIL_FIELDS, month
    )


def publish_wide(
    facts: DataFrame,
    members: Members,
    output_path: str,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Write denormalized facts partitioned by month and return the published table.

    Only the partitions being written are overwritten. Pass `months` to republish just those months.
    """
    wide_df = denormalize_postings(facts, members, months)
    writer = (
        wide_df.hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("month").parquet(output_path)
    return facts.sparkSession.read.schema(wide_df.schema).parquet(output_path)


def publish_csv(df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite a CSV output and return its file manifest for the downstream system."""
    overwrite_csv(df, output_path)
    return list_files(df.sparkSession, output_path, "*.csv")


def publish_wide_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a dataset's star schema as one denormalized table and read it back."""
    sandbox = Sandbox(spark, data_dir)
    return publish_wide(
        sandbox.read("fact_job"), read_members(spark, data_dir), sandbox.path("wide")
    )


def staged_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a dataset's staged rows as CSV files and read them back."""
    sandbox = Sandbox(spark, data_dir)
    manifest = publish_csv(sandbox.read("staged_postings"), sandbox.path("csv"))
    replace_output(manifest, sandbox.path("manifest"))
    return read_csv(spark, sandbox.path("csv"), STAGED)
