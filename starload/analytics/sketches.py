"""Approximate reports built on small, mergeable sketches, for when exact results would need a full shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from starload.analytics.measures import has_pay, read_facts_with_names
from starload.functions.times import utc_month
from starload.operators.bloom import build_bloom_filter, probe_bloom_filter
from starload.operators.heavy_hitters import find_heavy_hitters
from starload.postings.dataset import read_table
from starload.postings.export import select_clean_fields, select_typed_fields
from starload.postings.sandbox import Sandbox
from starload.postings.schema import STATE
from starload.sources.tables import replace_output

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (10, 25, 50, 75, 90)
HEAVY_HITTER_MIN_SHARE = 0.005
HEAVY_HITTER_COLUMNS = ("job_id", "company_name", "location", "via")

_DISTINCT_COUNT_COLUMNS = {"postings": "job_id", "employers": "company_name"}


def build_board_sketches(export: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of postings and employers per board and month."""
    sketches = [
        hll_sketch_agg(field, HLL_PRECISION).alias(name)
        for name, field in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return (
        select_typed_fields(
            export, "via", "timestamp", *_DISTINCT_COUNT_COLUMNS.values()
        )
        .dropna(subset=["via", "timestamp"])
        .groupBy("via", utc_month(col("timestamp")).alias("month"))
        .agg(count("*").alias("row_count"), *sketches)
    )


def estimate_board_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from `build_board_sketches` output, adding a total per board with a null month."""
    board_totals = sketches.groupBy("via").agg(
        F.sum("row_count").alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS],
    )
    all_sketches = sketches.unionByName(board_totals, allowMissingColumns=True)
    return all_sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in _DISTINCT_COUNT_COLUMNS}
    )


def estimate_pay_quantiles(postings: DataFrame) -> DataFrame:
    """Return approximate salary percentiles per state and `percent`. Each value is an observed salary."""
    quantiles = percentile_approx(
        "salary", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(PERCENTILES)), "quantiles")
    ).alias("percent", "salary")
    return (
        postings.filter(has_pay())
        .groupBy("state")
        .agg(count("*").alias("postings"), quantiles.alias("quantiles"))
        .select("state", "postings", exploded_quantiles)
        .select("state", "percent", "postings", "salary")
    )


def flag_maybe_loaded_ids(export: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Probe the Bloom filter for each distinct export id; only ids flagged `maybe_loaded` need an exact check."""
    ids = select_clean_fields(export, "job_id").select("job_id").distinct().dropna()
    return probe_bloom_filter(ids, "job_id", bloom_filter, "maybe_loaded")


def approx_distinct_by_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches of a dataset's export and estimate distinct postings and employers per board."""
    sandbox = Sandbox(spark, data_dir)
    return estimate_board_distinct_counts(
        replace_output(
            build_board_sketches(sandbox.read("posting_export")),
            sandbox.path("sketches"),
        )
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quantiles for each state in a dataset's star schema."""
    return estimate_pay_quantiles(read_facts_with_names(spark, data_dir, STATE))


def approx_heavy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: ids, employers, locations and boards in at least 0.5% of a dataset's export rows."""
    cleaned = select_clean_fields(
        read_table(spark, data_dir, "posting_export"), *HEAVY_HITTER_COLUMNS
    )
    return find_heavy_hitters(
        cleaned, HEAVY_HITTER_COLUMNS, HEAVY_HITTER_MIN_SHARE
    ).withColumnRenamed("rows", "estimated_rows")


def loaded_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of a dataset's loaded ids and return the probe result for each export id."""
    sandbox = Sandbox(spark, data_dir)
    bloom_filter = replace_output(
        build_bloom_filter(sandbox.read("fact_job"), "job_id"),
        sandbox.path("loaded_ids"),
    )
    return flag_maybe_loaded_ids(sandbox.read("posting_export"), bloom_filter)
