"""Tests for physical plan properties that affect scalability."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import lit

from starload.analytics.market import salary_by_state_and_board
from starload.operators.dimensions import resolve_names
from starload.operators.heavy_hitters import find_heavy_hitters
from starload.operators.joins import filter_new_keys, lookup_join, filter_matching_keys
from starload.operators.sizing import sample_rows, materialize_if_large
from starload.plans.publishing import publish_wide, denormalize_postings
from starload.postings.dataset import read_members, read_table, read_tables
from starload.postings.feed import flatten
from starload.postings.schema import COMPANY, REQUIRED_FIELDS
from starload.postings.staging import validate_export_rows
from starload.quality.export import profile_columns
from starload.scratch import materialize
from tests.helpers import parametrize_datasets, collect_rows, session_settings

# The JVM does not JIT-compile methods above this size, and interpreting them is several times slower.
JIT_METHOD_LIMIT = 8000

pytestmark = parametrize_datasets("sf0.1")


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df, mode="formatted"):
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_filter_does_not_duplicate_json_parsing(spark, data_dir, explain):
    complete_df = flatten(read_table(spark, data_dir, "posting_documents")).dropna(
        subset=REQUIRED_FIELDS
    )
    assert explain(complete_df).count("parseJson") == 1


def test_state_and_board_report_prunes_fact_columns(spark, data_dir, explain):
    plan = explain(salary_by_state_and_board(spark, data_dir))
    assert "ReadSchema: struct<via_id:string,state_id:string,salary:double>" in plan
    assert "SortMergeJoin" not in plan


def test_small_batch_does_not_shuffle_large_table(spark, data_dir, explain):
    facts_df = read_table(spark, data_dir, "fact_job")
    batch_df = (
        facts_df.limit(5).select("job_id").union(spark.range(1).select(lit("new")))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20kb"}):
        new_df = filter_new_keys(batch_df, facts_df, "job_id")
        matched_df = filter_matching_keys(facts_df, batch_df, "job_id")
        assert "hashpartitioning" not in explain(new_df)
        assert "BroadcastHashJoin LeftSemi" in explain(matched_df)
        assert (collect_rows(new_df), matched_df.count()) == ([{"job_id": "new"}], 5)


@pytest.mark.parametrize(
    ("threshold", "join"),
    [
        ("10mb", "BroadcastHashJoin"),
        ("50kb", "ShuffledHashJoin"),
        ("1kb", "SortMergeJoin"),
    ],
)
def test_lookup_size_determines_join_strategy(
    spark, data_dir, explain, threshold, join
):
    facts_df, companies_df = read_tables(spark, data_dir, "fact_job", "dim_company")
    companies_df = companies_df.distinct().withColumnRenamed("id", "company_id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(
            facts_df, companies_df, ["company_id"], "inner", spread_by=["job_id"]
        )
        assert f"{join} Inner" in explain(joined_df)
        assert joined_df.count() == facts_df.join(companies_df, "company_id").count()


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_join_reuses_materialized_lookup_and_shuffles_each_side_once(
    spark, data_dir, explain
):
    facts_df, companies_df = read_tables(spark, data_dir, "fact_job", "dim_company")
    lookup_df = materialize(companies_df.distinct())
    joined_df = lookup_join(
        facts_df,
        lookup_df.withColumnRenamed("id", "company_id"),
        ["company_id"],
        spread_by=["job_id"],
    )
    assert set(lookup_df.inputFiles()) < set(joined_df.inputFiles())
    assert explain(joined_df, "simple").count("Exchange hashpartitioning") == 2
    assert set(lookup_df.inputFiles()).isdisjoint(
        materialize_if_large(lookup_df.filter("id > 'f'")).inputFiles()
    )


def test_small_batch_shuffles_only_matching_dimension_members(spark, data_dir, explain):
    members = read_members(spark, data_dir, COMPANY)
    plan = explain(resolve_names(members[COMPANY].limit(3), members), "simple")
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(
        r"(?s)Exchange hashpartitioning.*BroadcastHashJoin[^\n]*LeftSemi.*dim_company",
        plan,
    )


def test_sample_rows_does_not_sort(spark, data_dir, explain):
    sample_df = sample_rows(
        read_table(spark, data_dir, "fact_job").select("job_id", "title")
    )
    assert "Sort" not in explain(sample_df) and sample_df.count() == 64


def test_publishing_pushes_down_time_filter_and_writes_one_file_per_month(
    spark, data_dir, explain, tmp_path
):
    facts_df = read_table(spark, data_dir, "fact_job")
    members = read_members(spark, data_dir)
    assert "GreaterThanOrEqual(timestamp,2023-03-01" in explain(
        denormalize_postings(facts_df, members, [date(2023, 3, 1)])
    )
    published_df = publish_wide(facts_df.repartition(20), members, str(tmp_path))
    assert (
        len(published_df.inputFiles())
        == published_df.select("month").distinct().count()
    )


def test_column_profiling_does_not_shuffle_raw_values(spark, data_dir, explain):
    plan = explain(profile_columns(read_table(spark, data_dir, "posting_export")))
    assert "sha2" in plan and not re.search(r"hashpartitioning\([^)]*cell#", plan)


def test_find_heavy_hitters_preserves_scan_parallelism(spark, data_dir, explain):
    plan = explain(
        find_heavy_hitters(read_table(spark, data_dir, "fact_job"), ["title"], 0.01)
    )
    assert "Coalesce" not in plan and "SinglePartition" not in plan
