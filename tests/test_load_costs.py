"""Tests for load shuffle, sort and write costs when IDs exceed the broadcast threshold. All test data is synthetic."""

import random

import pytest

from starload.operators.places import filter_by_row_positions, with_row_positions
from starload.plans.daily import load_deliveries
from starload.plans.retraction import retract_files
from starload.postings.schema import EXPORT
from starload.postings.warehouse import Warehouse
from starload.scratch import materialize
from starload.sources.splits import write_split
from tests.costs import measured
from tests.helpers import BASE_POSTING, create_df, session_settings

ROWS, TEXT_BYTES = 1200, 8000
TOTAL_TEXT_BYTES = ROWS * TEXT_BYTES


@pytest.fixture(scope="module")
def postings():
    """Return two rows per job ID, each with a long, poorly compressible description."""
    rng = random.Random(1)
    job_ids = [rng.randbytes(64).hex() for _ in range(ROWS // 2)] * 2
    rows = (
        {"raw_job_id": job_id, "raw_description": rng.randbytes(TEXT_BYTES // 2).hex()}
        for job_id in job_ids
    )
    return [
        BASE_POSTING | row | {"row_id": n, "file_id": n // 50}
        for n, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def export(spark, postings):
    return materialize(create_df(spark, postings, EXPORT))


@pytest.fixture
def warehouse(spark, tmp_path):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20kb"}):
        yield Warehouse(spark, str(tmp_path)).create()


def get_descriptions_by_job_id(postings):
    return {row["raw_job_id"]: row["raw_description"] for row in postings}


def test_load_does_not_shuffle_descriptions(spark, postings, export, warehouse):
    with measured(spark) as metrics:
        load_deliveries(export, None, warehouse)
    assert dict(
        warehouse.facts.read().select("job_id", "description").collect()
    ) == get_descriptions_by_job_id(postings[: ROWS // 2])
    assert 0 < metrics["shuffled"] < TOTAL_TEXT_BYTES / 5


def test_row_positions_are_unique(spark):
    stored_df = materialize(spark.range(0, 200, 1, 2))
    for df in (
        stored_df,
        spark.range(200),
        stored_df.filter("id < 100").selectExpr("explode(array(id, id + 100)) AS id"),
    ):
        indexed_df = with_row_positions(df)
        matched_df, unmatched_df = (
            filter_by_row_positions(indexed_df, indexed_df.filter("id % 3 = 0"), how)
            for how in ("left_semi", "left_anti")
        )
        assert sorted(matched_df.collect()) == [(n,) for n in range(0, 200, 3)]
        assert sorted(unmatched_df.collect()) == [(n,) for n in range(200) if n % 3]


def test_write_split_does_not_sort_with_default_writer_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    df = session.range(1000)
    with measured(session) as metrics:
        valid_df, rejected_df = write_split(df, df.id % 10 > 0, str(tmp_path / "split"))
    assert (valid_df.count(), rejected_df.count(), metrics["buffered"]) == (
        900,
        100,
        0,
    ) and metrics["written"] > 0


def test_retraction_shuffles_only_replaced_descriptions(
    spark, postings, export, warehouse
):
    load_deliveries(export, None, warehouse)
    retracted_files_df = create_df(
        spark, [(n,) for n in [*range(6), *range(13, 18)]], "file_id long"
    )
    with measured(spark) as metrics:
        retract_files(warehouse, export, retracted_files_df)
    assert dict(
        warehouse.facts.read().select("job_id", "description").collect()
    ) == get_descriptions_by_job_id(postings[300:650])
    assert 0 < metrics["shuffled"] < TOTAL_TEXT_BYTES / 5


def test_new_fact_lineage_requires_no_shuffle(spark, postings, export, warehouse):
    load_result = load_deliveries(export, None, warehouse)
    with measured(spark) as metrics:
        descriptions_by_stage_id = dict(
            load_result.facts_with("stage_id")
            .select("stage_id", "description")
            .collect()
        )
    assert descriptions_by_stage_id == {
        row["row_id"]: row["raw_description"] for row in postings[: ROWS // 2]
    }
    assert (
        metrics["shuffled"] == 0
        and load_result.facts.schema == warehouse.facts.read().schema
    )
