"""Example-based tests for the posting business rules, with explicit expected values."""

import json
from datetime import datetime, timedelta

import pytest

from starload.operators.documents import MAX_UNCOMPACTED_UPDATES
from starload.plans.stages import run_star_load
from starload.postings.cleaning import clean
from starload.postings.feed import explode_postings, merge_postings
from starload.postings.schema import (
    COMPANY,
    DOCUMENTS,
    RESPONSES,
    STAGED,
    STAGED_WITH_SOURCE,
)
from starload.postings.warehouse import Warehouse
from starload.streaming.monitors import merge_listing_spells
from tests.helpers import assert_same_rows, create_df, collect_rows

POSTING_ROW = {
    "title": "Analyst",
    "company_name": "Acme",
    "location": "Kansas City, MO",
    "via": "via Jobs",
}
CLEANING_EXAMPLES = [
    (
        {},
        {
            "company_name": "acme",
            "city": "kansas city",
            "state": "mo",
            "via": " jobs",
            "title": "Analyst",
        },
    ),
    ({"location": None}, {"city": "anywhere", "state": "anywhere"}),
    (
        {"location": "United States (+3 others)"},
        {"city": "united states", "state": "anywhere"},
    ),
    (
        {"location": "Austin, TX (+2 others)"},
        {"city": "austin", "state": "tx (+2 others)"},
    ),
    ({"location": "Paris, TX, USA"}, {"city": "paris", "state": "tx"}),
    ({"location": ", TX"}, {"city": None, "state": "tx"}),
    ({"via": "via Aviation Jobs"}, {"via": " ation jobs"}),
    ({"company_name": "NAN"}, {"company_name": None}),
    ({"company_name": "İZ ΟΔΟΣ"}, {"company_name": "i̇z οδος"}),
    ({"salary_type": "an hour"}, {"salary_type": "hourly"}),
    ({"salary_type": "a day"}, {"salary_type": "a day"}),
]


def test_cleaning_examples(spark):
    staged = [
        POSTING_ROW | overrides | {"stage_id": index}
        for index, (overrides, _) in enumerate(CLEANING_EXAMPLES)
    ]
    duplicate = staged[0] | {"stage_id": 99}
    cleaned = collect_rows(
        clean(create_df(spark, [duplicate, *staged], STAGED)).orderBy("stage_id")
    )
    for row, (_, expected) in zip(cleaned, CLEANING_EXAMPLES, strict=True):
        assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize("repeats", [1, 2 * MAX_UNCOMPACTED_UPDATES])
def test_upsert_is_shallow_regardless_of_update_count(spark, repeats):
    first_update = {"job_id": "k", "a": "x", "b": "y", "c": "z", "d": {"p": 1, "q": 2}}
    last_update = {"job_id": "k", "a": "x2", "b": None, "d": {"p": 9}}
    responses = [
        (2, datetime(2024, 1, 1), json.dumps({"jobs_results": [last_update]})),
        (
            1,
            datetime(2024, 6, 1),
            json.dumps({"jobs_results": [first_update] * repeats}),
        ),
    ]
    existing_df = create_df(
        spark, [("k", datetime(2023, 1, 1), '{"a": "old", "e": [1]}')], DOCUMENTS
    )
    (merged,) = collect_rows(
        merge_postings(
            existing_df, explode_postings(create_df(spark, responses, RESPONSES))
        )
    )
    assert merged["seen_at"] == datetime(2024, 1, 1)
    assert json.loads(merged["doc"]) == {
        "a": "x2",
        "b": None,
        "c": "z",
        "d": {"p": 9},
        "e": [1],
    }


def test_load_reuses_existing_ids_and_adds_dimension_members_from_dropped_duplicates(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path)).create()
    companies = warehouse.dimensions[COMPANY]
    companies.append(
        create_df(
            spark,
            [("legacy-2", "acme"), ("legacy-1", "acme"), ("legacy-1", "acme")],
            companies.schema,
        )
    )
    export_row = POSTING_ROW | {
        "job_id": "a",
        "stage_id": 1,
        "company_name": "Other",
        "salary": 9e4,
    }
    feed_row = POSTING_ROW | {"job_id": "a", "source_ref": "a"}
    warehouse.staged.replace(
        create_df(spark, [export_row, feed_row], STAGED_WITH_SOURCE)
    )
    run_star_load(warehouse)
    assert [
        (row.company_id, row.salary) for row in warehouse.facts.read().collect()
    ] == [("legacy-1", None)]
    assert sorted(row.company_name for row in companies.read().collect()) == [
        "acme"
    ] * 3 + ["other"]


def test_late_event_merges_two_listing_spells(spark):
    start = datetime(2024, 1, 1)
    gap = timedelta(hours=48)
    schema = (
        "job_id string, spell_start timestamp, spell_end timestamp, sightings bigint"
    )
    isolated_ts = start + 3 * gap + timedelta(microseconds=1)
    existing_df = create_df(
        spark,
        [("a", ts, ts, 1) for ts in (start, start + 2 * gap, isolated_ts)],
        schema,
    )
    merged_df = merge_listing_spells(
        create_df(spark, [("a", start + gap)], "job_id string, timestamp timestamp"),
        existing_df,
    )
    assert_same_rows(
        merged_df,
        create_df(
            spark,
            [("a", start, start + 2 * gap, 3), ("a", isolated_ts, isolated_ts, 1)],
            schema,
        ),
    )
