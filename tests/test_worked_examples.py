"""Tests for data quality checks and reports, using a small synthetic dataset and hand-computed expected rows."""

from datetime import date, datetime

import pytest

from starload.analytics import market, sightings
from starload.quality import export, feed, history, losses, reconciliation, star
from tests.by_hand import mint
from tests.helpers import BASE_POSTING, assert_same_rows, write_dataset

JAN, MAR = date(2024, 1, 1), date(2024, 3, 1)


def jan(day, hour=0):
    return datetime(2024, 1, day, hour)


def make_export_row(row_id, file_id, job_id, seen_at, hourly_rate=None, **overrides):
    fields = {
        "job_id": job_id,
        "timestamp": seen_at,
        "salary_type": hourly_rate and "an hour",
    } | overrides
    raw_fields = {f"raw_{name}": value for name, value in fields.items()}
    return (
        BASE_POSTING
        | raw_fields
        | {"row_id": row_id, "file_id": file_id, "salary_avg": hourly_rate}
    )


def make_fact(job_id, company_id, via_id, state_id, seen_at, **overrides):
    dimension_keys = {
        "company_id": company_id,
        "via_id": via_id,
        "city_id": mint("oslo"),
        "state_id": state_id,
    }
    return (
        {"job_id": job_id, "title": "Analyst", "timestamp": seen_at}
        | dimension_keys
        | overrides
    )


INPUT_TABLES = {
    "landing_files": [
        {"file_id": 1, "path": "p.csv", "updated_at": jan(2), "size_bytes": 1},
        {"file_id": 2, "path": "p.csv", "updated_at": jan(11), "size_bytes": 1},
    ],
    "posting_export": [
        make_export_row(
            1, 1, "a", "2024-01-01", "10", salary="20800", posted_at="2 hours ago"
        ),
        make_export_row(
            2, 1, "b", "2024-01-01 12:00:00", "10", salary="120", location="Anywhere"
        ),
        make_export_row(3, 1, "c", None, "10", salary="-1", title="NA"),
        make_export_row(
            4,
            2,
            " a ",
            "2024-01-03",
            "10",
            salary="208000",
            posted_at="1 day ago",
            title="Chief",
        ),
        make_export_row(
            5,
            2,
            "b",
            "2024-01-01 12:00:00",
            salary="120",
            salary_type="an hour",
            location="Anywhere",
        ),
        make_export_row(6, 2, "d", "soon", title=" ", location="Oslo, NO (+2 others)"),
    ],
    "search_responses": [
        {
            "response_id": 1,
            "fetched_at": jan(5),
            "body": '{"jobs_results": [{"job_id": "a"}, {"job_id": 7}]}',
        },
    ],
    "posting_documents": [{"job_id": "a", "seen_at": jan(1), "doc": "{}"}],
    "posting_rejects": [
        {"job_id": job_id} for job_id in ("a", "b", "b", "c", "NA", None)
    ],
    "staged_postings": [
        {"stage_id": 1, "job_id": "s", "title": "Analyst"},
        {"stage_id": 2, "job_id": "s", "title": "Analyst"},
        {"stage_id": 3, "job_id": "s", "title": "analyst", "salary": 5.0},
        {"stage_id": 4, "job_id": "t"},
    ],
    "fact_job": [
        make_fact(
            "a",
            "old",
            "x",
            "no",
            jan(1),
            salary=100.0,
            wfh="True",
            extensions="['today', 'Car']",
            posted_at="today",
        ),
        make_fact(
            "f",
            mint("acme"),
            "y",
            "no",
            datetime(2024, 3, 5),
            salary=-1.0,
            extensions="['Car', 'Car']",
        ),
        make_fact("g", "bolt", "x", "no", jan(21), salary=300.0),
        make_fact("h", "lost", None, "no", None),
    ],
    "dim_company": [
        {"id": key, "company_name": name}
        for key, name in [("old", "acme")] * 2
        + [(mint("acme"), "acme"), ("bolt", "bolt"), (mint(None), None)]
    ],
    "dim_via": [{"id": "x", "via": "x"}, {"id": "y", "via": "y"}],
    "dim_city": [{"id": mint("oslo"), "city": "oslo"}],
    "dim_state": [{"id": "no", "state": "no"}],
}

EXPECTED_ROWS_BY_JOB = {
    export.export_column_profile: [
        ("raw_title", 0, 1, 1, 0, 4, 4, 7),
        ("raw_job_id", 0, 0, 0, 1, 5, 5, 3),
    ],
    export.reject_reasons_by_week: [
        (JAN, "title", 3, 1, 0, 1 / 3),
        (date(2024, 1, 8), "title", 3, 0, 1, 0.0),
    ],
    export.location_shape_audit: [
        ("Anywhere", "one_piece", 2, 1),
        ("Oslo, NO (+2 others)", "state_suffix", 1, 1),
    ],
    export.arrival_lag_by_week: [
        (JAN, 2, 0, 18.0, 23.4, 24.0),
        (date(2024, 1, 8), 2, 2, 210.0, 226.2, 228.0),
    ],
    export.pay_conversion_errors: [
        (2, "b", "an hour", 10.0, 120.0, 20800.0, "wrong_period"),
        (3, "c", "an hour", 10.0, -1.0, 20800.0, "placeholder"),
        (4, "a", "an hour", 10.0, 208000.0, 20800.0, "mismatch"),
    ],
    feed.feed_field_census: [
        (JAN, "job_id", "string", 1, 0.5),
        (JAN, "job_id", "number", 1, 0.5),
    ],
    history.posting_version_history: [
        ("a", 1, "Analyst", "Acme", "Oslo, NO", 20800.0, jan(1), jan(3), 1),
        ("a", 2, "Chief", "Acme", "Oslo, NO", 208000.0, jan(3), None, 1),
        ("b", 1, "Analyst", "Acme", "Anywhere", 120.0, jan(1, 12), None, 2),
    ],
    history.export_version_diff: [(2, 1, "p.csv", 1, 1, 1, 1)],
    losses.set_aside_by_cause: [
        ("export", "incomplete", 1, 1, 1),
        ("export", "untypable", 1, 1, 1),
        ("feed", "incomplete", 1, 1, 0),
    ],
    losses.new_postings_by_file: [(1, 3, 2, 2 / 3), (2, 3, 1, 1 / 3)],
    reconciliation.source_reconciliation: [
        (True, True, True, True, 1),
        (True, False, False, False, 3),
        (False, False, False, True, 3),
    ],
    reconciliation.reject_resolution: [
        ("a", "loaded", 1, 1),
        ("b", "redelivered", 2, 2),
        ("c", "open", 1, None),
    ],
    reconciliation.changed_since_load: [("a", "title", "Analyst", "Chief", 4)],
    reconciliation.conflicting_posting_ids: [("s", 3, 2, 1, "title,salary", True)],
    star.dangling_fact_keys: [
        ("company", "lost", 1, None, None),
        ("via", None, 1, None, None),
    ],
    star.dimension_health: [
        ("company", 5, 4, 1, 1, 2),
        ("via", 2, 2, 0, 0, 2),
        ("city", 1, 1, 0, 0, 0),
        ("state", 1, 1, 0, 0, 1),
    ],
    market.salary_by_state_and_board: [
        ("no", "x", 2, 2, 200.0),
        ("no", "y", 1, 1, -1.0),
        ("no", None, 1, 0, None),
    ],
    market.top_employers_by_state: [
        ("no", 1, "acme", 2, 2 / 3),
        ("no", 2, "bolt", 1, 1 / 3),
    ],
    market.weekly_board_trend: [
        ("x", JAN, 1, None, 1.0),
        ("x", date(2024, 1, 8), 0, -1, 0.5),
        ("x", date(2024, 1, 15), 1, 1, 2 / 3),
        ("y", date(2024, 3, 4), 1, None, 1.0),
    ],
    market.posting_cube: [
        (7, None, None, None, 4, 4, 0.25, 200.0),
        (6, None, None, JAN, 2, 2, 0.5, 200.0),
        (6, None, None, MAR, 1, 1, 0.0, None),
        (6, None, None, None, 1, 1, 0.0, None),
    ],
    market.employer_cohorts: [(JAN, 0, 2, 2, 1.0), (JAN, 2, 1, 1, 0.5)],
    market.extension_tags_by_state: [("no", "Car", 2, 0.5)],
    market.board_overlap: [("x", "y", 1, 2, 2, 1 / 3)],
    sightings.posting_lifetimes: [
        ("a", jan(1), jan(5), 2, 1, 3, 5),
        ("b", jan(1, 12), jan(1, 12), 2, 0, 1, 1),
    ],
    sightings.open_postings_by_day: [
        ("export", JAN, 2, 1, 2),
        ("export", date(2024, 1, 2), 0, 0, 1),
        ("export", date(2024, 1, 3), 0, 1, 1),
        ("feed", date(2024, 1, 5), 1, 1, 1),
    ],
    sightings.estimated_posting_times: [
        ("a", datetime(2023, 12, 31, 22), jan(2), 2, 2),
        ("b", None, None, 2, 0),
    ],
}
# For jobs with larger results, only the rows matching these filters are listed above.
RESULT_FILTERS_BY_JOB = {
    export.export_column_profile: "column_name IN ('raw_title', 'raw_job_id')",
    export.reject_reasons_by_week: "missing + blank > 0",
    market.posting_cube: "level >= 6",
    sightings.estimated_posting_times: "sightings > 1",
}
EXTRA_FACTS_BY_JOB = {
    market.board_overlap: [
        make_fact("i", "bolt", "y", "no", None),
        make_fact("j", "bolt", "y", "no", None),
    ]
}


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, tmp_path, job):
    tables = INPUT_TABLES | {
        "fact_job": INPUT_TABLES["fact_job"] + EXTRA_FACTS_BY_JOB.get(job, [])
    }
    result_df = job(spark, write_dataset(tmp_path, tables)).filter(
        RESULT_FILTERS_BY_JOB.get(job, "true")
    )
    assert_same_rows(
        result_df,
        [
            dict(zip(result_df.columns, values, strict=True))
            for values in EXPECTED_ROWS_BY_JOB[job]
        ],
    )
