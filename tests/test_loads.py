"""Tests for warehouse state after batch loads, including crash recovery and reruns."""

from datetime import datetime

import pytest

from starload.operators.conform import SchemaMismatchError
from starload.plans import on_demand, stages
from starload.plans.backfill import Backlog, backfill_by_month, run_backfill
from starload.plans.daily import load_deliveries, run_daily_load
from starload.plans.strict import run_strict_staging
from starload.postings.export import check_export, read_export
from starload.postings.sandbox import Sandbox
from starload.postings.schema import EXPORT_COLUMNS, STAR_TABLES, STORED_TABLES
from starload.postings.warehouse import Warehouse
from starload.sources import files
from starload.sources.tables import MissingTableError
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    crash_at,
    deliver,
    parametrize_datasets,
    collect_rows,
    read_table_rows,
)


def list_table_writes(warehouse):
    return files.glob(warehouse.spark, f"{warehouse.root}/*/*")


def reference_monthly_loads(data_dir):
    """Run the reference daily load once per month and return the warehouse and the appended facts."""
    reference = by_hand.ReferenceWarehouse(data_dir)
    appended_facts = []
    export_rows = read_table_rows(data_dir, "posting_export")
    responses = read_table_rows(data_dir, "search_responses")
    month_by_file = {
        row["file_id"]: row["updated_at"].date().replace(day=1)
        for row in read_table_rows(data_dir, "landing_files")
    }
    month_by_response = {
        row["response_id"]: row["fetched_at"].date().replace(day=1) for row in responses
    }
    for month in sorted({*month_by_file.values(), *month_by_response.values()}):
        facts = reference.run_daily(
            [row for row in export_rows if month_by_file.get(row["file_id"]) == month],
            [
                row
                for row in responses
                if month_by_response[row["response_id"]] == month
            ],
            "source",
        )
        appended_facts += [fact | {"load_month": month} for fact in facts]
    return reference, appended_facts


@parametrize_datasets("tricky_json")
def test_daily_load_recovers_from_crashes_and_is_idempotent(spark, data_dir, tmp_path):
    sandbox = Sandbox(spark, data_dir)
    reference = by_hand.ReferenceWarehouse(data_dir)
    reference.run_daily(
        read_table_rows(data_dir, "posting_export"),
        read_table_rows(data_dir, "search_responses"),
    )
    warehouse = sandbox.warehouse(*STORED_TABLES)
    paths = (
        sandbox.land_export(str(tmp_path)),
        sandbox.land_responses(str(tmp_path)),
        warehouse.root,
    )
    for table in ("staged_postings", "dim_city", "fact_job", "posting_rejects"):
        with crash_at(table):
            run_daily_load(spark, *paths)
    assert run_daily_load(spark, *paths).facts.isEmpty()
    reference.assert_equals(warehouse)


@parametrize_datasets("sf0.001")
def test_daily_load_writes_nothing_if_table_is_missing(spark, data_dir):
    sandbox = Sandbox(spark, data_dir)
    warehouse = Warehouse(spark, sandbox.path("incomplete"))
    for table in warehouse.tables:
        if table.name != "dim_state":
            table.create()
    writes_before = list_table_writes(warehouse)
    with pytest.raises(MissingTableError, match="dim_state"):
        load_deliveries(sandbox.export(), sandbox.responses(), warehouse)
    assert list_table_writes(warehouse) == writes_before


@parametrize_datasets("sf0.001")
def test_star_load_without_new_postings_writes_nothing(spark, data_dir):
    warehouse = Sandbox(spark, data_dir).warehouse("staged_postings", *STAR_TABLES)
    stages.run_star_load(warehouse)
    writes_before = list_table_writes(warehouse)
    rerun = stages.run_star_load(warehouse)
    assert (
        rerun.facts.isEmpty()
        and rerun.members.isEmpty()
        and list_table_writes(warehouse) == writes_before
    )


@parametrize_datasets("sf0.01", "awkward", "empty")
def test_backfill_matches_one_load_per_month(spark, data_dir):
    assert_same_rows(
        backfill_by_month(spark, data_dir), reference_monthly_loads(data_dir)[1]
    )


@parametrize_datasets("tricky_json")
def test_backfill_resumes_after_crashes(spark, data_dir):
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(*STORED_TABLES)
    backlog = Backlog(
        sandbox.export(), sandbox.read("landing_files"), sandbox.responses()
    )
    for table, after_write in [
        ("dim_via", False),
        ("posting_documents", False),
        ("posting_documents", True),
    ]:
        with crash_at(table, after_write):
            run_backfill(backlog, warehouse, "spring")
    assert run_backfill(backlog, warehouse, "spring").isEmpty()
    reference_monthly_loads(data_dir)[0].assert_equals(warehouse)


def test_files_without_ids_are_ordered_by_path_and_position(spark, tmp_path):
    deliver(tmp_path / "b 2%.csv", [{"raw_job_id": f"b{n}"} for n in range(300)])
    deliver(
        tmp_path / "a é.csv",
        [{"raw_job_id": "a0", "raw_description": 'x,\r\n"y"'}, {"raw_job_id": "a1"}],
    )
    rows = collect_rows(
        check_export(read_export(spark, str(tmp_path))).orderBy("row_id")
    )
    assert [row["job_id"] for row in rows] == [
        "a0",
        "a1",
        *(f"b{n}" for n in range(300)),
    ]
    assert [row["file_id"] for row in rows] == [0] * 2 + [1] * 300
    assert rows[0]["description"] == 'x,\r\n"y"'


@pytest.mark.parametrize(
    "columns",
    [
        [c for c in EXPORT_COLUMNS if c != "thumbnail"],
        EXPORT_COLUMNS[:-1],
        [*EXPORT_COLUMNS, "extra"],
    ],
)
def test_export_schema_drift_raises_schema_mismatch(spark, tmp_path, columns):
    with pytest.raises(SchemaMismatchError):
        check_export(
            read_export(spark, deliver(tmp_path / "a.csv", [{}], columns=columns))
        )


def test_blank_is_missing_rejects_blank_required_fields(spark, tmp_path):
    export_df = read_export(
        spark,
        deliver(tmp_path / "a.csv", [{"raw_job_id": " \t"}, {"raw_job_id": " NA "}]),
    )
    assert [row.status for row in check_export(export_df).collect()] == ["valid"] * 2
    assert [
        row.status for row in check_export(export_df, blank_is_missing=True).collect()
    ] == ["rejected"] * 2


def test_only_changed_watched_files_are_loaded(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, day in [
        ("exports/postings_old.csv", 2),
        ("exports/postings [1].csv", 3),
        ("exports/other.csv", 3),
    ]:
        deliver(landing_dir / name, [{"raw_job_id": name}], day)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).create()
    writes_before = list_table_writes(warehouse)
    assert (
        on_demand.load_changed_files(
            spark, str(landing_dir), None, warehouse.root, datetime(2024, 1, 3)
        )
        is None
    )
    assert list_table_writes(warehouse) == writes_before
    for _ in range(2):
        on_demand.load_changed_files(
            spark, str(landing_dir), None, warehouse.root, datetime(2024, 1, 2)
        )
    assert [row.job_id for row in warehouse.facts.read().collect()] == [
        "exports/postings [1].csv"
    ]


@parametrize_datasets("awkward")
def test_strict_staging_excludes_all_rows_of_rejected_files(spark, data_dir):
    sandbox = Sandbox(spark, data_dir)
    staging_table = sandbox.warehouse().staged
    accepted_ids = {
        row["file_id"]
        for row in collect_rows(run_strict_staging(sandbox.export(), staging_table))
        if row["accepted"]
    }
    typed_rows, _ = by_hand.stage_export(read_table_rows(data_dir, "posting_export"))
    expected = [
        {"stage_id": row["row_id"], "salary": row["salary"]}
        for row in typed_rows
        if row["file_id"] in accepted_ids
    ]
    assert 0 < len(expected) < len(typed_rows)
    assert_same_rows(staging_table.read().select("stage_id", "salary"), expected)
