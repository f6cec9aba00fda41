"""End-to-end CLI tests, from warehouse initialization to publishing."""

import json
import os
import shutil
from datetime import datetime
from urllib.parse import urlparse

import pytest

from starload.cli import main
from starload.plans.daily import TypeConversionError
from starload.postings.schema import EXPORT
from starload.postings.warehouse import Warehouse
from tests.helpers import deliver, parametrize_datasets, collect_rows, read_table_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    main(["init", str(tmp_path / "warehouse")])
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_loaded_job_ids(warehouse):
    return sorted(row.job_id for row in warehouse.facts.read().collect())


def test_load_with_options_then_repair_compact_and_publish(
    spark, warehouse, tmp_path, capsys
):
    rows = [
        {"raw_job_id": "a", "raw_via": "via Aviation Jobs"},
        {"raw_job_id": "b", "raw_title": " "},
    ]
    options = ["--audit", "--blank-is-missing", "--prefix-only-boards"]
    main(
        [
            "daily",
            warehouse.root,
            "--export",
            deliver(tmp_path / "first.csv", rows),
            *options,
        ]
    )
    assert "Appended 1 facts and 4 members." in capsys.readouterr().out
    assert (
        warehouse.audit.read().filter("stage = 'export_rejected'").first().row_count
        == 1
    )

    repair_export = deliver(
        tmp_path / "later.csv", [{"raw_job_id": "a", "raw_salary": "5e4"}]
    )
    main(["repair", warehouse.root, "--export", repair_export])
    assert "Filled in 1 facts." in capsys.readouterr().out

    main(["compact", warehouse.root])
    for folder in capsys.readouterr().out.splitlines():
        shutil.rmtree(urlparse(folder).path)
    main(["publish", warehouse.root, "--output", str(tmp_path / "wide")])
    published_df = spark.read.parquet(str(tmp_path / "wide")).select(
        "job_id", "via", "salary"
    )
    assert collect_rows(published_df) == [
        {"job_id": "a", "via": "aviation jobs", "salary": 50_000.0}
    ]


def test_screen_reports_record_counts_by_status(warehouse, tmp_path, capsys):
    deliver(tmp_path / "in" / "a.csv", [{"raw_job_id": "a"}, {}])
    deliver(tmp_path / "in" / "b.csv", [{"raw_job_id": "b"}], columns=["raw_job_id"])
    main(["screen", warehouse.root, "--export", str(tmp_path / "in")])
    assert "1 bad_header, 1 rejected, 1 valid" in capsys.readouterr().out


def test_retract_does_not_restore_previously_retracted_file(warehouse, tmp_path):
    rows = [
        {"row_id": n, "file_id": n, "raw_job_id": job_id}
        for n, job_id in enumerate("aab")
    ]
    export_args = ["--export", deliver(tmp_path / "a.csv", rows, columns=EXPORT.names)]
    main(["daily", warehouse.root, *export_args])
    for file_id, remaining_ids in [("1", ["a", "b"]), ("0", ["b"])]:
        main(["retract", warehouse.root, *export_args, "--file-id", file_id])
        assert get_loaded_job_ids(warehouse) == remaining_ids


def test_raw_responses_are_applied_in_file_mtime_order(spark, warehouse, tmp_path):
    posting = {
        "job_id": "a",
        "title": "Old",
        "company_name": "Acme",
        "location": "Oslo",
        "via": "via Jobs",
    }
    (tmp_path / "feed").mkdir()
    for name, payload, mtime in [
        ("z.json", posting, 100),
        ("b.json", {"job_id": "a", "title": "Né"}, 200),
    ]:
        (tmp_path / "feed" / name).write_text(
            json.dumps({"jobs_results": [payload]}, indent=2, ensure_ascii=False)
        )
        os.utime(tmp_path / "feed" / name, (0, mtime))
    export = deliver(tmp_path / "a.csv", [{"raw_job_id": "a", "raw_salary": "1"}])
    main(
        [
            "daily",
            warehouse.root,
            "--export",
            export,
            "--responses",
            str(tmp_path / "feed"),
            "--raw-responses",
        ]
    )
    warehouse.register_views()
    loaded_df = spark.sql(
        "SELECT title, timestamp, salary, state FROM fact_job JOIN dim_state ON state_id = id"
    )
    expected = {
        "title": "Né",
        "timestamp": datetime(1970, 1, 1, 0, 3, 20),
        "salary": None,
        "state": "anywhere",
    }
    assert collect_rows(loaded_df) == [expected]


def test_strict_load_fails_before_writing_facts(warehouse, tmp_path):
    export = deliver(
        tmp_path / "a.csv",
        [{"raw_job_id": "a"}, {"raw_job_id": "b", "raw_salary": "60K"}],
    )
    with pytest.raises(TypeConversionError):
        main(["daily", warehouse.root, "--export", export, "--strict"])
    assert get_loaded_job_ids(warehouse) == []


def test_watch_loads_each_landed_file_once(warehouse, tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    command = [
        "watch",
        warehouse.root,
        "--landing",
        str(landing_dir),
        "--checkpoint",
        str(tmp_path / "seen"),
    ]
    for name in ("postings_1.csv", "notes.csv", "postings_2.csv"):
        deliver(landing_dir / "exports" / name, [{"raw_job_id": name}])
        main(command)
    assert get_loaded_job_ids(warehouse) == ["postings_1.csv", "postings_2.csv"]
    assert [row.job_id for row in warehouse.staged.read().collect()] == [
        "postings_2.csv"
    ]


def test_load_is_skipped_when_no_file_changed(warehouse, tmp_path, capsys):
    deliver(tmp_path / "exports" / "postings.csv", [{"raw_job_id": "a"}], day=1)
    main(
        ["changed", warehouse.root, "--landing", str(tmp_path), "--since", "2024-01-02"]
    )
    assert "No watched file has changed." in capsys.readouterr().out


@parametrize_datasets("sf0.001")
def test_init_from_dataset_then_backfill(spark, data_dir, tmp_path):
    fact_table = Warehouse(spark, str(tmp_path)).facts
    initial_count = len(read_table_rows(data_dir, "fact_job"))
    main(["init", str(tmp_path), "--dataset", data_dir])
    assert fact_table.read().count() == initial_count
    main(["backfill", str(tmp_path), "--dataset", data_dir, "--run-id", "first"])
    main(["init", str(tmp_path), "--dataset", data_dir])
    assert fact_table.read().count() > initial_count
