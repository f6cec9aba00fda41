"""Tests for ingesting external export files: mixed formats, malformed data, overwrites, streaming and retraction."""

import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from starload.operators.conform import SchemaMismatchError
from starload.plans import daily, on_demand, retraction
from starload.plans.quarantine import run_quarantine
from starload.postings.export import check_export, read_export
from starload.postings.landing import LandingZone
from starload.postings.sandbox import Sandbox
from starload.postings.schema import EXPORT_COLUMNS, STAR_TABLES, STORED_TABLES
from starload.postings.warehouse import Warehouse
from starload.sources import files
from starload.sources.files import watch_files
from starload.sources.tables import Table
from starload.streaming import loads
from starload.streaming.batches import Schedule
from tests import by_hand
from tests.helpers import (
    LARGE_CLUSTER_SETTINGS,
    assert_same_rows,
    crash_at,
    deliver,
    create_df,
    parametrize_datasets,
    run_jobs_concurrently,
    session_settings,
    read_table_rows,
)

COLUMNS_WITH_TWO_BLANK_HEADERS = [*EXPORT_COLUMNS, "unnamed_27"]
MIXED_LINE_ENDINGS_TEXT = "x\r\ny\nz\rw"
APRIL = datetime(2024, 4, 1)

JOBS = (
    loads.stream_load_on_arrival,
    on_demand.reload_overwritten_files,
    retraction.retract_export_files,
    daily.single_file_load,
    daily.daily_reject_table,
)


@pytest.fixture(scope="module", params=["sf0.001", "awkward", "empty"])
def finished_jobs(request, spark, datasets):
    """Return the dataset path and job futures, with Spark configured so that even small files are split."""
    settings = (
        LARGE_CLUSTER_SETTINGS
        if request.param == "awkward"
        else {"spark.sql.files.openCostInBytes": "40000"}
    )
    return datasets[request.param], run_jobs_concurrently(
        spark, JOBS, datasets[request.param], settings
    )


def postings(*job_ids):
    return [
        {
            "raw_job_id": job_id,
            "raw_description": MIXED_LINE_ENDINGS_TEXT,
            "raw_skills": "NA",
        }
        for job_id in job_ids
    ]


def rename_row_id(new_name, rows):
    return [
        {
            new_name if column == "row_id" else column: value
            for column, value in row.items()
        }
        for row in rows
    ]


def is_watched(version):
    return version["path"].startswith("exports/postings") and version["path"].endswith(
        ".csv"
    )


def get_latest_versions(versions):
    return {
        row["path"]: row
        for row in sorted(versions, key=lambda row: (row["updated_at"], row["file_id"]))
    }


def get_rows_in_file_order(data_dir, versions):
    """Return the export rows for the given file versions, with `row_id` reassigned in file order."""
    export_rows = sorted(
        read_table_rows(data_dir, "posting_export"), key=lambda row: row["row_id"]
    )
    rows = [
        row
        for version in versions
        for row in export_rows
        if row["file_id"] == version["file_id"]
    ]
    return [row | {"row_id": index} for index, row in enumerate(rows)]


@pytest.mark.parametrize(
    "columns",
    [EXPORT_COLUMNS, COLUMNS_WITH_TWO_BLANK_HEADERS],
    ids=["one blank header", "two"],
)
@pytest.mark.parametrize(
    "line_ends", [("\n", "\r\n"), ("\r\n", "\n")], ids=["LF first", "CRLF first"]
)
def test_line_endings_are_detected_per_file(spark, tmp_path, columns, line_ends):
    deliver(tmp_path / "a.csv", postings("a"), columns=columns, line_end=line_ends[0])
    deliver(
        tmp_path / "b [2].csv",
        postings("b", "c"),
        columns=columns,
        line_end=line_ends[1],
    )
    (tmp_path / "c.csv").touch()
    rows = check_export(read_export(spark, str(tmp_path))).orderBy("row_id").collect()
    assert [(row.job_id, row.description, row.skills) for row in rows] == [
        (job_id, MIXED_LINE_ENDINGS_TEXT, None) for job_id in "abc"
    ]


@pytest.mark.parametrize(
    "columns",
    [EXPORT_COLUMNS, COLUMNS_WITH_TWO_BLANK_HEADERS],
    ids=["one blank header", "two"],
)
def test_missing_column_in_any_file_raises_schema_mismatch(spark, tmp_path, columns):
    deliver(tmp_path / "a.csv", postings("a", "b"), columns=columns)
    deliver(
        tmp_path / "b.csv",
        postings("c"),
        columns=[name for name in columns if name != "thumbnail"],
    )
    with pytest.raises(SchemaMismatchError, match="thumbnail"):
        read_export(spark, str(tmp_path))


def test_record_with_extra_fields_is_rejected_and_quarantined(spark, tmp_path):
    rows = [
        {
            "raw_job_id": "a",
            "raw_title": "Analyst~ Senior",
            "raw_description": '"1,\n' * 400_000,
        }
    ]
    # Corrupt the file: add an unquoted comma to the first record and drop the last field of the second.
    path = Path(deliver(tmp_path / "in" / "a.csv", rows + postings("b", "c")))
    path.write_bytes(path.read_bytes().replace(b"~", b",").replace(b",NA", b"", 1))
    deliver(tmp_path / "other" / "b.csv", [], columns=EXPORT_COLUMNS[:-1])
    validated = check_export(read_export(spark, str(path))).orderBy("row_id").collect()
    assert [(row.job_id, row.status) for row in validated] == [
        (None, "rejected"),
        ("b", "valid"),
        ("c", "valid"),
    ]

    status_df = run_quarantine(
        spark, [str(path), str(tmp_path / "other")], str(tmp_path / "out")
    ).orderBy("record_no")
    assert [row[1:4] for row in status_df.collect()] == [
        (1, "ragged", None),
        (2, "valid", "b"),
        (3, "valid", "c"),
    ]
    schema = StructType.fromDDL("path string, content string, reason string")
    output_tables = [
        Table(spark, f"{tmp_path}/out/{name}", schema)
        for name in ("ragged", "bad_header")
    ]
    (ragged,), (bad_header,) = (table.read().collect() for table in output_tables)
    assert (
        ragged.content.strip() == validated[0].description
        and ragged.content.count('""1,\n') == 400_000
    )
    assert bad_header.path.endswith("b.csv") and "found 13" in bad_header.reason


def test_stream_matches_batch_for_files_without_ids_after_crash(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    schedule = Schedule(str(tmp_path / "checkpoint"))
    schema = check_export(
        read_export(spark, deliver(landing_dir / "a.csv", postings("a", None)))
    ).schema
    sinks = [
        Table(spark, str(tmp_path / name), schema).create()
        for name in ("valid", "rejected")
    ]
    with crash_at("valid", after_write=True):
        loads.start_validation(
            watch_files(spark, str(landing_dir)), *sinks, schedule
        ).awaitTermination()
    for name, line_end in [("b", "\n"), ("c", "\r\n")]:
        deliver(landing_dir / f"{name}.csv", postings(name), line_end=line_end)
        loads.start_validation(
            watch_files(spark, str(landing_dir)), *sinks, schedule
        ).awaitTermination()
    assert_same_rows(
        sinks[0].read().union(sinks[1].read()),
        check_export(read_export(spark, str(landing_dir))),
    )


def test_load_history_tracks_overwritten_and_truncated_files_after_crash(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).create()
    export_dir = tmp_path / "landing" / "exports"
    export_dir.mkdir(parents=True)

    def run_incremental_load():
        return on_demand.load_changed_files(
            spark, str(export_dir.parent), None, warehouse.root
        )

    deliver(export_dir / "postings.csv", postings("a", "a", None))
    with crash_at("loaded_files"):
        run_incremental_load()
    run_incremental_load()
    # The invalid header would fail the load if this file were read again.
    deliver(export_dir / "postings.csv", postings("x"), columns=["raw_job_id"])
    assert run_incremental_load() is None
    deliver(export_dir / "postings.csv", postings("a", "b"), day=2)
    run_incremental_load()
    (export_dir / "postings.csv").write_text("")
    run_incremental_load()
    history_df = (
        warehouse.loaded_files.read()
        .orderBy("updated_at")
        .select("kind", "records", "staged_rows", "new_facts")
    )
    assert history_df.collect() == [
        ("created", 3, 2, 1),
        ("updated", 2, 2, 1),
        ("updated", 0, 0, 0),
    ]
    assert (
        warehouse.facts.read().count() == 2
        and len(warehouse.staged.superseded_folders()) == 1
    )


@parametrize_datasets("tricky_json")
def test_superseded_versions_and_applied_responses_are_not_read(
    spark, data_dir, tmp_path
):
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(*STORED_TABLES)
    versions_df = sandbox.land_versions(str(tmp_path))
    feed_path = sandbox.land_responses(str(tmp_path))

    def corrupt_part_files(folder):
        for path in Path(urlparse(folder).path).glob("part-*"):
            original_stat = path.stat()
            path.write_text("corrupted for the test")
            os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    for row in (
        versions_df.join(
            on_demand.changed_files(versions_df, APRIL), "file_id", "left_anti"
        )
        .dropna()
        .collect()
    ):
        corrupt_part_files(row.location)
    assert not on_demand.load_changed_versions(
        versions_df, feed_path, warehouse.root, APRIL
    ).facts.isEmpty()
    corrupt_part_files(feed_path)
    appended_count = warehouse.documents.read_appended().count()
    assert on_demand.load_changed_versions(
        versions_df, feed_path, warehouse.root, APRIL
    ).facts.isEmpty()
    daily.load_deliveries(sandbox.export().limit(0), sandbox.responses(), warehouse)
    assert warehouse.documents.read_appended().count() == appended_count > 0
    assert (
        on_demand.load_changed_versions(
            versions_df, feed_path, warehouse.root, datetime(9000, 1, 1, tzinfo=UTC)
        )
        is None
    )


def test_daily_reject_table_matches_reference(finished_jobs):
    data_dir, futures = finished_jobs
    reference = by_hand.ReferenceWarehouse(data_dir)
    reference.run_daily(
        read_table_rows(data_dir, "posting_export"),
        read_table_rows(data_dir, "search_responses"),
    )
    assert_same_rows(
        futures[daily.daily_reject_table].result(), reference.reject_rows()
    )


def test_split_file_load_matches_whole_file_load(finished_jobs):
    data_dir, futures = finished_jobs
    export_rows = sorted(
        read_table_rows(data_dir, "posting_export"), key=lambda row: row["row_id"]
    )
    records = [
        row | {"row_id": record_no}
        for record_no, row in enumerate(export_rows, start=1)
    ]
    responses = read_table_rows(data_dir, "search_responses")
    expected = by_hand.ReferenceWarehouse(data_dir).run_daily(
        records, responses, "source", "row_id"
    )
    assert_same_rows(
        futures[daily.single_file_load].result(), rename_row_id("record_no", expected)
    )


@pytest.mark.parametrize("count", [0, 1, 500])
def test_part_files_are_concatenated_in_order_with_single_header(spark, count):
    rows = [{"row_id": n, EXPORT_COLUMNS[0]: f"é\n{n}"} for n in reversed(range(count))]
    export_df = create_df(
        spark,
        rows,
        ", ".join(["row_id long", *(f"`{name}` string" for name in EXPORT_COLUMNS)]),
    )
    landing_zone = LandingZone(spark)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        landing_zone.deliver_as_one("all.csv", export_df)
    lines = [
        ",".join(["", *EXPORT_COLUMNS[1:]]),
        *(f'"é\n{n}"' + "," * 26 for n in range(count)),
        "",
    ]
    assert (
        Path(urlparse(landing_zone.root).path, "all.csv").read_bytes()
        == "\n".join(lines).encode()
    )


@parametrize_datasets("sf0.001")
def test_single_file_is_written_by_multiple_tasks(spark, data_dir, monkeypatch):
    part_sizes, original_glob = [], files.glob

    def glob_spy(session, pattern):
        paths = original_glob(session, pattern)
        part_sizes.extend(
            os.path.getsize(urlparse(part).path)
            for part in paths
            if "/incoming-" in part
        )
        return paths

    monkeypatch.setattr(files, "glob", glob_spy)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        daily.single_file_load(spark, data_dir)
    assert max(part_sizes) < sum(part_sizes) / 2


def test_overwritten_files_are_reloaded_across_three_polls(finished_jobs):
    data_dir, futures = finished_jobs
    reference, loaded_versions, expected = by_hand.ReferenceWarehouse(data_dir), {}, []
    versions, pending = read_table_rows(data_dir, "landing_files"), read_table_rows(
        data_dir, "search_responses"
    )
    for check_no, cutoff in enumerate(
        [datetime(2024, 2, 15), APRIL, datetime.max], start=1
    ):
        snapshot = get_latest_versions(
            row for row in versions if row["updated_at"] <= cutoff and is_watched(row)
        )
        if not (
            changed := [
                row
                for path, row in sorted(snapshot.items())
                if loaded_versions.get(path) != row
            ]
        ):
            continue
        export_rows = get_rows_in_file_order(data_dir, changed)
        facts = reference.run_daily(
            export_rows,
            [row for row in pending if row["fetched_at"] <= cutoff],
            "file_id",
        )
        rows_by_metric = {
            "records": export_rows,
            "staged_rows": reference.staged,
            "new_facts": facts,
        }
        per_file_counts = {
            name: Counter(row.get("file_id") for row in rows)
            for name, rows in rows_by_metric.items()
        }
        for version in changed:
            counts = {
                name: counter[version["file_id"]]
                for name, counter in per_file_counts.items()
            }
            change_type = "updated" if version["path"] in loaded_versions else "created"
            expected.append(
                {"check_no": check_no, "path": version["path"], "kind": change_type}
                | counts
            )
        loaded_versions, pending = snapshot, [
            row for row in pending if row["fetched_at"] > cutoff
        ]
    assert_same_rows(futures[on_demand.reload_overwritten_files].result(), expected)


def test_stream_load_on_arrival_matches_one_load_per_batch(finished_jobs):
    data_dir, futures = finished_jobs
    reference, expected, pending = (
        by_hand.ReferenceWarehouse(data_dir),
        [],
        read_table_rows(data_dir, "search_responses"),
    )
    versions = sorted(
        filter(is_watched, read_table_rows(data_dir, "landing_files")),
        key=lambda row: row["file_id"],
    )
    for batch_no, cutoff in [(1, APRIL), (2, datetime.max)]:
        if batch_versions := [
            row for row in versions if (row["updated_at"] <= APRIL) == (batch_no == 1)
        ]:
            responses = [row for row in pending if row["fetched_at"] <= cutoff]
            facts = reference.run_daily(
                get_rows_in_file_order(data_dir, batch_versions),
                responses,
                "source",
                "file_id",
            )
            expected += [fact | {"wave": batch_no} for fact in facts]
            pending = [row for row in pending if row["fetched_at"] > cutoff]
    assert_same_rows(futures[loads.stream_load_on_arrival].result(), expected)


def get_non_overwritten_rows(data_dir):
    versions = read_table_rows(data_dir, "landing_files")
    superseded_ids = {row["file_id"] for row in versions} - {
        row["file_id"] for row in get_latest_versions(versions).values()
    }
    return [
        row
        for row in read_table_rows(data_dir, "posting_export")
        if row["file_id"] not in superseded_ids
    ]


def test_retraction_matches_reload_of_remaining_rows(finished_jobs):
    data_dir, futures = finished_jobs

    def build_facts(export_rows):
        facts = by_hand.ReferenceWarehouse(data_dir).load_star(
            by_hand.stage_export(export_rows)[0], "row_id"
        )
        return {fact["job_id"]: fact for fact in facts}

    before = build_facts(read_table_rows(data_dir, "posting_export"))
    after = build_facts(get_non_overwritten_rows(data_dir))
    expected = [
        after.get(job_id, dict.fromkeys(old_fact) | {"job_id": job_id})
        | {
            "action": "replaced" if job_id in after else "removed",
            "old_row_id": old_fact["row_id"],
        }
        for job_id, old_fact in before.items()
        if after.get(job_id) != old_fact
    ]
    assert_same_rows(
        futures[retraction.retract_export_files].result(),
        rename_row_id("new_row_id", expected),
    )


@parametrize_datasets("tricky_json")
def test_interrupted_retraction_completes_on_retry(spark, data_dir):
    sandbox = Sandbox(spark, data_dir)
    reference = by_hand.ReferenceWarehouse(data_dir)
    warehouse = sandbox.warehouse(*STAR_TABLES)
    versions_df = sandbox.read("landing_files")
    args = (
        warehouse,
        sandbox.export(),
        versions_df.join(
            on_demand.current_versions(versions_df), "file_id", "left_anti"
        ),
    )
    daily.load_deliveries(sandbox.export(), None, warehouse)
    with crash_at("fact_job", after_write=True):
        retraction.retract_files(*args)
    assert [retraction.retract_files(*args).isEmpty() for _ in range(2)] == [
        False,
        True,
    ]
    reference.load_star(by_hand.stage_export(get_non_overwritten_rows(data_dir))[0])
    assert_same_rows(warehouse.facts.read(), reference.facts.values())
