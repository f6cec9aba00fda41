"""Tests that ingesting many small files does not need a task or JVM call per file. All test data is synthetic."""

import os
from datetime import datetime
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from starload.operators.conform import union_by_name
from starload.postings.export import land_export_versions, read_export
from starload.postings.landing import LandingZone
from starload.postings.schema import EXPORT, FILE_VERSIONS
from starload.session import target_parallelism, for_wide_rows
from starload.sources import files
from starload.sources.csv_delivery import CsvDelivery
from starload.sources.named_files import write_named_files
from tests.costs import measured
from tests.helpers import assert_same_rows, deliver, create_df
from tests.test_sources import EDGE_CASE_TEXTS

NAMES = "file long, path string, millis long"
LINES = "file long, place long, line string"


def test_landed_files_are_named_on_executors(spark):
    versions_df = create_df(
        spark,
        [(n, f"exports/{n}.csv", datetime(2024, 1, 1), 1) for n in range(60)],
        FILE_VERSIONS,
    )
    export_df = create_df(
        spark, [{"row_id": n, "file_id": n} for n in range(50)], EXPORT
    )
    landing_zone = LandingZone(spark)
    with mock.patch.object(files, "locate", wraps=files.locate) as locate_spy:
        landing_zone.deliver(versions_df, export_df)
    sizes = [
        path.stat().st_size
        for path in Path(urlparse(landing_zone.root).path, "exports").glob("*.csv")
    ]
    assert (len(sizes), sizes.count(0)) == (60, 10) and locate_spy.call_count < 20


@pytest.mark.parametrize("mounted", [True, False])
def test_write_named_files_is_consistent_across_file_systems(
    spark, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(files, "mounted_path", lambda location: None)
    (tmp_path / "empty").write_text("earlier")
    names_df = create_df(spark, [(1, "in/a %20é.csv", 1001), (2, "empty", 0)], NAMES)
    lines_df = create_df(
        spark,
        [(1, 7, "é\r"), (3, 0, "unnamed"), (1, None, "head"), (1, -2, "a\nb")],
        LINES,
    )
    write_named_files(names_df, lines_df, str(tmp_path), 2)
    output_paths = [path for path in tmp_path.rglob("[!.]*") if path.is_file()]
    contents = {
        path.name: (path.read_bytes().decode(), path.stat().st_mtime_ns)
        for path in output_paths
    }
    assert contents == {
        "a %20é.csv": ("head\na\nb\né\r\n", 1_001_000_000),
        "empty": ("", 0),
    }
    with pytest.raises(ValueError, match="leads out"):
        write_named_files(
            create_df(spark, [(1, "../a", 0)], NAMES), lines_df, str(tmp_path), 2
        )


def test_small_files_are_packed_into_fewer_tasks(spark, tmp_path):
    num_files = 12 * spark.sparkContext.defaultParallelism + 32
    paths = [
        deliver(tmp_path / f"{n:05}.csv", [{"raw_job_id": n}]) for n in range(num_files)
    ]
    with measured(spark) as metrics:
        rows = read_export(spark, paths).select("row_id", "raw_job_id").collect()
    assert [int(row.raw_job_id) for row in sorted(rows)] == list(
        range(num_files)
    ) and 0 < metrics["widest"] < num_files


def test_task_count_is_bounded_across_csv_layouts(spark, tmp_path):
    num_layouts = 18
    files_per_layout = spark.sparkContext.defaultParallelism
    for n in range(num_layouts * files_per_layout):
        (tmp_path / f"{n:05}.csv").write_text(f"id,c{n % num_layouts:02}\n{n:05},x\n")
    layout_dfs = [
        layout.records for layout in CsvDelivery(spark, str(tmp_path)).layouts(EXPORT)
    ]
    assert [df.columns[1] for df in layout_dfs] == [
        f"c{n:02}" for n in range(num_layouts)
    ]
    with measured(spark) as metrics:
        rows = union_by_name(*[df.select("id") for df in layout_dfs]).collect()
    assert sorted(int(row.id) for row in rows) == list(
        range(num_layouts * files_per_layout)
    )
    assert 0 < metrics["widest"] <= target_parallelism(spark) + num_layouts


def test_header_detection_reads_one_row_per_small_file(spark, tmp_path):
    for n in range(5):
        (tmp_path / f"{n}.csv").write_text("a,b\n" + "1,2\n" * 1000)
    with measured(spark) as metrics:
        delivery = CsvDelivery(spark, str(tmp_path))
    assert [layout.records.count() for layout in delivery.layouts(EXPORT)] == [
        5000
    ] and metrics["rows_read"] == 5


def test_whole_file_and_line_reads_detect_same_header(spark, tmp_path):
    texts = [
        "é,b\n1,2",
        "\ufeffé,b\n1,2\n",
        "\n\né,b\n1,2\n",
        "\r\né,b\r\n1,2\r\n",
        "é,b\r1,2\r",
        "\ufeff\n\r",
        "",
    ]
    for n, text in enumerate(texts):
        for suffix in ("csv", "txt"):
            (tmp_path / f"{n}.{suffix}").write_bytes(text.encode())
    layouts = list(CsvDelivery(spark, str(tmp_path)).layouts(EXPORT))
    stems_per_layout = [
        "".join(sorted(Path(path).stem for (path,) in layout.files.collect()))
        for layout in layouts
    ]
    assert stems_per_layout == ["001122", "33", "44"]
    assert [
        row for layout in layouts for row in layout.records.select("é", "b").collect()
    ] == [("1", "2")] * 10


@pytest.mark.usefixtures("without_broadcasts")
def test_records_are_parsed_once_when_file_list_is_not_broadcast(spark, tmp_path):
    for file_index in range(4):
        deliver(
            tmp_path / f"{file_index}.csv",
            [{"raw_job_id": 500 * file_index + n} for n in range(500)],
        )
    with measured(spark) as metrics:
        rows = (
            read_export(spark, str(tmp_path)).select("row_id", "raw_job_id").collect()
        )
    assert [int(row.raw_job_id) for row in sorted(rows)] == list(
        range(2000)
    ) and 2000 <= metrics["rows_read"] < 3000


def test_wide_row_config_is_restored_on_exit(spark):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    with for_wide_rows(spark):
        with for_wide_rows(spark):
            pass
        assert spark.conf.get(config_key) == "8000"
    assert spark.conf.get(config_key, None) is None


def test_empty_files_are_listed_without_per_file_calls(spark, tmp_path):
    for n in range(40):
        (tmp_path / f"{n:02}.csv").touch()
        os.utime(tmp_path / f"{n:02}.csv", ns=(0, n * 1_000_000 + 999))
    with mock.patch.object(files, "locate", wraps=files.locate) as locate_spy:
        mtimes_df = (
            files.list_files(spark, str(tmp_path))
            .orderBy("path")
            .selectExpr("unix_millis(updated_at)")
        )
    assert [millis for (millis,) in mtimes_df.collect()] == list(
        range(40)
    ) and locate_spy.call_count < 10


def test_only_large_versions_are_split_into_multiple_files(spark, tmp_path):
    rows = [
        {"index": text, "raw_description": text, "raw_skills": text}
        for text in EDGE_CASE_TEXTS
    ]
    export_df = create_df(
        spark,
        [row | {"row_id": n, "file_id": min(n, 2) - 1} for n, row in enumerate(rows)],
        EXPORT,
    )
    land_export_versions(export_df, str(tmp_path), rows_per_file=6)
    file_counts = {
        folder.name: len(list(folder.iterdir())) for folder in tmp_path.iterdir()
    }
    assert file_counts == {"version=-1": 1, "version=0": 1, "version=1": 3}
    assert_same_rows(
        read_export(spark, [str(folder) for folder in tmp_path.iterdir()]), export_df
    )
