"""Tests for lossless file round trips and atomic table writes."""

import csv
import os
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from starload.sources import csv_files, files, json_files
from starload.sources.csv_delivery import CsvDelivery
from starload.sources.parquet_files import ensure_parallelism
from starload.sources.tables import KeyedTable, MissingTableError, Table, WorkTable
from tests.helpers import assert_same_rows, create_df, collect_rows, session_settings

KEY_VALUE_SCHEMA = StructType().add("key", "string").add("value", "integer")
EDGE_CASE_TEXTS = [
    "a\r\nb",
    "a\rb",
    "\n",
    '"',
    '""',
    '"quoted"',
    "\\",
    'a\\"b',
    " x ",
    "\t",
    "NA",
    "null",
    "#x",
    "a,b",
    "\x00",
    "\ufeffx",
    "🌱" * 40_000,
    None,
]


@pytest.fixture
def hard_rows(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30, 0, 1), datetime(1500, 3, 1), None] * 6
    amounts = [0.1 + 0.2, 5e-324, float("nan"), float("inf"), float("-inf"), None] * 3
    schema = "first string, time timestamp, amount double, last string"
    return create_df(
        spark,
        zip(
            EDGE_CASE_TEXTS, timestamps, amounts, reversed(EDGE_CASE_TEXTS), strict=True
        ),
        schema,
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_csv_round_trip(spark, tmp_path, hard_rows):
    for _ in range(2):
        csv_files.overwrite_csv(hard_rows, str(tmp_path))
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path), hard_rows.schema), hard_rows
    )


def test_csv_output_is_readable_by_stdlib_parser(tmp_path, hard_rows):
    csv_files.overwrite_csv(hard_rows.coalesce(1), str(tmp_path))
    (csv_path,) = tmp_path.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        assert [row["first"] or None for row in csv.DictReader(file)] == EDGE_CASE_TEXTS


@pytest.mark.usefixtures("without_broadcasts")
def test_json_round_trip(spark, tmp_path, hard_rows):
    json_files.append_json(hard_rows, str(tmp_path))
    assert_same_rows(
        json_files.read_json(spark, str(tmp_path), hard_rows.schema), hard_rows
    )


def test_overwrite_csv_rejects_directory_with_unrelated_files(tmp_path, hard_rows):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        csv_files.overwrite_csv(hard_rows, str(tmp_path))


def test_windows_csv_preserves_embedded_line_breaks(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\ufeffvalue,,,key\r\n1,x,y,"a\r\nb\nc"\r\n2,,,NA\r\n'.encode()
    )
    expected = [
        {"value": 1, "_c1": "x", "_c2": "y", "key": "a\r\nb\nc"},
        {"value": 2, "_c1": None, "_c2": None, "key": "NA"},
    ]
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA), expected
    )


def test_mismatched_csv_headers_fail_unless_read_as_batches(spark, tmp_path):
    (tmp_path / "a.csv").write_text("key,value\na,1\n")
    (tmp_path / "b.csv").write_text("note,key\nx,b\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()
    batches_df = csv_files.read_csv_batches(
        spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], KEY_VALUE_SCHEMA
    )
    assert_same_rows(
        batches_df, create_df(spark, [("a", 1), ("b", None)], KEY_VALUE_SCHEMA)
    )


def read_in_small_chunks(spark, input_dir):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        delivery = CsvDelivery(spark, str(input_dir))
        (layout,) = delivery.layouts(KEY_VALUE_SCHEMA)
    rows = collect_rows(
        layout.records.join(delivery.chunks(), "_chunk").orderBy(
            "chunk_no", "_position"
        )
    )
    return [{name: row[name] for name in KEY_VALUE_SCHEMA.names} for row in rows], len(
        {row["chunk_no"] for row in rows}
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_is_split_on_record_boundaries(spark, tmp_path, line_end):
    rng = random.Random(5)
    texts = [
        "plain",
        'say "hi"',
        'a\n\n"b"\r\nc,\n',
        "\n",
        "spans blocks\n" * 700,
        "one line " * 900,
    ]
    rows = [
        {"key": rng.choices(texts, [9, 9, 30, 3, 1, 1])[0], "value": i}
        for i in range(400)
    ]
    with (tmp_path / "large.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [KEY_VALUE_SCHEMA.names, *(row.values() for row in rows)]
        )
    actual_rows, num_chunks = read_in_small_chunks(spark, tmp_path)
    assert actual_rows == rows and num_chunks > 10


@pytest.mark.parametrize("stray_quotes", [1, 2])
def test_csv_with_stray_quotes_is_not_split(spark, tmp_path, stray_quotes):
    keys = (['disk 5"'] + ["a\nb"] * 900) * stray_quotes
    lines = [
        f'"{key}",{i}\n' if "\n" in key else f"{key},{i}\n"
        for i, key in enumerate(keys)
    ]
    (tmp_path / "a.csv").write_text("".join(["key,value\n", *lines]))
    assert read_in_small_chunks(spark, tmp_path) == (
        [{"key": key, "value": i} for i, key in enumerate(keys)],
        1,
    )


def test_record_with_extra_fields_fails_even_on_count(spark, tmp_path):
    (tmp_path / "a.csv").write_text("key,value\na,1\nb,,\n")
    with pytest.raises(PySparkException, match="Malformed record: b,,"):
        csv_files.read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA).count()


def test_list_files_includes_empty_files(spark, tmp_path):
    for name, text in [("a +%20é.csv", ""), ("b +%20é.csv", "x")]:
        (tmp_path / name).write_text(text)
    listed_files = files.list_files(spark, str(tmp_path)).orderBy("path").collect()
    assert [row[:2] for row in listed_files] == [
        (f"file:{tmp_path}/a +%20é.csv", 0),
        (f"file:{tmp_path}/b +%20é.csv", 1),
    ]


def test_list_files_filters_by_glob_and_modification_time(spark, tmp_path):
    for name, day in [("old.csv", 1), ("new.csv", 3), ("new.txt", 3)]:
        (tmp_path / name).write_text("abc")
        os.utime(tmp_path / name, (0, datetime(2024, 1, day, tzinfo=UTC).timestamp()))
    listed_files = collect_rows(
        files.list_files(spark, str(tmp_path), "*.csv", since=datetime(2024, 1, 1))
    )
    assert listed_files == [
        {
            "path": f"file:{tmp_path}/new.csv",
            "size_bytes": 3,
            "updated_at": datetime(2024, 1, 3),
        }
    ]


def test_parquet_is_repartitioned_only_with_too_few_row_groups(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for name, rows_per_group in [("one group", 1000), ("many groups", 1)]:
        pq.write_table(
            pa.table({"id": range(1000)}),
            tmp_path / name,
            row_group_size=rows_per_group,
        )
    single_group_df, multi_group_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("one group", "many groups")
    )
    assert (
        ensure_parallelism(single_group_df, "id").rdd.getNumPartitions() == parallelism
    )
    assert (
        ensure_parallelism(single_group_df, "id", min_bytes=1 << 20) is single_group_df
    )
    assert ensure_parallelism(multi_group_df, "id") is multi_group_df


def test_missing_table_raises_and_is_not_created_on_write(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"), KEY_VALUE_SCHEMA)
    df = create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    for operation in (table.read, lambda: table.append(df), lambda: table.replace(df)):
        with pytest.raises(MissingTableError):
            operation()
    assert not (tmp_path / "absent").exists()


def test_append_matches_columns_by_name_and_is_idempotent_per_label(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA).create()
    table.append(
        create_df(spark, [(1, "x", "a")], "value int, extra string, key string"),
        "batch-1",
    )
    replayed_df = table.append(
        create_df(spark, [("other", 9)], KEY_VALUE_SCHEMA), "batch-1"
    )
    assert (
        collect_rows(replayed_df)
        == collect_rows(table.read())
        == [{"key": "a", "value": 1}]
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA).create()
    original_df = table.replace(
        create_df(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA)
    )
    failing_df = original_df.withColumn(
        "value", when(col("key") == "b", raise_error("stop")).otherwise(0)
    )
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert_same_rows(table.read(), original_df)
    table.replace(table.read().withColumn("value", col("value") * 2))
    assert_same_rows(
        table.read(), create_df(spark, [("a", 2), ("b", 4)], KEY_VALUE_SCHEMA)
    )


def test_upserts_replace_all_rows_for_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "UPSERTS_BEFORE_COMPACTION", 2)
    table, expected = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).create(),
        {},
    )
    for updates in [
        {"a": [1, 2], "b": [3]},
        {"a": [4]},
        {"c": [5]},
        {"b": [6, 7], "c": [8]},
        {},
        {"a": [9]},
    ]:
        table.upsert(
            create_df(
                spark,
                [(key, value) for key in updates for value in updates[key]],
                KEY_VALUE_SCHEMA,
            )
        )
        expected |= updates
        assert_same_rows(
            table.read(),
            [{"key": key, "value": v} for key in expected for v in expected[key]],
        )


def test_small_upserts_do_not_rewrite_base_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).create()
    base_df = table.replace(spark.range(1000).selectExpr("id AS key", "-1 AS value"))
    for i in range(40):
        table.upsert(
            spark.range(0, 1, 1, 1).selectExpr(f"{i % 30} AS key", f"{i} AS value")
        )
    assert (
        table.read_base().inputFiles() == base_df.inputFiles()
        and len(table.read_appended().inputFiles()) <= 16
    )
    assert dict(table.read().collect()) == {str(n): -1 for n in range(1000)} | {
        str(n % 30): n for n in range(40)
    }


def test_work_table_deletes_only_its_own_snapshots(spark, tmp_path):
    df = create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    Table(spark, str(tmp_path), KEY_VALUE_SCHEMA).create().replace(df)
    for _ in range(3):
        WorkTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(df)
    assert sorted(
        int(snapshot_dir.name.split("-")[0]) for snapshot_dir in tmp_path.iterdir()
    ) == [0, 1, 4]
