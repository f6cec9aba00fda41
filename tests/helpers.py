"""Helpers for building small test inputs and comparing results regardless of row order."""

import csv
import math
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.postings.dataset import TABLES, table_path
from starload.postings.schema import EXPORT_COLUMNS
from starload.sources.tables import Table

# Disabling broadcasts forces every lookup to use a salted join. Results must not depend on the session time zone.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}
BASE_POSTING = {
    "raw_title": "Analyst",
    "raw_company_name": "Acme",
    "raw_location": "Oslo, NO",
    "raw_via": "via Jobs",
}


def parametrize_datasets(*names):
    """Run a test once per named dataset, passed as `data_dir`."""
    return pytest.mark.parametrize("data_dir", names, indirect=True)


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_jobs_concurrently(spark, jobs, data_dir, settings):
    """Return a future with each job's rows. Jobs run concurrently because no single job uses all cores."""
    with session_settings(spark, settings), ThreadPoolExecutor(max_workers=5) as pool:
        return {
            job: pool.submit(lambda job: collect_rows(job(spark, data_dir)), job)
            for job in dict.fromkeys(jobs)
        }


class Crash(Exception):
    """Simulates a crash of the entire application."""


@contextmanager
def crash_at(table_name, after_write=False):
    """Inject a failure just before or just after the first write to a table."""
    original_write = Table._write

    def crashing_write(table, *args):
        if table.name == table_name and not after_write:
            raise Crash
        result = original_write(table, *args)
        if table.name == table_name:
            raise Crash
        return result

    with mock.patch.object(Table, "_write", crashing_write), pytest.raises(
        (Crash, StreamingQueryException)
    ) as exc_info:
        yield
    assert "Crash" in repr(exc_info.value) + str(exc_info.value)


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. Missing values are null and timestamps are UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_dataset(data_dir, tables):
    """Write a dataset from lists of dicts. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema, timestamp_utc=False)
        )
        pq.write_table(table, table_path(data_dir, name))
    return str(data_dir)


def deliver(path, rows, day=1, columns=EXPORT_COLUMNS, line_end="\r\n"):
    """Write a CSV export in the upstream producer's format, without delivery IDs."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(
            [
                "" if name.startswith("unnamed") else name.replace("raw_", "any_")
                for name in columns
            ]
        )
        writer.writerows(
            [(BASE_POSTING | row).get(name) for name in columns] for row in rows
        )
    os.utime(path, (0, datetime(2024, 1, day, tzinfo=UTC).timestamp()))
    return str(path)


def read_table_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_rows(rows):
    """Collect a DataFrame as dicts with naive UTC timestamps, or convert any other iterable to a list."""
    if not isinstance(rows, DataFrame):
        return list(rows)
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in rows.toArrow().to_pylist()
    ]


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row):
    values = [value for _, value in sorted(row.items())]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0:.6g}" for value in values if isinstance(value, float)
    ]


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or repr(
            actual
        ) == repr(expected)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, ignoring row and column order."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ in {actual_row.keys() ^ expected_row.keys()}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, expected): {mismatches} in {actual_row}"
