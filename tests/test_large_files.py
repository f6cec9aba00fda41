"""Tests that splitting a large CSV file shuffles little of its content. All test data is synthetic."""

import csv
import random

import pytest

from starload.sources.csv_delivery import CsvDelivery
from tests.costs import measured
from tests.helpers import assert_same_rows, session_settings
from tests.test_sources import KEY_VALUE_SCHEMA, read_in_small_chunks


@pytest.fixture
def large_file(tmp_path):
    rng = random.Random(3)
    rows = [
        {"key": f"{rng.randbytes(2000).hex()}\n\n{n}", "value": n} for n in range(30)
    ]
    with (tmp_path / "large.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [KEY_VALUE_SCHEMA.names, *(row.values() for row in rows)]
        )
    return rows


def test_large_file_content_is_not_shuffled(spark, tmp_path, large_file):
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "30000"}
    ), measured(spark) as metrics:
        (layout,) = CsvDelivery(spark, str(tmp_path)).layouts(KEY_VALUE_SCHEMA)
    assert_same_rows(layout.records.select(*KEY_VALUE_SCHEMA.names), large_file)
    assert layout.records.select("_chunk").distinct().count() > 3
    assert 0 < metrics["shuffled"] < (tmp_path / "large.csv").stat().st_size / 10


@pytest.mark.usefixtures("without_broadcasts")
def test_large_file_is_split_correctly_without_broadcast_joins(
    spark, tmp_path, large_file
):
    rows, num_chunks = read_in_small_chunks(spark, tmp_path)
    assert rows == large_file and num_chunks > 10
