"""Tests that replayed deliveries are compressed and round-trip unchanged. All test data is synthetic."""

from datetime import datetime

import pytest

from starload.postings.export import read_export
from starload.postings.feed import read_responses
from starload.postings.sandbox import Sandbox
from starload.streaming import replay
from tests.costs import measured
from tests.helpers import (
    BASE_POSTING,
    assert_same_rows,
    session_settings,
    write_dataset,
)

ROWS = 200
TEXT = 'You will "review" reports,\r\nand plan the café\'s week.\n' * 200


@pytest.fixture
def sandbox(spark, tmp_path):
    export = [
        BASE_POSTING
        | {"row_id": n, "file_id": 1, "raw_job_id": str(n), "raw_description": TEXT}
        for n in range(ROWS)
    ]
    responses = [
        {"response_id": n, "fetched_at": datetime(2024, 1, 1), "body": TEXT}
        for n in range(ROWS)
    ]
    return Sandbox(
        spark,
        write_dataset(
            tmp_path, {"posting_export": export, "search_responses": responses}
        ),
    )


def test_landed_files_are_compressed_and_read_in_place(spark, sandbox):
    with measured(spark) as metrics:
        export_path = sandbox.land_export(sandbox.root)
        feed_path = sandbox.land_responses(sandbox.root)
    assert 0 < metrics["written"] < ROWS * len(TEXT) / 5
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.shuffle.partitions": "64",
        },
    ):
        export_df = read_export(spark, export_path)
    assert all("/exports/" in path for path in export_df.inputFiles())
    assert_same_rows(export_df, sandbox.export())
    assert_same_rows(read_responses(spark, feed_path), sandbox.responses())


def test_stream_replay_batches_are_compressed(spark, sandbox):
    with measured(spark) as metrics:
        replay.EXPORT_SOURCE.land(sandbox.export(), sandbox.path("wave"))
    assert 0 < metrics["written"] < ROWS * len(TEXT) / 5
    assert_same_rows(read_export(spark, sandbox.path("wave")), sandbox.export())
