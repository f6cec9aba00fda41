"""Tests that streams recover from mid-batch crashes without data loss or duplicates, regardless of batch boundaries."""

from functools import partial

import pytest

from starload.plans.stages_sql import VALIDATED_EXPORT
from starload.postings.export import check_export
from starload.postings.sandbox import Sandbox
from starload.postings.schema import STAR_TABLES
from starload.sources.tables import Table
from starload.streaming import loads, monitors, outcomes_sql
from starload.streaming.replay import (
    EXPORT_SOURCE,
    FEED_SOURCE,
    FILE_EVENTS_SOURCE,
    replay,
    split_by_range,
)
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    crash_at,
    parametrize_datasets,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)

pytestmark = parametrize_datasets("tricky_json")


def with_crash_after_write(table_name, start_query):
    """Wrap `start_query` so the query crashes right after writing the table, then restarts from table state alone."""

    def crash_and_restart(*streams, schedule):
        with crash_at(table_name, after_write=True):
            start_query(*streams, schedule=schedule).awaitTermination()
        query = start_query(*streams, schedule=schedule)
        query.awaitTermination()
        assert query.recentProgress and not any(
            progress.stateOperators for progress in query.recentProgress
        )
        return query

    return crash_and_restart


@pytest.mark.parametrize(
    ("start", "open_table", "deliveries", "statement"),
    [
        (
            monitors.start_file_triggers,
            monitors.trigger_table,
            [FILE_EVENTS_SOURCE],
            outcomes_sql.FILE_TRIGGERS,
        ),
        (
            monitors.start_board_counts,
            monitors.board_count_table,
            [EXPORT_SOURCE],
            outcomes_sql.BOARD_COUNTS,
        ),
        (
            monitors.start_listing_spells,
            monitors.spell_table,
            [EXPORT_SOURCE],
            outcomes_sql.LISTING_SPELLS,
        ),
        (
            monitors.start_source_match,
            monitors.match_table,
            [EXPORT_SOURCE, FEED_SOURCE],
            outcomes_sql.SOURCE_MATCHES,
        ),
    ],
    ids=["triggers", "counts", "spells", "matches"],
)
def test_monitors_are_idempotent_on_batch_replay(
    spark, data_dir, start, open_table, deliveries, statement
):
    sandbox = Sandbox(spark, data_dir)
    table = open_table(spark, sandbox.path("output"))
    start_query = with_crash_after_write(
        "output", lambda *streams, schedule: start(*streams, table, schedule)
    )
    replay(sandbox, start_query, *deliveries, waves=2)
    assert_same_rows(table.read(), run_duckdb_query(data_dir, statement))


def test_validation_recovers_from_crash_between_output_writes(spark, data_dir):
    sandbox = Sandbox(spark, data_dir)
    schema = check_export(sandbox.export()).drop("file_id").schema
    valid_table, rejected_table = (
        Table(spark, sandbox.path(name), schema).create()
        for name in ("valid", "rejected")
    )
    start_query = partial(
        loads.start_validation, valid=valid_table, rejected=rejected_table
    )
    replay(
        sandbox, with_crash_after_write("valid", start_query), EXPORT_SOURCE, waves=2
    )
    for table in (valid_table, rejected_table):
        assert_same_rows(
            table.read(),
            run_duckdb_query(
                data_dir, f"{VALIDATED_EXPORT} WHERE status = '{table.name}'"
            ),
        )


def test_export_load_does_not_duplicate_dimension_rows_or_rejects(spark, data_dir):
    sandbox = Sandbox(spark, data_dir)
    reference = by_hand.ReferenceWarehouse(data_dir)
    warehouse = sandbox.warehouse(*STAR_TABLES)
    replay(
        sandbox,
        with_crash_after_write(
            "fact_job", partial(loads.start_export_load, warehouse=warehouse)
        ),
        EXPORT_SOURCE,
        waves=2,
    )
    # A row with a duplicate job ID adds dimension values only if it arrives in the batch that first loads that ID.
    for batch_df in split_by_range(sandbox.read("posting_export"), "row_id", 2):
        reference.load_star(by_hand.stage_export(collect_rows(batch_df))[0])
    reference.assert_star_equals(warehouse)
    assert_same_rows(
        warehouse.rejects.read(),
        by_hand.stage_export(read_table_rows(data_dir, "posting_export"))[1],
    )


def test_feed_load_replays_batch_after_documents_were_updated(spark, data_dir):
    sandbox = Sandbox(spark, data_dir)
    reference = by_hand.ReferenceWarehouse(data_dir)
    warehouse = sandbox.warehouse("posting_documents", *STAR_TABLES)
    completed_table = Table(
        spark, sandbox.path("completed"), loads.COMPLETED_POSTINGS_SCHEMA
    ).create()
    start_query = partial(
        loads.start_feed_load, warehouse=warehouse, completed=completed_table
    )
    replay(
        sandbox,
        with_crash_after_write("posting_documents", start_query),
        FEED_SOURCE,
        waves=2,
    )
    responses = read_table_rows(data_dir, "search_responses")
    reference.stream_feed(responses)
    reference.assert_star_equals(warehouse)
    reference.assert_documents_equal(warehouse)
    assert_same_rows(
        warehouse.rejects.read(), by_hand.ReferenceWarehouse(data_dir).upsert(responses)
    )
