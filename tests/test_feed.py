"""Tests comparing the feed jobs with a reference implementation that applies postings sequentially."""

import json
from collections import Counter

import pytest

from starload.plans import stages
from starload.postings.sandbox import Sandbox
from starload.quality.feed import feed_change_log
from starload.streaming.loads import stream_document_upsert, stream_feed_star_load
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    parametrize_datasets,
    collect_rows,
    read_table_rows,
)

pytestmark = parametrize_datasets("sf0.01", "tricky_json", "empty")


def read_sorted_responses(data_dir):
    return sorted(
        read_table_rows(data_dir, "search_responses"),
        key=lambda response: response["response_id"],
    )


def canonicalise_json(doc):
    """Serialize to canonical JSON for comparison: `1.0` equals `1`, but `true` does not."""
    return json.dumps(json.loads(json.dumps(doc), parse_int=float), sort_keys=True)


def test_postings_are_exploded_and_typed(spark, data_dir):
    expected = [
        {name: response[name] for name in ("response_id", "fetched_at")}
        | {"pos": pos, "job_id": by_hand.null_if_wrong_type(posting.get("job_id"), str)}
        | by_hand.extract_declared_fields(posting)
        for response in read_sorted_responses(data_dir)
        for pos, posting in by_hand.extract_postings(response)
    ]
    assert_same_rows(stages.explode_feed_postings(spark, data_dir), expected)


def test_landing_responses_again_creates_no_duplicates(spark, data_dir):
    sandbox = Sandbox(spark, data_dir)
    responses_df = sandbox.responses()
    stages.land_responses(
        responses_df.filter("response_id % 2 = 0"), sandbox.path("feed")
    )
    stages.land_responses(responses_df, sandbox.path("feed"))
    assert_same_rows(
        stages.land_responses(responses_df, sandbox.path("feed")), responses_df
    )


@pytest.mark.parametrize("job", [stages.upsert_feed_documents, stream_document_upsert])
def test_documents_are_merged_field_by_field(spark, data_dir, job):
    reference = by_hand.ReferenceWarehouse(data_dir)
    reference.upsert(read_sorted_responses(data_dir))
    expected = [
        {
            "job_id": job_id,
            "seen_at": seen_at,
            "field_names": ",".join(sorted(doc)),
            "doc": canonicalise_json(doc),
        }
        | {
            name: by_hand.extract_declared_fields(doc)[name]
            for name in (*by_hand.MAIN_FIELDS, "posted_at")
        }
        for job_id, (seen_at, doc) in reference.documents.items()
    ]
    actual = [
        row | {"doc": canonicalise_json(json.loads(row["doc"]))}
        for row in collect_rows(job(spark, data_dir))
    ]
    assert_same_rows(actual, expected)


def test_upsert_is_idempotent(spark, data_dir, tmp_path):
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse("posting_documents")
    feed_path = sandbox.land_responses(str(tmp_path))
    snapshots = []
    for _ in range(2):
        stages.run_feed_upsert(feed_path, warehouse)
        documents = collect_rows(warehouse.documents.read())
        snapshots.append(
            [
                row | {"doc": canonicalise_json(by_hand.parse_json_object(row["doc"]))}
                for row in documents
            ]
        )
    assert_same_rows(*snapshots)
    assert_same_rows(
        warehouse.rejects.read(),
        by_hand.ReferenceWarehouse(data_dir).upsert(read_sorted_responses(data_dir)),
    )


def test_upsert_outcomes_compare_documents_as_json_values(spark, data_dir):
    reference = by_hand.ReferenceWarehouse(data_dir)
    before = dict(reference.documents)
    reference.upsert(read_sorted_responses(data_dir))
    counts = Counter(inserted=0, updated=0, unchanged=0, untouched=0)
    for job_id, document in reference.documents.items():
        if job_id not in before:
            counts["inserted"] += 1
        elif document is before[job_id]:
            counts["untouched"] += 1
        else:
            counts[
                (
                    "unchanged"
                    if canonicalise_json(document[1])
                    == canonicalise_json(before[job_id][1])
                    else "updated"
                )
            ] += 1
    expected = [
        {"outcome": outcome, "documents": count} for outcome, count in counts.items()
    ]
    assert_same_rows(stages.count_upsert_outcomes(spark, data_dir), expected)


def test_change_log_records_field_changes_per_posting(spark, data_dir):
    reference = by_hand.ReferenceWarehouse(data_dir)
    expected = []
    for response in read_sorted_responses(data_dir):
        for pos, posting in by_hand.extract_postings(response):
            job_id = by_hand.null_if_wrong_type(posting.get("job_id"), str)
            for name in (
                set(by_hand.MAIN_FIELDS) & posting.keys()
                if job_id in reference.documents
                else ()
            ):
                old, new = (
                    by_hand.extract_declared_fields(doc)[name]
                    for doc in (reference.documents[job_id][1], posting)
                )
                if old != new:
                    change_key = {
                        "response_id": response["response_id"],
                        "pos": pos,
                        "field": name,
                    }
                    expected.append(
                        change_key
                        | {"job_id": job_id, "old_value": old, "new_value": new}
                    )
            reference.apply(posting, response["fetched_at"])
    assert_same_rows(feed_change_log(spark, data_dir), expected)


def test_posting_is_loaded_when_document_first_becomes_complete(spark, data_dir):
    expected = by_hand.ReferenceWarehouse(data_dir).stream_feed(
        read_sorted_responses(data_dir)
    )
    assert_same_rows(stream_feed_star_load(spark, data_dir), expected)
