"""Tests for per-source mixture targets and the rounding of copy counts to meet them."""

import random
from collections import Counter, defaultdict

import pytest

from starload.llm import jobs
from starload.llm.mixing import assign_cyclic_weights, plan_mixture
from tests.helpers import (
    assert_same_rows,
    create_df,
    parametrize_datasets,
    collect_rows,
    read_table_rows,
)
from tests.llm.helpers import DOCUMENTS_SCHEMA, create_edge_case_documents

WEIGHTS_SCHEMA = "source string, weight double"


def create_sized_documents(spark, source_size_pairs):
    rows = [
        (doc_id, "w " * size, None, source)
        for doc_id, (source, size) in enumerate(source_size_pairs)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def assert_targets_are_met(allocations):
    rows_by_source = defaultdict(list)
    for row in allocations:
        rows_by_source[row["source"]].append(row)
        assert row["taken"] == row["size"] * row["copies"] <= 2 * row["size"]
        assert (
            not row["size"]
            or abs(row["copies"] - row["target"] / row["source_size"]) < 1
        )
    for rows in rows_by_source.values():
        assert sum(row["size"] for row in rows) == rows[0]["source_size"]
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = create_sized_documents(
        spark, [(source, 1) for source in [None, "🌱", "￿", "b", "a", "a", "Z", ""]]
    )
    expected = {"": 5, "Z": 2, "a": 1, "b": 5, "￿": 2, "🌱": 1, None: 5}
    assert dict(assign_cyclic_weights(docs_df, [5, 2, 1]).collect()) == expected


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs_df = create_sized_documents(
        spark, [("a", 10), ("b", 300), ("c", 390), (None, 300), ("d", 0)]
    )
    allocations = collect_rows(jobs.plan_corpus_mixture(docs_df).shares())
    # With a 1500-word budget, d and a are capped immediately; b and the null source then get 592 each, and c gets 296.
    assert {row["source"]: row["target"] for row in allocations} == {
        "a": 20,
        "b": 592,
        "c": 296,
        "d": 0,
        None: 592,
    }
    cascaded_allocations = collect_rows(
        jobs.plan_corpus_mixture(
            create_sized_documents(spark, [("a", 10), ("b", 200), ("c", 790)])
        ).shares()
    )
    assert {row["source"]: row["target"] for row in cascaded_allocations} == {
        "a": 20,
        "b": 400,
        "c": 1080,
    }


@pytest.mark.usefixtures("without_broadcasts")
def test_deep_rounding_tree_meets_targets_without_size_bias(spark):
    rng = random.Random(1)
    docs_df = create_sized_documents(
        spark,
        [
            (rng.choice(["hot", "hot", "a", None]), rng.choice([1, 200]))
            for _ in range(4000)
        ],
    )
    weights_df = create_df(
        spark,
        [("hot", 0.3), ("hot", 0.3), ("a", 1.5), (None, 0.9), ("absent", 4.0)],
        WEIGHTS_SCHEMA,
    )
    allocations = collect_rows(
        plan_mixture(docs_df, weights_df, scale=0.75, fan_in=5).shares()
    )
    assert_targets_are_met(allocations)
    for size in (1, 200):
        copies = [
            row["copies"]
            for row in allocations
            if row["source"] == "hot" and row["size"] == size
        ]
        assert sum(copies) / len(copies) == pytest.approx(0.3, abs=0.05)
    assert_same_rows(
        plan_mixture(docs_df.repartition(5), weights_df, scale=0.75, fan_in=5).shares(),
        allocations,
    )


def test_excludes_sources_without_positive_weight(spark):
    docs_df = create_sized_documents(spark, [("a", 5), ("b", 5), ("c", 5), ("d", 5)])
    weights_df = create_df(
        spark, [("a", 1.0), ("b", -1.0), ("c", None)], WEIGHTS_SCHEMA
    )
    assert [
        row.source for row in plan_mixture(docs_df, weights_df).documents().collect()
    ] == ["a", "a"]


def test_replicates_edge_case_rows_unchanged_without_python_udfs(spark, capsys):
    docs_df = create_edge_case_documents(spark)
    mixture = jobs.plan_corpus_mixture(docs_df)
    allocations = collect_rows(mixture.shares())
    mixed_df = mixture.documents()
    expected_counts = Counter()
    for row in allocations:
        expected_counts[row["doc_id"]] += row["copies"]
    assert (
        len(allocations) == docs_df.count()
        and [row["size"] for row in allocations if row["doc_id"] in (0, 1, 2)]
        == [0] * 3
    )
    input_rows = collect_rows(docs_df)
    assert (
        Counter(row["doc_id"] for row in collect_rows(mixed_df) if row in input_rows)
        == +expected_counts
    )
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out
    empty_mixture = jobs.plan_corpus_mixture(docs_df.limit(0))
    assert empty_mixture.shares().collect() == empty_mixture.documents().collect() == []


@parametrize_datasets("sf0.01")
def test_job_allocates_150_percent_of_total_word_count(spark, data_dir):
    allocations = collect_rows(jobs.source_mix(spark, data_dir))
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_table_rows(data_dir, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in allocations} == word_counts
    assert sum(
        {row["source"]: row["target"] for row in allocations}.values()
    ) == pytest.approx(1.5 * sum(word_counts.values()))
    assert_targets_are_met(allocations)
