"""Tests for text statistics, learned quality rules and the compression classifier."""

import random
import re

import numpy as np
import pytest

from starload.llm import jobs
from starload.llm.compression import score_quality, train_compression_model
from starload.llm.decision_lists import Condition, Rule, learn_rules
from starload.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    learn_quality_rules,
)
from tests.helpers import create_df, parametrize_datasets, collect_rows, read_table_rows
from tests.llm.helpers import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    annotate_edge_case_documents,
    collect_by_id,
    documents,
    check_and_label_holdout,
    create_edge_case_documents,
    generate_text,
)

ONLY_GOOD_LABELS = [(101, 1, 0), (0, 1, 0), (4, None, 0), (5, 7, 0), (None, 0, 0)]


def generate_corrupted_text(seed, num_words=80):
    """Generate low-quality synthetic text by inserting symbols between words."""
    return generate_text(seed, num_words).replace(" ", "### ")


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        generate_text(seed) if seed % 4 else generate_corrupted_text(seed)
        for seed in range(240)
    ]
    return documents(spark, texts), create_df(
        spark, [(seed, int(seed % 4 > 0), None) for seed in range(240)], LABELS_SCHEMA
    )


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(
            line in lines[:i]
            for i, line in enumerate(lines)
            if re.search(r"[^\x20\x09-\x0D]", line)
        ),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigrams.count(trigram) > 1
                for k in range(3)
            }
        ),
    }


def test_counts_match_brute_force(spark):
    rng, fragments = random.Random(3), [
        "a ",
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        "\r\n",
        "é#\t",
        "\xa0",
        "\x1c",
        "<|>\x0b",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        *("".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(200)),
    ]
    for row in collect_rows(apply_quality_rules(documents(spark, texts), [])):
        expected = reference_quality_counts(row["text"] or "")
        base_failed = (
            expected["n_words"] < 50
            or 2 * expected["n_repeat_words"] > expected["n_words"]
        )
        assert (
            row.items()
            >= (
                expected
                | {"base_failed": base_failed, "kept": not base_failed, "rule": None}
            ).items()
        )


def test_sequential_covering_learns_conjunction_and_threshold_from_noisy_labels():
    rng = np.random.default_rng(4)
    train, test = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def get_true_labels(features):
        return (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)

    rules = learn_rules(train, get_true_labels(train) ^ (rng.random(4000) < 0.03))
    assert len(rules) <= 6
    assert (
        np.any([rule.holds(test) for rule in rules], axis=0) == get_true_labels(test)
    ).mean() > 0.98


def test_reports_first_matching_rule(spark):
    symbol_condition = Condition("symbols_per_word", ">", 1)
    length_condition = Condition("mean_word_length", "<=", 50)
    rules = [Rule((symbol_condition, length_condition)), Rule((length_condition,))]
    result_df = apply_quality_rules(
        documents(spark, [generate_corrupted_text(1), generate_text(1), "x" * 51]),
        rules,
    )
    assert [row.rule for row in result_df.orderBy("doc_id").collect()] == [
        f"{symbol_condition} AND {length_condition}",
        str(length_condition),
        None,
    ]


def test_rules_handle_edge_case_rows(spark, labelled):
    rules = learn_quality_rules(*labelled)
    added_columns = (*COUNT_COLUMNS, "base_failed", "rule", "kept")
    rows_by_id = annotate_edge_case_documents(
        spark, lambda df: apply_quality_rules(df, rules), *added_columns
    )
    assert len(rules) == 1 and {
        doc_id for doc_id, row in rows_by_id.items() if row["kept"]
    } == {100, 101}


def test_compression_model_scores_unseen_and_edge_case_rows(spark, labelled):
    model = train_compression_model(*labelled)
    assert all(
        model.score(generate_corrupted_text(seed))[0] < 0.1
        and model.score(generate_text(seed))[0] > 0.9
        for seed in range(500, 520)
    )
    assert (
        model.score(f"{generate_text(1, 2000)} {generate_corrupted_text(2, 20_000)}")[0]
        < 0.3
    )
    rows_by_id = annotate_edge_case_documents(
        spark, lambda df: score_quality(df, model), "score", "accepted"
    )
    assert [rows_by_id[doc_id]["score"] for doc_id in (0, 1, 2, None)] == [
        0
    ] * 4 and rows_by_id[100]["accepted"]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), (ONLY_GOOD_LABELS, 0.75)])
def test_missing_class_yields_no_rules_and_prior_score(spark, labels, score):
    training_dfs = create_edge_case_documents(spark), create_df(
        spark, labels, LABELS_SCHEMA
    )
    assert learn_quality_rules(*training_dfs) == ()
    assert train_compression_model(*training_dfs).score(
        generate_corrupted_text(1)
    ) == pytest.approx((score,))


@parametrize_datasets("sf0.1")
def test_compression_model_held_out_accuracy(spark, data_dir):
    rows = check_and_label_holdout(
        jobs.quality_scores(spark, data_dir), data_dir, "labels"
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    assert np.mean([row["predicted"] for row in rows if row["quality"]]) >= 0.99
    assert np.mean([row["predicted"] for row in rows if not row["quality"]]) <= 0.1


@parametrize_datasets("sf0.1")
def test_rules_held_out_accuracy(spark, data_dir):
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    result_df = apply_quality_rules(
        docs_df, learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = (
        result_df.filter("doc_id % 2 = 1 AND NOT base_failed")
        .join(labels_df, "doc_id")
        .select("kept", "quality")
    )
    assert np.mean([row.kept == row.quality for row in held_out_df.collect()]) >= 0.99


@parametrize_datasets("sf0.001")
def test_rules_job_classifies_every_document(spark, data_dir):
    rows_by_id = collect_by_id(jobs.quality_verdicts(spark, data_dir))
    assert (
        rows_by_id.keys()
        == collect_by_id(read_table_rows(data_dir, "documents")).keys()
    )
    assert all(
        row["kept"] == (not row["base_failed"] and row["rule"] is None)
        for row in rows_by_id.values()
    )
