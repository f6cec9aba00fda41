"""Tests for maximal scoring segments (against brute force) and toxic passage detection in synthetic texts."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm import jobs
from starload.llm.toxicity import (
    Segment,
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.helpers import create_df, parametrize_datasets
from tests.llm.helpers import (
    LABELS_SCHEMA,
    annotate_edge_case_documents,
    documents,
    check_and_label_holdout,
    create_edge_case_documents,
    generate_text,
)

# Nonsense words used as placeholders for real insults.
INSULTS = "grobnik zarfwit vexling"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(seed)} {INSULTS if seed % 5 == 0 else ''} {generate_text(-seed - 1000)}"
        for seed in range(200)
    ]
    labels_df = create_df(
        spark, [(seed, None, int(seed % 5 == 0)) for seed in range(200)], LABELS_SCHEMA
    )
    return train_toxicity_model(documents(spark, texts), labels_df)


def reference_max_scoring_segments(scores, start, end):
    """Select the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    candidates = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    total, _, i, j = max(candidates, default=(0,) * 4)
    return (
        [
            *reference_max_scoring_segments(scores, start, i),
            (i, j, total),
            *reference_max_scoring_segments(scores, j, end),
        ]
        if total > 0
        else []
    )


@given(st.lists(st.integers(-6, 6), max_size=30))
@settings(max_examples=500, deadline=None)
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_segments = [
        Segment(i, i + 1, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    actual = [
        (segment.start, segment.end, segment.score)
        for segment in find_maximal_segments(positive_segments)
    ]
    assert actual == reference_max_scoring_segments(scores, 0, len(scores))


def test_finds_toxic_passages_throughout_long_text(model):
    text = f"İ {generate_text(1, 3000)} {INSULTS} {generate_text(2, 30_000)} {INSULTS.upper()}"
    score, passages = model.assess(text)
    assert score > 0.9 and [text[start:end] for start, end, *_ in passages] == [
        INSULTS,
        INSULTS.upper(),
    ]
    assert model.assess(generate_text(3, 30_000)) == (model.assess("")[0], [])


def test_passage_significance_decreases_with_text_length(model):
    short, long = (
        model.assess(f"{generate_text(4, num_words)} grobniks")[1][0][3]
        for num_words in (10, 1000)
    )
    assert short < long


def test_handles_edge_case_rows(spark, model):
    rows_by_id = annotate_edge_case_documents(
        spark, lambda df: score_toxicity(df, model), "score", "passages"
    )
    assert all(
        0 <= row["score"] < 0.1 and row["passages"] == [] for row in rows_by_id.values()
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(101, 1, 0), (0, 1, 0), (4, 1, None), (None, 1, 1)], 0.25)],
)
def test_missing_class_yields_prior_score(spark, labels, score):
    model = train_toxicity_model(
        create_edge_case_documents(spark), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert model.assess("a")[0] == pytest.approx(score)


@parametrize_datasets("sf0.1")
def test_held_out_accuracy(spark, data_dir):
    rows = check_and_label_holdout(
        jobs.toxic_passages(spark, data_dir), data_dir, "labels", folds=3, remainder=1
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    assert np.mean([row["predicted"] for row in rows if row["toxic"]]) >= 0.85
    assert np.mean([row["predicted"] for row in rows if not row["toxic"]]) <= 0.01
