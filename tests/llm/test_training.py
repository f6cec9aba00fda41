"""Tests for the labelled sampling and probability calibration shared by the classifiers."""

from collections import Counter

import numpy as np
import pytest

from starload.llm.training import SampleBound, calibrate, draw_labelled_sample
from tests.helpers import create_df
from tests.llm.helpers import LABELS_SCHEMA, documents, generate_text


def build_labelled_sample(spark, texts, labels, sample_bound, partitions=1):
    labels_df = create_df(
        spark,
        [(doc_id, label, None) for doc_id, label in enumerate(labels)],
        LABELS_SCHEMA,
    )
    return draw_labelled_sample(
        documents(spark, texts).repartition(partitions),
        labels_df,
        "quality",
        sample_bound,
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    texts = [generate_text(seed, 30) for seed in range(1000)]
    labels = [int(doc_id % 10 > 0) for doc_id in range(1000)]
    sample = build_labelled_sample(spark, texts, labels, SampleBound(rows=100))
    label_counts = Counter(row.label for row in sample.collect())
    assert (
        label_counts.total() == 100
        and min(label_counts.values()) > 35
        and sample.prior == pytest.approx(0.9, abs=0.01)
    )
    assert (
        build_labelled_sample(
            spark, texts, labels, SampleBound(rows=100), partitions=7
        ).collect()
        == sample.collect()
    )
    byte_limited_rows = build_labelled_sample(
        spark, texts, labels, SampleBound(text_bytes=5000)
    ).collect()
    assert 4500 < sum(len(row.text) for row in byte_limited_rows) <= 5000 and {
        row.text for row in byte_limited_rows
    } <= set(texts)


def test_sample_keeps_one_row_per_near_duplicate_group(spark):
    texts = [
        *(f"{generate_text(0, 300)} edit{i}" for i in range(30)),
        generate_text(1),
        generate_text(1),
        None,
        "",
        generate_text(2),
    ]
    assert (
        len(
            build_labelled_sample(
                spark, texts, [1] * 34 + [None], SampleBound()
            ).collect()
        )
        == 2
    )


def test_calibration_recovers_true_odds_from_balanced_sample():
    rng = np.random.default_rng(0)
    is_positive = np.arange(20_000) % 2 == 0
    calibrator = calibrate(
        rng.normal(np.where(is_positive, 1, -1)), is_positive, prior=0.1
    )
    assert (calibrator.slope, calibrator(0)) == pytest.approx((2, 0.1), rel=0.08)


def test_calibration_returns_prior_for_empty_or_constant_scores():
    assert calibrate(np.array([]), np.array([], bool), 0.5)(3) == 0.5
    assert calibrate(np.ones(2), np.array([True, False]), 0.2)(-1e9) == pytest.approx(
        0.2
    )
