"""Tests for language identification on held-out, unknown-language and edge-case texts."""

import random
import string

import numpy as np
import pytest

from starload.llm import jobs
from starload.llm.language import identify_language, train_language_model
from tests.helpers import create_df, parametrize_datasets
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    annotate_edge_case_documents,
    check_and_label_holdout,
    create_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, lang=lang), lang, None)
        for doc_id, lang in enumerate([*SYLLABLES] * 40)
    ]
    return train_language_model(
        create_df(spark, rows, DOCUMENTS_SCHEMA), steps_per_language=1000
    )


def test_predicts_language_of_unseen_texts(model):
    for seed, lang in enumerate([*SYLLABLES] * 20, start=1000):
        predicted, score = model.predict(generate_text(seed, 20, lang).upper())
        assert predicted == lang and score > 0.9


def test_prediction_uses_full_text_not_just_prefix(model):
    assert (
        model.predict(
            generate_text(1, 20_000, "aa") + " " + generate_text(2, 60_000, "cc")
        )[0]
        == "cc"
    )


def test_rejects_unknown_scripts_and_gibberish(model):
    # Synthetic test inputs.
    gibberish = "".join(
        random.Random(0).choices(string.ascii_lowercase + "    ", k=600)
    )
    assert all(
        model.predict(text)[1] < 0.5
        for text in ["это совсем другой язык " * 9, "東京の天気" * 30, gibberish]
    )


def test_handles_edge_case_rows(spark, model):
    added_columns = "lang_pred", "score", "accepted"
    rows_by_id = annotate_edge_case_documents(
        spark, lambda df: identify_language(df, model), *added_columns
    )
    assert {
        tuple(rows_by_id[doc_id][name] for name in added_columns)
        for doc_id in (0, 1, 2, 3, 6, None)
    } == {("und", 0, False)}
    assert (
        rows_by_id[4]["lang_pred"] in SYLLABLES
        and rows_by_id[100]["lang_pred"] == "aa"
        and rows_by_id[100]["accepted"]
    )


def test_training_handles_edge_case_and_empty_input(spark):
    baseline_model, repartitioned_model = (
        train_language_model(
            create_edge_case_documents(spark).repartition(n), steps_per_language=200
        )
        for n in (1, 3)
    )
    assert baseline_model.predict(generate_text(5))[0] == "aa" and np.array_equal(
        baseline_model.embeddings, repartitioned_model.embeddings
    )
    assert train_language_model(create_edge_case_documents(spark).limit(0)).predict(
        "words"
    ) == ("und", 0)


@parametrize_datasets("sf0.001", "sf0.01")
def test_held_out_accuracy(spark, data_dir):
    rows = check_and_label_holdout(
        jobs.language_id(spark, data_dir), data_dir, "documents"
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] and row["accepted"] for row in rows])
        >= 0.97
    )
