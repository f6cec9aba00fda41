"""Tests for model accuracy on held-out data, edge-case inputs and label leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, when

from starload.models import remote, roles, salary, tagging, titles, volume
from starload.models.features import TRAIN_BEFORE
from starload.postings.dataset import read_table
from starload.postings.schema import FACTS
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    create_df,
    parametrize_datasets,
    collect_rows,
    read_table_rows,
)

on_all_datasets = parametrize_datasets("sf0.01", "sf0.1", "awkward", "empty")


def check_and_group_by_split(predictions_df, data_dir, is_labelled):
    """Assert that each fact is assigned to the expected split.

    Return the train and test facts merged with their predictions, followed by all prediction rows.
    """
    predictions = collect_rows(predictions_df)
    facts = read_table_rows(data_dir, "fact_job")
    predictions_by_id = {row["job_id"]: row for row in predictions}
    splits = defaultdict(list)
    assert len(predictions) == len(facts)
    for fact in facts:
        before_cutoff = fact["timestamp"] is not None and fact["timestamp"] < datetime(
            2023, 10, 1
        )
        split = (
            ("train" if before_cutoff else "test")
            if is_labelled(fact)
            else "unlabelled"
        )
        assert predictions_by_id[fact["job_id"]]["split"] == split
        splits[split].append(fact | predictions_by_id[fact["job_id"]])
    return splits["train"], splits["test"], predictions


def has_skill_list(fact):
    return fact["skills"] is not None


@on_all_datasets
def test_salary_estimator_beats_median_baseline(spark, data_dir):
    train, test, predictions = check_and_group_by_split(
        salary.salary_estimator(spark, data_dir), data_dir, by_hand.has_pay
    )
    assert all(
        (
            0 < row["estimated_salary"] < math.inf
            if train
            else row["estimated_salary"] is None
        )
        for row in predictions
    )
    if len(train) >= 300:
        actual = np.array([row["salary"] for row in test])
        model_error = np.median(
            np.abs(actual - [row["estimated_salary"] for row in test])
        )
        baseline_error = np.median(
            np.abs(actual - np.median([row["salary"] for row in train]))
        )
        assert model_error <= 0.6 * baseline_error


@on_all_datasets
def test_remote_classifier_meets_auc_threshold(spark, data_dir):
    train, test, predictions = check_and_group_by_split(
        remote.remote_work_classifier(spark, data_dir), data_dir, has_skill_list
    )
    assert all(0 <= row["remote_probability"] <= 1 for row in predictions)
    if len(train) >= 300:
        scores = np.array([row["remote_probability"] for row in test])
        is_remote = np.array([row["wfh"] == "True" for row in test])
        area_under_curve = (
            np.sign(np.subtract.outer(scores[is_remote], scores[~is_remote])).mean() + 1
        ) / 2
        assert area_under_curve >= 0.85


@on_all_datasets
def test_skill_tagger_meets_f1_threshold(spark, data_dir):
    train, test, predictions = check_and_group_by_split(
        tagging.skill_tagger(spark, data_dir), data_dir, has_skill_list
    )
    vocabulary = {skill for row in train for skill in by_hand.parse_tags(row["skills"])}
    for row in predictions:
        tags = sorted(by_hand.parse_tags(row["predicted_skills"]) & vocabulary)
        assert (
            row["predicted_skills"] == "[" + ", ".join(f"'{tag}'" for tag in tags) + "]"
        )
    if len(train) >= 300:
        actual, predicted = (
            {
                (row["job_id"], skill)
                for row in test
                for skill in by_hand.parse_tags(row[column])
            }
            for column in ("skills", "predicted_skills")
        )
        assert 2 * len(actual & predicted) / (len(actual) + len(predicted)) >= 0.8


@parametrize_datasets("tricky_json")
@pytest.mark.parametrize("training_facts", [1, 200])
def test_models_train_on_small_edge_case_datasets(
    spark, data_dir, tmp_path, training_facts
):
    facts = read_table_rows(data_dir, "fact_job")
    train_override = {"timestamp": datetime(2023, 1, 1)}
    minimal_fact = train_override | {
        "job_id": "bare",
        "salary": 1e300,
        "skills": "['sql']",
    }
    df = create_df(
        spark,
        [
            minimal_fact,
            *[f | train_override for f in facts[: training_facts - 1]],
            *facts[training_facts:],
        ],
        FACTS,
    )
    assert all(
        0 < row[2] < math.inf
        for row in salary.estimate_salaries(df, str(tmp_path / "a")).collect()
    )
    assert all(
        0 <= row[2] <= 1
        for row in remote.classify_remote(df, str(tmp_path / "b")).collect()
    )
    assert tagging.tag_skills(df).count() == df.count()


@parametrize_datasets("sf0.01")
def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    facts_df = read_table(spark, data_dir, "fact_job")
    before_cutoff = col("timestamp") < TRAIN_BEFORE
    perturbed_labels = {
        "salary": col("salary") * 7,
        "wfh": lit("True"),
        "skills": concat("skills", lit("'leak'")),
    }
    perturbed_df = facts_df.withColumns(
        {
            name: when(before_cutoff, col(name)).otherwise(value)
            for name, value in perturbed_labels.items()
        }
    )
    for name, predict in [
        ("salary", salary.estimate_salaries),
        ("remote", remote.classify_remote),
    ]:
        assert_same_rows(
            predict(perturbed_df, f"{tmp_path}/{name}-changed"),
            predict(facts_df, f"{tmp_path}/{name}"),
        )
    assert_same_rows(tagging.tag_skills(perturbed_df), tagging.tag_skills(facts_df))
    history_df = facts_df.filter("timestamp < '2023-12-04'")
    assert_same_rows(
        *(volume.forecast_volumes(df).drop("actual") for df in (history_df, facts_df))
    )


@on_all_datasets
def test_role_clusters_are_compact_with_exact_centroid_distances(spark, data_dir):
    tags = {
        f["job_id"]: frozenset(t)
        for f in read_table_rows(data_dir, "fact_job")
        if (t := by_hand.parse_tags(f["skills"]))
    }
    assignments = collect_rows(roles.role_clusters(spark, data_dir))
    assert sorted(row["job_id"] for row in assignments) == sorted(tags)
    assert len({(tags[row["job_id"]], row["cluster"]) for row in assignments}) == len(
        set(tags.values())
    )
    vocabulary = sorted(set().union(*tags.values()))
    points = np.array(
        [[skill in tags[row["job_id"]] for skill in vocabulary] for row in assignments],
        float,
    )
    clusters, distances = (
        np.array([row[name] for row in assignments]) for name in ("cluster", "distance")
    )
    for cluster in set(clusters):
        members = points[clusters == cluster]
        assert 0 <= cluster < 12
        assert distances[clusters == cluster] == pytest.approx(
            ((members - members.mean(0)) ** 2).sum(1), abs=1e-6
        )
    if len(assignments) >= 300:
        assert distances.sum() <= 0.8 * ((points - points.mean(0)) ** 2).sum()


def test_identical_skill_sets_form_one_cluster(spark):
    facts_df = create_df(
        spark, [{"job_id": job_id, "skills": "['sql']"} for job_id in "abc"], FACTS
    )
    assert [
        (row.cluster, row.distance) for row in roles.cluster_roles(facts_df).collect()
    ] == [(0, 0.0)] * 3


@on_all_datasets
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    facts = [
        f
        for f in read_table_rows(data_dir, "fact_job")
        if f["via_id"] is not None and f["timestamp"]
    ]
    counts = Counter((fact["via_id"], fact["timestamp"].date()) for fact in facts)
    start = date(2023, 12, 4)
    forecast = collect_rows(volume.posting_volume_forecast(spark, data_dir))
    boards = {board for board, day in counts if day < start}
    days = [start + timedelta(offset) for offset in range(28)]
    expected = [(board, day, counts[board, day]) for board in boards for day in days]
    assert sorted(
        (row["via_id"], row["day"], row["actual"]) for row in forecast
    ) == sorted(expected)
    assert all(0 <= row["forecast"] < math.inf for row in forecast)
    if len(facts) >= 1000:
        actual, predicted = (
            np.array([row[name] for row in forecast]) for name in ("actual", "forecast")
        )
        baseline = [
            counts[row["via_id"], start + timedelta((row["day"] - start).days % 7 - 7)]
            for row in forecast
        ]
        assert ((predicted - actual) ** 2).sum() <= ((baseline - actual) ** 2).sum()
        assert predicted.sum() == pytest.approx(actual.sum(), rel=0.3)


@pytest.mark.parametrize(
    "seen",
    [
        [datetime(2023, 12, 3)],
        [datetime(1, 1, 2)],
        [datetime(1, 1, 2), datetime(2023, 12, 1)],
    ],
)
def test_forecast_is_bounded_with_sparse_or_very_old_history(spark, seen):
    facts_df = create_df(
        spark, [{"via_id": "a", "timestamp": ts} for ts in seen], FACTS
    )
    forecast = [row.forecast for row in volume.forecast_volumes(facts_df).collect()]
    assert len(forecast) == 28 and all(0 <= value <= 2 for value in forecast)


def test_titles_are_normalized_to_role_and_seniority(spark):
    expected = {
        "Data Analyst": ("data analyst", "mid", None, True),
        "Clinical Data Analyst": ("clinical data analyst", "mid", None, True),
        "SR. DATA ANALYST - Night Shift": (
            "data analyst",
            "senior",
            "night shift",
            True,
        ),
        "Jr Data Analyst, Pricing (Remote)": (
            "data analyst",
            "junior",
            "pricing",
            True,
        ),
        "Remote - Data Analyst III": ("data analyst", "senior", None, True),
        "Lead Data Anaylst": ("data analyst", "lead", None, True),
        "Oncology Clinical Data Analyst Intern": (
            "clinical data analyst",
            "intern",
            None,
            True,
        ),
        "Senior Beekeeper": ("beekeeper", "senior", None, False),
        " ?! ": (None, "mid", None, False),
    }
    raw_titles = [*expected, *["Data Analyst", "Clinical Data Analyst"] * 3, None]
    rows = titles.build_title_dimension(
        create_df(spark, [{"title": title} for title in raw_titles], FACTS)
    ).collect()
    assert {
        row.title: (row.role, row.seniority, row.specialty, row.is_standard_role)
        for row in rows
    } == expected
    assert all(
        (row.title_id, row.role_id) == (by_hand.mint(row.title), by_hand.mint(row.role))
        for row in rows
    )


def test_roles_can_be_long_or_contain_seniority_keywords(spark):
    long_role = "vice president of global supply chain planning"
    expected = {
        (long_role.title(), 500): (long_role, "mid", True),
        ("Vice President Of Global Suply Chain Planning", 1): (long_role, "mid", True),
        (f"Acting {long_role}", 1): (long_role, "mid", True),
        ("Supply Chain Planning", 5): ("supply chain planning", "mid", True),
        ("Data Analyst", 900): ("data analyst", "mid", True),
        ("Data Anaylst", 3): ("data analyst", "mid", True),
        ("Lead Data Analyst", 40): ("data analyst", "lead", True),
        ("Data Entry Clerk", 5): ("data entry clerk", "mid", True),
        ("Entry-Level Data Entry Clerk", 1): ("data entry clerk", "junior", True),
        ("Lead Generation Specialist", 1): ("lead generation specialist", "mid", False),
        ("Manager, Payroll", 3): ("payroll manager", "mid", True),
        ("Senior Manager, Data Science", 1): ("data science manager", "senior", False),
        ("Chef", 9): ("chef", "mid", True),
        ("Cheff", 1): ("chef", "mid", True),
        ("QA Tester", 90): ("qa tester", "mid", True),
        ("UA Tester", 3): ("ua tester", "mid", True),
        ("Principal", 1): ("principal", "mid", False),
    }
    facts_df = create_df(
        spark,
        [{"title": title} for title, count in expected for _ in range(count)],
        FACTS,
    )
    rows = titles.build_title_dimension(facts_df).collect()
    assert {
        (row.title, row.postings): (row.role, row.seniority, row.is_standard_role)
        for row in rows
    } == expected


def test_salary_outliers_contribute_without_dominating_fit(spark):
    inliers = [
        {"title": "Clerk", "company_id": f"c{n % 9}", "salary": 50_000.0 + n}
        for n in range(400)
    ]
    facts_df = create_df(
        spark,
        [*inliers, *[{"title": "Star", "company_id": "club", "salary": 5e7}] * 12],
        FACTS,
    )
    scored_df = salary.score_salaries(
        salary.fit_salary_model(facts_df, term_slots=64, employer_slots=256), facts_df
    )
    estimates = {row.title: row.estimated_salary for row in scored_df.collect()}
    assert (
        estimates["Clerk"] == pytest.approx(50_000, rel=0.05)
        and estimates["Star"] > 1e6
    )


@on_all_datasets
def test_title_dimension_maps_all_titles_to_few_roles(spark, data_dir):
    counts = Counter(
        fact["title"]
        for fact in read_table_rows(data_dir, "fact_job")
        if fact["title"] is not None
    )
    dimension = collect_rows(titles.canonical_job_titles(spark, data_dir))
    assert sorted((row["title"], row["postings"]) for row in dimension) == sorted(
        counts.items()
    )
    assert len({row["role"] for row in dimension}) <= 20
