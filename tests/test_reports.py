"""Tests for reports with no SQL equivalent, checked against brute-force results or documented error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from starload.analytics import identities, pay, sketches, skills
from starload.operators.bloom import build_bloom_filter
from starload.postings import rules_sql
from starload.postings.dataset import read_table
from starload.postings.schema import FACTS
from starload.scratch import materialize
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    create_df,
    parametrize_datasets,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)

on_all_datasets = parametrize_datasets("sf0.01", "awkward", "empty")


def reference_connected_components(keys_by_node):
    """Map each node to its connected component using breadth-first search over shared match keys."""
    nodes_by_key, components = defaultdict(set), {}
    for node, keys in keys_by_node.items():
        for key in keys:
            nodes_by_key[key].add(node)
    for start in keys_by_node:
        component, frontier = set(), {start} - components.keys()
        while frontier:
            component |= frontier
            frontier = {
                other
                for node in frontier
                for key in keys_by_node[node]
                for other in nodes_by_key[key]
            } - component
        components |= dict.fromkeys(component, component)
    return components


@on_all_datasets
def test_repost_families_include_transitive_matches(spark, data_dir):
    match_rules = [
        ("company_id", "description"),
        ("company_id", "title", "city_id", "state_id"),
    ]
    match_keys = {
        fact["job_id"]: [
            key
            for columns in match_rules
            if all(key := tuple(fact[name] for name in columns))
        ]
        for fact in read_table_rows(data_dir, "fact_job")
    }
    expected = [
        {"job_id": job_id, "family_id": min(family), "family_size": len(family)}
        for job_id, family in reference_connected_components(match_keys).items()
    ]
    assert_same_rows(identities.repost_families(spark, data_dir), expected)


@on_all_datasets
def test_alias_groups_include_transitive_matches(spark, data_dir):
    match_keys, counts = defaultdict(set), Counter()
    for row in read_table_rows(data_dir, "posting_export"):
        name, job_id = by_hand.clean_text(row["raw_company_name"]), by_hand.clean_text(
            row["raw_job_id"]
        )
        if name := by_hand.null_if_missing(name and name.lower()):
            counts[name] += 1
            suffixes = [
                f"{comma} {form}{period}"
                for comma in (",", "")
                for form in ("inc", "llc")
                for period in (".", "")
            ]
            match_keys[name].add(
                (
                    "base",
                    min((name.removesuffix(suffix) for suffix in suffixes), key=len),
                )
            )
            match_keys[name].update([("id", job_id)] if job_id else [])
    expected = [
        {
            "company_name": name,
            "canonical_name": min(group, key=lambda alias: (-counts[alias], alias)),
            "group_size": len(group),
            "row_count": counts[name],
        }
        for name, group in reference_connected_components(match_keys).items()
    ]
    assert_same_rows(identities.employer_alias_groups(spark, data_dir), expected)


@on_all_datasets
def test_frequent_itemsets_match_brute_force_counts(spark, data_dir):
    baskets = [
        sorted(tags)
        for fact in read_table_rows(data_dir, "fact_job")
        if (tags := by_hand.parse_tags(fact["skills"]))
    ]
    counts = Counter(
        s
        for basket in baskets
        for size in range(len(basket))
        for s in combinations(basket, size + 1)
    )
    expected = [
        {
            "skill_set": "['" + "', '".join(s) + "']",
            "set_size": len(s),
            "postings": n,
            "support": n / len(baskets),
        }
        for s, n in counts.items()
        if n * 100 >= len(baskets)
    ]
    assert_same_rows(skills.frequent_skill_sets(spark, data_dir), expected)


def test_minimum_support_threshold_is_inclusive(spark):
    skill_lists = ["['edge']"] * 7 + ["['rare']"] * 6 + ["['sql']"] * 687
    itemsets_df = skills.find_frequent_itemsets(
        create_df(spark, [{"skills": text} for text in skill_lists], FACTS)
    )
    assert sorted(row.skill_set for row in itemsets_df.collect()) == [
        "['edge']",
        "['sql']",
    ]


@on_all_datasets
def test_pay_effects_match_closed_form_ridge_solution(spark, data_dir):
    factors = {"company": "company_id", "title": "title", "state": "state_id"}
    facts = [
        fact
        for fact in read_table_rows(data_dir, "fact_job")
        if by_hand.has_pay(fact)
        and all(fact[column] is not None for column in factors.values())
    ]
    levels = sorted(
        {(factor, fact[column]) for fact in facts for factor, column in factors.items()}
    )
    actual = {
        (row["factor"], row["level"]): row
        for row in collect_rows(pay.adjusted_pay_effects(spark, data_dir))
    }
    assert sorted(actual) == levels
    if facts:
        design = np.array(
            [
                [fact[factors[factor]] == level for factor, level in levels]
                for fact in facts
            ],
            float,
        )
        target = np.log([fact["salary"] for fact in facts])
        effects = np.linalg.solve(
            design.T @ design + 10 * np.eye(len(levels)),
            design.T @ (target - target.mean()),
        )
        assert [actual[level]["postings"] for level in levels] == design.sum(
            axis=0
        ).tolist()
        assert [actual[level]["multiplier"] for level in levels] == pytest.approx(
            np.exp(effects), rel=1e-3
        )


@parametrize_datasets("sf0.1", "awkward", "empty")
def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_duckdb_query(
        data_dir,
        f"""SELECT via, month, count(*) AS row_count, count(DISTINCT job_id) AS postings,
                   count(DISTINCT company_name) AS employers
            FROM (SELECT *, date_trunc('month', "timestamp")::DATE AS month FROM {rules_sql.TYPED_EXPORT})
            WHERE via IS NOT NULL AND month IS NOT NULL GROUP BY via, ROLLUP (month)""",
    )
    estimates = {
        (row["via"], row["month"]): row
        for row in collect_rows(sketches.approx_distinct_by_board(spark, data_dir))
    }
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        estimate = estimates[row["via"], row["month"]]
        assert estimate["row_count"] == row["row_count"]
        for column in ("postings", "employers"):
            assert estimate[column] == pytest.approx(row[column], rel=0.05, abs=2)


@parametrize_datasets("sf0.1", "awkward", "empty")
def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    query = f"""SELECT state, list(salary ORDER BY salary) AS salaries FROM {rules_sql.NAMED_FACTS}
                    WHERE {rules_sql.HAS_PAY} GROUP BY state"""
    salaries_by_state = {
        row["state"]: row["salaries"] for row in run_duckdb_query(data_dir, query)
    }
    estimates = collect_rows(sketches.approx_salary_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(salaries_by_state)
    for row in estimates:
        salaries = salaries_by_state[row["state"]]
        min_rank, max_rank = (
            (row["percent"] + tolerance) * len(salaries) / 100 for tolerance in (-1, 1)
        )
        assert row["postings"] == len(salaries)
        assert (
            row["salary"]
            in salaries[max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank)]
        )


@parametrize_datasets("sf0.1", "awkward", "empty")
def test_all_heavy_hitters_are_reported_with_exact_counts(spark, data_dir):
    export_rows = read_table_rows(data_dir, "posting_export")
    counts = Counter(
        (field, by_hand.clean_text(row[f"raw_{field}"]))
        for row in export_rows
        for field in sketches.HEAVY_HITTER_COLUMNS
    )
    expected = [
        {"field": field, "value": value, "estimated_rows": count}
        for (field, value), count in counts.items()
        if value is not None and count * 200 >= len(export_rows)
    ]
    assert_same_rows(sketches.approx_heavy_values(spark, data_dir), expected)


@parametrize_datasets("sf0.001", "sf0.1", "awkward", "empty")
def test_loaded_id_bloom_filter_is_compact_with_no_false_negatives(spark, data_dir):
    loaded_ids = {fact["job_id"] for fact in read_table_rows(data_dir, "fact_job")}
    export_ids = {
        by_hand.clean_text(row["raw_job_id"])
        for row in read_table_rows(data_dir, "posting_export")
    } - {None}
    results = collect_rows(sketches.loaded_id_screen(spark, data_dir))
    flagged_ids = {row["job_id"] for row in results if row["maybe_loaded"]}
    assert sorted(row["job_id"] for row in results) == sorted(export_ids)
    assert export_ids & loaded_ids <= flagged_ids
    assert len(flagged_ids - loaded_ids) <= max(5, len(export_ids - loaded_ids) / 100)
    bloom_filter = materialize(
        build_bloom_filter(read_table(spark, data_dir, "fact_job"), "job_id")
    )
    assert (
        sum(
            Path(urlparse(uri).path).stat().st_size for uri in bloom_filter.inputFiles()
        )
        <= 4 * len(loaded_ids) + 1024
    )
