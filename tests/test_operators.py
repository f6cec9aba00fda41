"""Tests comparing the generic operators with native Spark or NumPy on skewed inputs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from starload.operators import bloom, conform, dedup, ordered
from starload.operators.components import connected_components
from starload.operators.cooccurrence import count_cooccurrences
from starload.operators.heavy_hitters import find_heavy_hitters
from starload.operators.joins import lookup_join
from starload.operators.percentiles import exact_percentiles
from starload.operators.ridge import fit_effects
from starload.operators.sizing import sample_rows
from tests.helpers import assert_same_rows, create_df, collect_rows, session_settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about half of the rows have the key `hot` and a tenth have a null key."""
    rng = random.Random(3)
    keys = ["hot"] * 500 + [None] * 100 + [f"k{number}" for number in range(400)]
    rows = [
        (rng.choice(keys), n, rng.randrange(3), rng.choice([None, rng.randrange(900)]))
        for n in range(6000)
    ]
    return create_df(spark, rows, "key string, id int, tie int, value int")


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_with_window_columns_matches_native_windows(skewed):
    value = col("value")
    actual_df = ordered.with_window_columns(
        skewed,
        ["key"],
        ["tie", "id"],
        before=ordered.lag_row("value"),
        after=ordered.lead_row("value"),
        last=ordered.last_before(when(value < 5, value)),
        greatest=ordered.max_before(value),
        so_far=ordered.sum_before(value),
        overall=ordered.total(value),
    )
    window = Window.partitionBy("key").orderBy("tie", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "before": lag(struct("value")).over(window),
        "after": lead(struct("value")).over(window),
        "last": last(when(value < 5, value), ignorenulls=True).over(preceding_window),
        "greatest": F.max(value).over(preceding_window),
        "so_far": zeroifnull(F.sum(value).over(preceding_window)),
        "overall": F.sum(value).over(Window.partitionBy("key")),
    }
    assert_same_rows(actual_df, skewed.withColumns(expected_columns))


def test_with_window_columns_keeps_window_partitions_small(skewed):
    total_count = ordered.total(lit(1))
    block_size = ordered.BlockWindowFunction(
        total_count.value,
        total_count.over,
        F.count("*"),
        lambda block_value, _: block_value,
    )
    sizes_df = ordered.with_window_columns(
        skewed, ["key"], ["tie", "id"], size=block_size
    )
    assert sizes_df.agg(F.max("size")).first()[0] < skewed.count() / 8


def test_with_window_columns_builds_plan_for_thousands_of_partitions(
    spark, skewed, capsys
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        ordered.with_window_columns(
            skewed, ["key"], ["id"], rank=ordered.sum_before(lit(1))
        ).explain()
    assert "Generate inline" in capsys.readouterr().out


def test_exact_percentiles_match_numpy(skewed):
    values_by_key = {}
    for row in collect_rows(skewed.dropna(subset=["value"])):
        values_by_key.setdefault(row["key"], []).append(row["value"])
    quantiles = {"least": 0.0, "low": 0.1, "median": 0.5, "greatest": 1.0}
    expected = [
        {
            "key": key,
            "group_size": len(group),
            **{name: float(np.quantile(group, q)) for name, q in quantiles.items()},
        }
        for key, group in values_by_key.items()
    ]
    assert_same_rows(
        exact_percentiles(skewed.dropna(subset=["value"]), ["key"], "value", quantiles),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("salted", [False, True])
def test_lookup_join_matches_null_safe_join(spark, request, skewed, how, salted):
    if salted:
        request.getfixturevalue("without_broadcasts")
    lookup_df = create_df(
        spark,
        [("hot", 1), (None, 2), ("k7", 3), ("unused", 4)],
        "key string, found int",
    )
    expected_df = skewed.join(
        lookup_df.toDF("other", "found"), expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(lookup_join(skewed, lookup_df, ["key"], how), expected_df)


@pytest.mark.usefixtures("without_broadcasts")
def test_salting_spreads_hot_key_across_partitions(spark, skewed):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            skewed,
            skewed.groupBy("key").agg(F.max("id").alias("last")),
            ["key"],
            "inner",
        )
        assert largest_partition_share(joined_df.filter("id <= last")) < 0.3


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_join_matches_int_and_long_keys(spark, skewed):
    assert lookup_join(skewed, spark.range(10), ["id"], "inner").count() == 10


def test_sample_is_independent_of_partitioning(skewed):
    assert_same_rows(
        sample_rows(skewed.repartition(5)), sample_rows(skewed.coalesce(1))
    )


def test_first_per_key_returns_whole_rows(spark):
    df = create_df(
        spark,
        [("a", 2, "x"), ("a", 1, None), (None, 4, "y"), (None, None, "z")],
        "k string, n int, v string",
    )
    assert_same_rows(
        dedup.first_per_key(df, ["k"], ["n"]), df.filter("n = 1 OR v = 'z'")
    )


def test_find_missing_rows_returns_multiset_difference(spark):
    target_counts_df = create_df(
        spark,
        [("many", 25_001), (None, 2), ("", 1), ("enough", 1)],
        "v string, copies bigint",
    )
    existing_df = create_df(
        spark, [("many",), (None,), ("enough",), ("enough",), ("other",)], "v string"
    )
    missing_counts = Counter(
        row["v"]
        for row in collect_rows(dedup.find_missing_rows(target_counts_df, existing_df))
    )
    assert missing_counts == {"many": 25_000, None: 1, "": 1}


def test_replicate_rows_spreads_copies_across_partitions(spark):
    replicated_df = dedup.replicate_rows(
        create_df(spark, [("many", 1_000_000)], "v string, copies bigint")
    )
    assert replicated_df.count() == 1_000_000
    assert largest_partition_share(replicated_df) < 0.25


def test_schema_mismatch_raises(spark):
    df = create_df(spark, [("1", "2")], "a string, b string")
    target_schema = StructType.fromDDL("c date, a int")
    for operation in (
        lambda: conform.drop_columns(df, ["a", "c"]),
        lambda: conform.rename_positional(df, ["x"]),
        lambda: conform.conform_to_schema(df, target_schema),
    ):
        with pytest.raises(conform.SchemaMismatchError):
            operation()
    assert collect_rows(
        conform.conform_to_schema(df, target_schema, fill_absent=True)
    ) == [{"c": None, "a": 1}]


def test_connected_components_handles_long_chain_and_large_star(spark):
    edges = (
        [(n, n + 1) for n in range(2000)]
        + [(5000, 5000 + n) for n in range(2000)]
        + [(-1, -1), (-2, -3)]
    )
    components = {}
    for row in collect_rows(
        connected_components(create_df(spark, edges, "a int, b int"))
    ):
        components.setdefault(row["component"], set()).add(row["node"])
    assert sorted(components.values(), key=min) == [
        {-2, -3},
        set(range(2001)),
        set(range(5000, 7000)),
    ]


def test_fit_effects_is_exact_for_nearly_collinear_factors(spark):
    rng = np.random.default_rng(2)
    factor_a = rng.integers(0, 3, 5000)
    factor_b = np.where(rng.random(5000) < 0.99, factor_a, rng.integers(0, 3, 5000))
    target = factor_a - 0.5 * factor_b + rng.normal(size=5000)
    df = create_df(
        spark,
        zip(map(str, factor_a), map(str, factor_b), target, strict=True),
        "a string, b string, y double",
    )
    effects_df = fit_effects(
        df, ["a", "b"], col("y"), penalty=1.0, tolerance=1e-6
    ).orderBy("factor", "level")
    design = np.hstack([np.eye(3)[factor_a], np.eye(3)[factor_b]])
    expected = np.linalg.solve(
        design.T @ design + np.eye(6), design.T @ (target - target.mean())
    )
    assert [row.effect for row in effects_df.collect()] == pytest.approx(
        expected, abs=1e-6
    )


def test_cooccurrences_match_brute_force_counts(spark):
    baskets = [["a", "b", "c"]] * 3 + [["a"], ["b", "c"], [], None]
    item_counts = Counter(item for items in baskets for item in items or [])
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(items or [], 2)
    )
    expected = [
        {
            "a": a,
            "b": b,
            "with_both": count,
            "with_a": item_counts[a],
            "with_b": item_counts[b],
            "sets": 5,
        }
        for (a, b), count in pair_counts.items()
    ]
    assert_same_rows(
        count_cooccurrences(create_df(spark, zip(baskets), "items array<string>")),
        expected,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr("id", "concat('key-', id) AS key")
    bloom_filter = bloom.build_bloom_filter(keys_df.filter("id < 20000"), "key")
    hits_df = bloom.probe_bloom_filter(keys_df, "key", bloom_filter, "hit").filter(
        "hit"
    )
    assert hits_df.filter("id < 20000").count() == 20_000
    assert hits_df.filter("id >= 20000").count() < 40


def test_heavy_hitters_are_found_among_many_rare_values(spark):
    df = spark.range(100_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'spread' WHEN id > 98980 THEN 'late' ELSE string(id) END AS a",
        "CASE WHEN id < 999 THEN 'just short' END AS b",
    )
    expected = [
        {"field": "a", "value": "spread", "rows": 1000},
        {"field": "a", "value": "late", "rows": 1009},
    ]
    assert_same_rows(find_heavy_hitters(df, ["a", "b"], 0.01), expected)
