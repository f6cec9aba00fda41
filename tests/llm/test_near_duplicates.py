"""Tests comparing SimHash and embedding near-duplicate groups with brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starload.llm import embeddings, jobs
from starload.llm.embeddings import Comparison, group_by_cosine_similarity
from starload.llm.simhash import Ring, drop_near_duplicates, group_by_simhash
from tests.helpers import (
    assert_same_rows,
    create_df,
    parametrize_datasets,
    collect_rows,
    read_table_rows,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    reference_component_ids,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_components(docs, max_distance=2):
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    component_ids = reference_component_ids(
        ids,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component_ids[doc_id],
        }
        for doc_id, fingerprint in zip(ids, fingerprints, strict=True)
    ]


def reference_cosine_components(rows, threshold=0.9):
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows], float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    component_ids = reference_component_ids(ids, lambda a, b: adjacency[a, b])
    return [
        {
            "vec_id": vec_id,
            "n_links": num_matches - 1,
            "component_id": component_ids[vec_id],
            "kept": component_ids[vec_id] == vec_id,
        }
        for vec_id, num_matches in zip(ids, adjacency.sum(axis=1).tolist(), strict=True)
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_ring_filter_has_no_false_negatives_within_hamming_distance(distance):
    ring = Ring(distance)
    chains = [ring.chains(start) for start in range(ring.segments)]
    assert all(
        chain[0][0] == 0 and chain[-1] == (distance, 2**64 - 1) for chain in chains
    )
    for flipped_bits in combinations([1 << bit for bit in range(64)], distance):
        assert any(
            all(
                (sum(flipped_bits) & mask).bit_count() <= max_distance
                for max_distance, mask in chain
            )
            for chain in chains
        )


@pytest.mark.parametrize(("max_distance", "tile_rows"), [(2, 1000), (2, 8), (5, 16)])
def test_simhash_groups_match_brute_force_across_tile_sizes(
    spark, max_distance, tile_rows
):
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS, "Two WORDS", "two\twords", "ÉA", "éa"]
    for seed in range(3):
        words = generate_text(seed, 400).split()
        for _ in range(60):
            words[rng.randrange(400)] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    docs_df = documents(spark, rng.sample(texts + texts[-1:] * 90, len(texts) + 90))
    expected = reference_simhash_components(collect_rows(docs_df), max_distance)
    assert (
        len({row["component_id"] for row in expected})
        < len({row["fingerprint"] for row in expected}) - 30
    )
    assert_same_rows(
        group_by_simhash(docs_df, max_distance=max_distance, tile_rows=tile_rows),
        expected,
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_simhash_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    assignments = [
        (row.doc_id, row.component_id) for row in group_by_simhash(docs_df).collect()
    ]
    assert {(0, 0), (1, 0), (2, 0), (None, 0), (100, 100)} <= set(
        assignments
    ) and assignments.count((101, 101)) == 3
    assert_same_rows(
        drop_near_duplicates(docs_df),
        docs_df.filter("doc_id NOT IN (1, 2)").dropDuplicates(["doc_id"]),
    )
    assert (
        group_by_simhash(docs_df.limit(0)).collect()
        == drop_near_duplicates(docs_df.limit(0)).collect()
        == []
    )


@parametrize_datasets("sf0.001")
def test_jobs_match_brute_force(spark, data_dir):
    assert_same_rows(
        jobs.simhash_duplicates(spark, data_dir),
        reference_simhash_components(read_table_rows(data_dir, "documents")),
    )
    assert_same_rows(
        jobs.embedding_duplicates(spark, data_dir),
        reference_cosine_components(read_table_rows(data_dir, "embeddings")),
    )


@pytest.mark.parametrize(
    ("threshold", "tile_rows"), [(0.9, 5000), (0.9, 300), (0.7, 200)]
)
def test_embedding_groups_match_brute_force_across_tile_sizes(
    spark, threshold, tile_rows
):
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(300, 24)) * np.linspace(2, 0.3, 24)
    vectors = centroids[np.append(rng.integers(0, 300, 900), [0] * 500)] + rng.normal(
        0, 0.4, (1400, 24)
    )
    vectors = np.concatenate(
        [vectors, vectors[:50], 3 * vectors[:50], vectors[[9] * 40]]
    )
    vectors_df = create_df(
        spark,
        zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), strict=True),
        VECTORS_SCHEMA,
    )
    assert_same_rows(
        group_by_cosine_similarity(vectors_df, threshold, 24 * tile_rows, 100),
        reference_cosine_components(collect_rows(vectors_df), threshold),
    )


def test_similarity_bound_prunes_unrelated_vectors_before_full_dot_product():
    vectors = (
        np.random.default_rng(8).normal(size=(2 * embeddings.BLOCK_ROWS, 64))
        / np.arange(1, 65) ** 0.3
    )
    comparison = Comparison.fit(vectors, 0.9)
    stages = comparison.stages(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ comparison.axes
    )
    candidate_rows, _ = comparison.survivors(
        stages, *np.split(np.arange(len(vectors)), 2)
    )
    assert comparison.checks[-1] < 40 and len(candidate_rows) < 10


@pytest.mark.usefixtures("without_broadcasts")
def test_embedding_grouping_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        *[(22, [1.0, 1.0, 0.0])] * 2,
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            [*enumerate(invalid_vectors), *valid_rows, (23, [1.0]), (24, [-1.0])],
            VECTORS_SCHEMA,
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 23, 24]]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        *[(22, 1, 22, True)] * 2,
    ]
    schema = "vec_id long, n_links long, component_id long, kept boolean"
    assert_same_rows(
        group_by_cosine_similarity(vectors_df), create_df(spark, expected, schema)
    )
    assert group_by_cosine_similarity(vectors_df.limit(0)).collect() == []
