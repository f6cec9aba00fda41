"""Tests for token chunking, bin-packing patterns and sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starload.llm import jobs
from starload.llm.packing import assemble_sequences, pack_pieces
from starload.llm.patterns import (
    best_fit_decreasing,
    fit_repeats,
    enumerate_full_patterns,
    plan_sequences,
)
from starload.llm.tokens import tokenize_and_chunk, encoder
from tests.helpers import (
    assert_same_rows,
    create_df,
    parametrize_datasets,
    collect_rows,
    read_table_rows,
)
from tests.llm.helpers import (
    documents,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"
TEXT_FRAGMENTS = [
    *"aZéÉßÿİΣ東7'.,!#-́\xa0 \x1c\x85\x00 \n",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_tokenizer_path(filename=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def count_packed_sequences(packed_rows, max_length):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= max_length
    return len(sequence_lengths)


def assert_pieces_match(packed_rows, docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc in docs:
        token_ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece = token_ids[start : start + 2048]
            expected.append(
                (doc["doc_id"], piece_index, start, len(piece), zlib.crc32(piece))
            )
    columns = "doc_id", "piece", "start", "length", "ids_crc32"
    assert Counter(
        tuple(row[name] for name in columns) for row in packed_rows
    ) == Counter(expected)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encode = encoder(Path(get_tokenizer_path(name)).read_text())

    @given(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        )
    )
    @settings(max_examples=1000, deadline=None)
    def assert_encodings_match(text):
        assert (
            np.frombuffer(encode(text), "<u4").tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_encodings_match()


def test_fit_satisfies_least_squares_optimality_conditions():
    histogram = np.random.default_rng(0).integers(0, 500, 33).astype(float)
    patterns = enumerate_full_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    length_counts = np.array(
        [np.bincount(pattern, minlength=33) for pattern in patterns.T]
    )
    negative_gradient = length_counts @ (
        np.arange(33) / 33 * (histogram - repeats @ length_counts)
    )
    assert (patterns.sum(axis=0) == 32).all() and (repeats >= 0).all()
    assert (
        negative_gradient.max() < 0.1
        and np.abs(negative_gradient[repeats > 0]).max() < 0.1
    )


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**9), max_size=12))
@settings(max_examples=25, deadline=None)
def test_plan_preserves_piece_counts(counts):
    planned_counts = Counter()
    for pattern, num_sequences in plan_sequences(counts, 24).items():
        assert sum(length * num_pieces for length, num_pieces in pattern) <= 24
        for length, num_pieces in pattern:
            planned_counts[length] += num_pieces * num_sequences
    assert planned_counts == counts


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    counts = {51: 600, 27: 600, 22: 600, 45: 600, 30: 600, 25: 600}
    assert (
        plan_sequences(counts, 100).total()
        == 1200
        < best_fit_decreasing(counts, 100).total()
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_packing_is_deterministic_with_skewed_lengths_and_duplicates(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, 0, rng.choice([17, rng.randint(1, 64)])) for doc_id in range(3000)
    ] + [(7, 0, 9)] * 1500
    pieces_df = with_conflicting_columns(create_df(spark, rows, PIECES_SCHEMA))
    packed_rows = collect_rows(pack_pieces(pieces_df, 64))
    assert Counter(
        (row["doc_id"], row["piece"], row["length"]) for row in packed_rows
    ) == Counter(rows)
    assert (
        count_packed_sequences(packed_rows, 64)
        <= 1.06 * sum(length for *_, length in rows) / 64
    )
    assert packed_rows[0]["rank"] == "mine"
    assert_same_rows(pack_pieces(pieces_df.repartition(5), 64), packed_rows)


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(create_df(spark, [(1, 0, length)], PIECES_SCHEMA), 64)


def test_documents_round_trip_through_assembled_sequences(spark):
    texts = [generate_text(seed, 3 * seed) for seed in range(30)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    packed_df = pack_pieces(
        tokenize_and_chunk(
            documents(spark, texts), get_tokenizer_path(), 100, end_id=49407
        ),
        100,
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    restored_tokens = [[] for _ in texts]
    for row in packed_df.orderBy("piece").collect():
        restored_tokens[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored_tokens == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 49407] for text in texts
    ]


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    packed_rows = collect_rows(jobs.build_packing_manifest(docs_df))
    assert_pieces_match(packed_rows, collect_rows(docs_df))
    count_packed_sequences(packed_rows, 2048)
    assert jobs.build_packing_manifest(docs_df.limit(0)).collect() == []


@parametrize_datasets("sf0.001")
def test_job_sequence_count_is_within_one_of_lower_bound(spark, data_dir):
    packed_rows = collect_rows(jobs.sequence_packing(spark, data_dir))
    assert_pieces_match(packed_rows, read_table_rows(data_dir, "documents"))
    assert (
        count_packed_sequences(packed_rows, 2048)
        < sum(row["length"] for row in packed_rows) / 2048 + 2
    )
