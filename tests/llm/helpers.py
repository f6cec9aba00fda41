"""Synthetic text generators and the edge-case documents that every text operator must handle."""

import random
import zlib

from pyspark.sql.functions import lit

from tests.helpers import create_df, collect_rows, read_table_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu ta re so".split(),
    "bb": "sch ung ber ach ein tz ü".split(),
    "cc": "eau oi que é ment ç ier".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 34 !!",
    "one",
    "a\x00b \xa0 c d",
    "🌱" * 5000,
    "x" * 300_000,
]
# Column names that operators add or use internally, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "Accepted",
    "lang_pred",
    "kept",
    "rule",
    "n_words",
    "passages",
    "row",
    "key",
    "size",
    "copies",
    "rank",
    "count",
    "label",
    "node",
    "component",
    "identity",
    "draw",
    "host",
    "blocks",
    "offset",
    "a.b",
    "c`d",
]


def generate_text(seed, num_words=80, lang="aa"):
    """Generate deterministic sentences in a synthetic language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def documents(spark, texts):
    return create_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def create_edge_case_documents(spark):
    """Create documents from EDGE_CASE_TEXTS (index as ID), a very long text, three identical rows and a null row."""
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100, generate_text(100, 150_000), "aa", "web"),
        *[(101, generate_text(101), "aa", "web")] * 3,
        (None, None, None, None),
    ]
    return with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))


def annotate_edge_case_documents(spark, operator, *added_columns):
    """Check the shared annotation contract on edge-case and empty input, and return the rows by ID."""
    docs_df = create_edge_case_documents(spark)
    result_df = operator(docs_df)
    rows = collect_rows(result_df)
    passthrough_columns = [
        name for name in docs_df.columns if name.lower() not in added_columns
    ]
    assert (
        sorted(result_df.columns) == sorted([*passthrough_columns, *added_columns])
        and len(rows) == docs_df.count()
    )
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name in passthrough_columns
    )
    first, *duplicates = [row for row in rows if row["doc_id"] == 101]
    assert duplicates == [first] * 2
    assert operator(docs_df.limit(0)).collect() == []
    return collect_by_id(rows)


def collect_by_id(rows, id_column="doc_id"):
    return {row[id_column]: row for row in collect_rows(rows)}


def check_and_label_holdout(result_df, data_dir, label_table, folds=5, remainder=0):
    """Validate a job's holdout split and score range, and return the held-out rows joined to their labels."""
    rows = collect_by_id(result_df)
    labels = collect_by_id(read_table_rows(data_dir, label_table))
    assert rows.keys() == collect_by_id(read_table_rows(data_dir, "documents")).keys()
    for doc_id, row in rows.items():
        assert (
            row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == remainder)
            and 0 <= row["score"] <= 1
        )
    return [
        row | labels[doc_id]
        for doc_id, row in rows.items()
        if row["held_out"] and doc_id in labels
    ]


def reference_component_ids(ids, has_edge):
    """Map each ID to the minimum ID in its connected component by brute force. `has_edge` takes two indices."""
    labels = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        frontier = [] if start in labels else [start]
        labels.setdefault(start, ids[start])
        for node in frontier:
            neighbours = [
                other
                for other in range(len(ids))
                if other not in labels and has_edge(node, other)
            ]
            labels |= dict.fromkeys(neighbours, ids[start])
            frontier += neighbours
    return {ids[node]: label for node, label in labels.items()}
