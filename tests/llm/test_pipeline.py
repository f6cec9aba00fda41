"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

from collections import Counter

import pytest

import corpus_pipeline
from starload.llm.simhash import group_by_simhash
from starload.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    parametrize_datasets,
    collect_rows,
    read_table_rows,
)
from tests.llm.helpers import create_edge_case_documents

pytestmark = parametrize_datasets("sf0.001")


def ids_of(rows):
    return Counter(row.doc_id for row in rows.select("doc_id").collect())


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw_ids, known_language_ids, high_quality_ids, deduplicated_ids, mixed_ids = map(
        ids_of, stage_dfs[:-1]
    )
    assert (
        raw_ids >= known_language_ids > high_quality_ids > deduplicated_ids
        and mixed_ids.keys() <= deduplicated_ids.keys()
        and set(mixed_ids.values()) == {1, 2}
    )

    labels = read_table_rows(data_dir, "labels")
    assert sum(
        (row["doc_id"] in high_quality_ids) == row["quality"] for row in labels
    ) >= 0.93 * len(labels)
    assert deduplicated_ids.keys() == {
        row.component_id for row in group_by_simhash(stage_dfs[2]).collect()
    }
    assert ids_of(stage_dfs[-1].filter("piece = 0")) == mixed_ids
    assert_same_rows(corpus_pipeline.run(spark, data_dir), stage_dfs[-1])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_and_empty_input(spark, data_dir, name, stage):
    docs_df = create_edge_case_documents(spark)
    output_rows = collect_rows(stage(spark, docs_df, data_dir))
    input_rows = collect_rows(docs_df)
    if name == "sequence_packing":
        assert sum(row["piece"] == 0 for row in output_rows) == len(input_rows)
    else:
        assert all(row in input_rows for row in output_rows)
    if name in ("language_id", "quality_classifier"):
        assert all(row["text"].strip() for row in output_rows)
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []
