"""Corpus preprocessing pipeline: language and quality filtering, deduplication, source mixing and sequence packing.

Every stage takes `(spark, docs, sf_dir)` and processes all of `docs`. The `sf_dir` directory provides the labelled
training documents for the two filters. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from starload.llm import jobs
from starload.llm.compression import score_quality
from starload.llm.language import identify_language
from starload.llm.simhash import drop_near_duplicates
from starload.scratch import materialize
from starload.sources.parquet_files import ensure_parallelism


def _filter_accepted(docs: DataFrame, classify, model) -> DataFrame:
    return (
        classify(docs.select(struct("*").alias("row"), "text"), model)
        .filter("accepted")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as a corpus language, including null text and text with no letters."""
    return _filter_accepted(docs, identify_language, jobs.language_model(spark, sf_dir))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the compression-based quality classifier or have null or blank text."""
    return _filter_accepted(docs, score_quality, jobs.quality_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the lowest id, per near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their id; null counts as a source."""
    return jobs.plan_corpus_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicates, to a sequence. Null text is one end-of-document token."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, ensure_parallelism(docs, "doc_id"), sf_dir))
    return docs
