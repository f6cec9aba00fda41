"""Jobs that run the corpus operators with production settings on a directory with one `NAME.parquet` per table.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `embeddings`
(vec_id, embedding) and `pages` (page_id, url, html). Documents that a classifier marks `held_out` are excluded
from its training data, so they can be used to evaluate its accuracy.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from starload.llm import (
    boilerplate,
    compression,
    embeddings,
    language,
    mixing,
    quality_rules,
    simhash,
    toxicity,
)
from starload.llm.packing import pack_pieces
from starload.llm.tokens import tokenize_and_chunk
from starload.sources.parquet_files import ensure_parallelism

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_REPEATS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it across the cores if it was written as a single split."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return ensure_parallelism(df, df.columns[0])


def _is_held_out(folds: int = 5, remainder: int = 0) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % folds)
        .eqNullSafe(remainder)
        .alias("held_out")
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Train the language identification model on an 80% split of the documents."""
    return language.train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~_is_held_out())
    )


def quality_model(spark: SparkSession, data_dir: str) -> compression.CompressionModel:
    """Train the quality model on an 80% split of the labels."""
    train_labels = _read_labels(spark, data_dir).filter(~_is_held_out())
    return compression.train_compression_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def plan_corpus_mixture(docs: DataFrame) -> mixing.Mixture:
    """Plan a mixture of 1.5x the word count, with sources weighted 5, 2, 1, 5, ... and used at most twice."""
    return mixing.plan_mixture(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, MAX_REPEATS
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum in place of its token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the mixture."""
    return plan_corpus_mixture(read_corpus_table(spark, data_dir, "documents")).shares()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability, and whether that exceeds the threshold."""
    scored = language.identify_language(
        read_corpus_table(spark, data_dir, "documents"), language_model(spark, data_dir)
    )
    return scored.select("doc_id", _is_held_out(), "lang_pred", "score", "accepted")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all document chunks into 2048-token sequences."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def toxic_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, training on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3, remainder=1)
    model = toxicity.train_toxicity_model(
        docs, _read_labels(spark, data_dir).filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, "passages")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is kept, and the learned rule that flags it, if any."""
    docs = read_corpus_table(spark, data_dir, "documents")
    evaluated = quality_rules.apply_quality_rules(
        docs, quality_rules.learn_quality_rules(docs, _read_labels(spark, data_dir))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality, using dictionary compression."""
    scored = compression.score_quality(
        read_corpus_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out(),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that are linked by a cosine similarity of at least 0.9."""
    return embeddings.group_by_cosine_similarity(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by the SimHash of their three-word shingles, linking those within Hamming distance 2."""
    return simhash.group_by_simhash(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return boilerplate.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
