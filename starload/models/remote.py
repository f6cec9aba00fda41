"""Infer remote work from job posting text, since the feed does not include the remote flag."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from starload.analytics.measures import is_remote
from starload.models.features import (
    TRAIN_BEFORE,
    save_and_reload,
    with_split,
    posting_words,
)
from starload.postings.sandbox import Sandbox
from starload.scratch import cached
from starload.sources.parquet_files import ensure_parallelism

# Feature hashing fixes the model size. The feature count should be several times the vocabulary size.
NUM_WORD_FEATURES = 1 << 16
REG_PARAM = 0.01
DEFAULT_PROBABILITY = 0.5


def fit_remote_model(
    train_df: DataFrame, num_features: int = NUM_WORD_FEATURES
) -> PipelineModel:
    """Fit a logistic regression that predicts the remote flag from hashed title and description words."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    classifier = LogisticRegression(
        family="binomial",
        regParam=REG_PARAM,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    tokenized_df = train_df.select(
        posting_words().alias("words"), is_remote().cast("double").alias("label")
    )
    features_df = hashing_tf.transform(tokenized_df).drop("words")
    with cached(features_df):
        return PipelineModel([hashing_tf, classifier.fit(features_df)])


def score_remote(model: PipelineModel, facts: DataFrame) -> DataFrame:
    """Add the `remote_probability` predicted by a fitted or reloaded model."""
    scored_df = model.transform(facts.withColumn("words", posting_words()))
    return scored_df.select(
        *facts.columns, vector_to_array("probability")[1].alias("remote_probability")
    )


def classify_remote(
    facts: DataFrame,
    model_path: str,
    train_before: datetime = TRAIN_BEFORE,
    num_features: int = NUM_WORD_FEATURES,
) -> DataFrame:
    """Train on export rows dated before `train_before`, save the model and score every fact row."""
    facts = with_split(facts, isnotnull("skills"), train_before)
    train_df = facts.filter("split = 'train'")
    if train_df.isEmpty():
        return facts.select(
            "job_id", "split", lit(DEFAULT_PROBABILITY).alias("remote_probability")
        )
    model = save_and_reload(fit_remote_model(train_df, num_features), model_path)
    return score_remote(model, facts).select("job_id", "split", "remote_probability")


def remote_work_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remote work probability for every row in the dataset's `fact_job` table."""
    sandbox = Sandbox(spark, data_dir)
    return classify_remote(
        ensure_parallelism(sandbox.read("fact_job"), "job_id"), sandbox.path("model")
    )
