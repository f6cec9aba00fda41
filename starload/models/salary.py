"""Estimate annual salaries for postings that do not state one."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    stddev_pop,
)

from starload.analytics.measures import has_pay
from starload.models.features import TRAIN_BEFORE, save_and_reload, with_split, tokenize
from starload.postings.sandbox import Sandbox
from starload.scratch import materialize_with_metrics

# Feature hashing fixes the model size. Employers get a separate hash space because their cardinality grows.
NUM_TERM_FEATURES = 1 << 16
NUM_EMPLOYER_FEATURES = 1 << 17
# Regularization strength: each term is treated as if it also appeared in this many average-salary postings.
PRIOR_POSTINGS = 1.0
FULL_WEIGHT_DEVIATIONS = 2.0
_MAX_LOG_SALARY = 700.0


def _feature_columns() -> dict[str, Column]:
    categorical_terms = [
        concat(lit(f"{name}="), name) for name in ("state_id", "schedule_type")
    ]
    terms = concat(
        tokenize(coalesce("title", lit(""))), array_compact(array(*categorical_terms))
    )
    return {"terms": terms, "employer": array_compact(array("company_id"))}


def fit_salary_model(
    train_df: DataFrame,
    term_slots: int = NUM_TERM_FEATURES,
    employer_slots: int = NUM_EMPLOYER_FEATURES,
) -> PipelineModel | None:
    """Fit ridge regressions of log salary on title tokens, state and schedule, then of the residual on employer.

    All rows are used. Log-scale outliers are mostly unit errors, so they are downweighted by their squared
    distance from the mean. Set each hash space to several times its feature's cardinality.
    Returns None if the training set is empty.
    """
    labeled_df, label_stats = materialize_with_metrics(
        train_df.withColumns(_feature_columns()).select(
            *_feature_columns(), ln("salary").alias("label")
        ),
        count=count("*"),
        mean=avg("label"),
        deviation=stddev_pop("label"),
    )
    if not label_stats["count"]:
        return None

    def build_stages(name: str, num_features: int, label_col: str) -> list:
        column_params = {
            "featuresCol": f"{name}_slots",
            "labelCol": label_col,
            "predictionCol": f"{name}_effect",
        }
        solver_params = {
            "regParam": PRIOR_POSTINGS / label_stats["count"],
            "standardization": False,
            "maxIter": 25,
            "tol": 1e-4,
        }
        hashing_tf = HashingTF(
            inputCol=name,
            outputCol=f"{name}_slots",
            numFeatures=num_features,
            binary=True,
        )
        return [
            hashing_tf,
            LinearRegression(weightCol="weight", **column_params, **solver_params),
        ]

    residual_stage = SQLTransformer(
        statement="SELECT *, label - terms_effect AS rest FROM __THIS__"
    )
    stages = [
        *build_stages("terms", term_slots, "label"),
        residual_stage,
        *build_stages("employer", employer_slots, "rest"),
    ]
    distance = F.abs(col("label") - label_stats["mean"]) / (
        FULL_WEIGHT_DEVIATIONS * label_stats["deviation"] + 1e-9
    )
    model = Pipeline(stages=stages).fit(
        labeled_df.withColumn("weight", greatest(distance, lit(1.0)) ** -2)
    )
    return PipelineModel(
        [stage for stage in model.stages if stage is not residual_stage]
    )


def score_salaries(model: PipelineModel, facts: DataFrame) -> DataFrame:
    """Add `estimated_salary` using a fitted or reloaded model. Estimates are always finite and positive."""
    scored = model.transform(facts.withColumns(_feature_columns()))
    prediction = expr("terms_effect + employer_effect")
    log_salary = greatest(
        lit(-_MAX_LOG_SALARY), least(prediction, lit(_MAX_LOG_SALARY))
    )
    return scored.select(*facts.columns, exp(log_salary).alias("estimated_salary"))


def estimate_salaries(
    facts: DataFrame,
    model_path: str,
    train_before: datetime = TRAIN_BEFORE,
    **slots: int,
) -> DataFrame:
    """Train on salaries posted before `train_before`, save the model and score every fact."""
    facts = with_split(facts, has_pay(), train_before)
    model = fit_salary_model(facts.filter("split = 'train'"), **slots)
    if model is None:
        return facts.select(
            "job_id", "split", lit(None).cast("double").alias("estimated_salary")
        )
    return score_salaries(save_and_reload(model, model_path), facts).select(
        "job_id", "split", "estimated_salary"
    )


def salary_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the salary of every fact in a dataset."""
    sandbox = Sandbox(spark, data_dir)
    return estimate_salaries(sandbox.read("fact_job"), sandbox.path("model"))
