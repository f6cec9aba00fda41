"""Predict skill tags for feed postings, which arrive untagged.

The model is a lookup table of cues: words that predict a skill with high precision. It is built from
co-occurrence counts, so training takes a single pass regardless of the number of skills.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    isnotnull,
    lit,
    lower,
    sort_array,
    sqrt,
)

from starload.analytics.measures import skill_set
from starload.functions.list_text import to_tag_text
from starload.models.features import TRAIN_BEFORE, with_split, posting_words
from starload.operators.conform import union_by_name
from starload.operators.dedup import aggregate_by
from starload.operators.joins import lookup_join
from starload.operators.shares import count_items
from starload.postings.dataset import read_table
from starload.scratch import materialize
from starload.sources.parquet_files import ensure_parallelism

MIN_CUE_PRECISION = 0.6
CONFIDENCE_Z_SCORE = 2.0


def _wilson_lower_bound(p_hat: Column, trials: Column) -> Column:
    """Return the Wilson score lower bound, which keeps rare words from becoming cues by chance."""
    z2_over_n = lit(CONFIDENCE_Z_SCORE**2) / trials
    return (
        p_hat + z2_over_n / 2 - sqrt(z2_over_n * (p_hat * (1 - p_hat) + z2_over_n / 4))
    ) / (1 + z2_over_n)


def learn_cues(train_df: DataFrame) -> DataFrame:
    """Return each predictive `word` with the `cued_skills` it predicts."""
    tokens = train_df.select(skill_set().alias("tags"), "title", "description").select(
        "tags", explode(array_distinct(posting_words())).alias("word")
    )
    word_skill_counts = count_items(tokens, ["word"], col("tags"))
    precision = _wilson_lower_bound(col("share"), col("rows") / col("share"))
    # A word matching the skill name skips the confidence bound; only its observed precision must pass.
    is_skill_name_cue = (col("word") == lower("item")) & (
        col("share") >= MIN_CUE_PRECISION
    )
    cues = word_skill_counts.filter(
        (precision >= MIN_CUE_PRECISION) | is_skill_name_cue
    )
    return cues.groupBy("word").agg(collect_list("item").alias("cued_skills"))


def tag_skills(facts: DataFrame, train_before: datetime = TRAIN_BEFORE) -> DataFrame:
    """Learn cues from tagged facts before `train_before` and predict every fact's skills from its text."""
    facts = with_split(facts, isnotnull("skills"), train_before)
    cues = materialize(learn_cues(facts.filter("split = 'train'")))
    tokens = facts.select("job_id", explode(posting_words()).alias("word"))
    predictions = lookup_join(tokens, cues, ["word"], "inner").select(
        "job_id", explode("cued_skills").alias("skill")
    )
    return aggregate_by(
        union_by_name(facts.select("job_id", "split"), predictions),
        ["job_id"],
        F.max("split").alias("split"),
        to_tag_text(sort_array(collect_set("skill"))).alias("predicted_skills"),
    )


def skill_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict skills for every fact in a dataset."""
    return tag_skills(
        ensure_parallelism(read_table(spark, data_dir, "fact_job"), "job_id")
    )
