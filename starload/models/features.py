"""Job posting tokenization, time-based train/test splitting and model persistence."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, concat_ws, lower, when

TRAIN_BEFORE = datetime(2023, 10, 1, tzinfo=UTC)

# Treat `+` and `#` as word characters to preserve names such as C++ and C#.
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}+#]+"


def tokenize(text: Column) -> Column:
    """Split the full text into lowercase words, preserving order."""
    return array_remove(F.split(lower(text), _WORD_SEPARATOR_PATTERN), "")


def posting_words() -> Column:
    """Tokenize a posting's title and description."""
    return tokenize(concat_ws(" ", "title", "description"))


def with_split(
    facts: DataFrame, is_labelled: Column, train_before: datetime
) -> DataFrame:
    """Add `split`: `train` for labelled rows before `train_before`, `test` for other labelled rows, else `unlabelled`."""
    split = (
        when(is_labelled & (col("timestamp") < train_before), "train")
        .when(is_labelled, "test")
        .otherwise("unlabelled")
    )
    return facts.withColumn("split", split)


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model to a new path and return the reloaded copy, so this run uses the same model as later runs."""
    model.save(path)
    return PipelineModel.load(path)
