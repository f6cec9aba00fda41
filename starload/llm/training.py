"""Shared classifier training utilities: bounded sampling of labelled documents and score calibration."""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from starload.llm.tasks import annotate
from starload.llm.words import shingle_hashes
from starload.operators.conform import union_by_name
from starload.scratch import materialize

FOLDS = 4
MAX_LABELS = 1000
_SKETCH_SIZE = 8
# Label smoothing: the fraction of one row per class assumed to be mislabelled, which keeps the slope finite.
_DOUBT = 0.1


@dataclass(frozen=True)
class SampleBound:
    """Maximum row count and total text bytes of a training sample, regardless of corpus size."""

    rows: int = 6000
    text_bytes: int = 24 << 20


@dataclass(frozen=True)
class Sample:
    """Sampled documents (`key`, `fold`, `label` and full `text`), with per-label counts from before sampling."""

    rows: DataFrame
    label_counts: dict

    def collect(self) -> list[Row]:
        """Collect the sampled rows, sorted by key so the order is independent of partitioning."""
        return sorted(self.rows.collect(), key=lambda row: row.key)

    def fit[Model](self, train_fn: Callable[[list[Row]], Model]) -> Model:
        """Run `train_fn` on the key-sorted rows in a single executor task, so the driver holds only the model."""

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = sorted(
                (Row(**row) for batch in batches for row in batch.to_pylist()),
                key=lambda row: row.key,
            )
            yield pa.record_batch({"model": [pickle.dumps(train_fn(rows))]})

        model_rows = (
            self.rows.coalesce(1).mapInArrow(fit_partition, "model binary").collect()
        )
        return pickle.loads(model_rows[0].model) if model_rows else train_fn([])

    @property
    def prior(self) -> float:
        """The Laplace-smoothed fraction of all labelled rows with label 1, or 0.5 if no rows are labelled."""
        return (self.label_counts.get(1, 0) + 1) / (sum(self.label_counts.values()) + 2)


def _minhash_sketch(text: str) -> tuple[np.ndarray]:
    return (np.unique(shingle_hashes(text, 3))[:_SKETCH_SIZE].view(np.int64),)


def _select_sample_keys(candidates: list[Row], byte_budget: int) -> list[int]:
    """Return the keys of documents that fit in `byte_budget`, skipping near-duplicates within each label."""
    seen, keys = defaultdict(set), []
    for row in candidates:
        if row.size <= byte_budget and 2 * len(
            seen[row.label].intersection(row.sketch)
        ) <= len(row.sketch):
            seen[row.label].update(row.sketch)
            keys.append(row.key)
            byte_budget -= row.size
    return keys


def draw_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_limits: SampleBound
) -> Sample:
    """Draw a class-balanced sample of `docs`, joined to `labels` on `doc_id` and stratified by `label_col`.

    Ids are sampled by hash before any text is read, so the corpus is scanned once and never shuffled, and
    the sample is deterministic. Null ids, null labels and null or empty text are excluded. An id with multiple
    labels takes the minimum. Exact and near-duplicates are removed so that a large duplicate cluster cannot
    dominate the model or leak across folds.
    """
    id_dfs = labels.select("doc_id", col(label_col).alias("label")), docs.selectExpr(
        "doc_id", "true AS present"
    )
    per_id_df = (
        union_by_name(*id_dfs)
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), bool_or("present"))
    )
    labelled_ids_df = materialize(per_id_df.dropna().select("doc_id", "label"))
    counts = dict(labelled_ids_df.groupBy("label").count().take(MAX_LABELS + 1))
    if len(counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} different values.")
    frequency = coalesce(
        *[when(col("label") == value, count) for value, count in counts.items()], lit(1)
    )
    priority = F.abs(xxhash64("doc_id").cast("double")) * frequency
    sampled_ids_df = (
        labelled_ids_df.withColumn("priority", priority)
        .orderBy("priority", "label")
        .limit(sample_limits.rows)
    )

    texts_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids_df), "doc_id")
        .filter(col("text") != "")
    )
    distinct_df = texts_df.groupBy("label", "text").agg(
        F.min("priority").alias("priority")
    )
    candidates_df = materialize(
        distinct_df.withColumn("key", xxhash64("label", "text"))
    )
    sketches_df = (
        annotate(candidates_df, _minhash_sketch, "sketch array<long>")
        .withColumn("size", octet_length("text"))
        .drop("text")
    )
    keys = _select_sample_keys(
        sketches_df.orderBy("priority", "key").take(sample_limits.rows),
        sample_limits.text_bytes,
    )

    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    sample_df = candidates_df.join(broadcast(keys_df), "key", "left_semi")
    return Sample(
        sample_df.select("key", pmod("key", lit(FOLDS)).alias("fold"), "label", "text"),
        counts,
    )


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Calibration:
    """A logistic function that maps a raw score to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, raw_score: float) -> float:
        return float(_sigmoid(self.slope * raw_score + self.intercept))


def calibrate(
    raw_scores: np.ndarray, is_positive: np.ndarray, prior: float
) -> Calibration:
    """Fit Platt scaling on held-out scores, reweighting the classes so the positive rate equals `prior`.

    If either class is missing or all scores are equal, the calibration always returns the prior.
    """
    num_positive = np.count_nonzero(is_positive)
    num_negative = np.count_nonzero(~is_positive)
    if not num_positive or not num_negative or raw_scores.min() == raw_scores.max():
        return Calibration(0.0, float(np.log(prior / (1 - prior))))
    targets = np.where(is_positive, 1 - _DOUBT / num_positive, _DOUBT / num_negative)
    weights = np.where(is_positive, prior / num_positive, (1 - prior) / num_negative)
    design = np.column_stack(
        [(raw_scores - raw_scores.mean()) / raw_scores.std(), np.ones(len(raw_scores))]
    )
    coefficients = np.zeros(2)
    for _ in range(200):
        predicted = _sigmoid(design @ coefficients)
        hessian = design.T @ (
            design * (weights * predicted * (1 - predicted))[:, None]
        ) + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (targets - predicted)))
        coefficients += step / max(1.0, np.abs(step).max())
    slope = coefficients[0] / raw_scores.std()
    return Calibration(float(slope), float(coefficients[1] - slope * raw_scores.mean()))
