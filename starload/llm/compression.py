"""Quality scoring that compares compressed sizes under Zstandard dictionaries trained on good and bad text.

Texts are compressed in blocks. In a single long frame, a text's own history would soon outweigh either
dictionary, so the score would depend on length and be dominated by the start of the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from starload.llm.tasks import annotate
from starload.llm.training import (
    FOLDS,
    Calibration,
    SampleBound,
    calibrate,
    draw_labelled_sample,
)
from starload.scratch import short_lived

BLOCK_BYTES = 1024
LEVEL = 3
# Bad text is repetitive. A larger dictionary would fill up with common words and compress good text well too.
BAD_DICTIONARY_SHARE = 0.25
# Smooth each score with this many bytes of typical good text, since short texts provide little evidence.
PRIOR_BYTES = 100


def _blocks(data: bytes) -> Iterator[bytes]:
    """Split the data into evenly sized blocks of at most `BLOCK_BYTES`."""
    n_blocks = -(-len(data) // BLOCK_BYTES)
    return (
        data[len(data) * i // n_blocks : len(data) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    )


def _train_dictionary(texts: Sequence[str], size: int) -> bytes:
    blocks = [block for text in texts for block in _blocks(text.encode())]
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=6, level=LEVEL, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so use the raw text as the dictionary.
        return b"".join(blocks)


@dataclass
class Dictionaries:
    """A compression dictionary for each label."""

    bad: bytes
    good: bytes

    @classmethod
    def build(cls, rows: Sequence[Row], size: int) -> "Dictionaries":
        bad_texts, good_texts = (
            [row.text for row in rows if row.label == label] for label in (0, 1)
        )
        return cls(
            _train_dictionary(bad_texts, int(size * BAD_DICTIONARY_SHARE)),
            _train_dictionary(good_texts, size),
        )

    def __reduce__(self):
        return Dictionaries, (self.bad, self.good)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        zstd_dicts = map(zstandard.ZstdCompressionDict, (self.bad, self.good))
        return [
            zstandard.ZstdCompressor(LEVEL, zstd_dict, write_dict_id=False)
            for zstd_dict in zstd_dicts
        ]

    def saving(self, text: str) -> tuple[int, int]:
        """Return the bytes saved by the good dictionary relative to the bad one, and the text's size in bytes."""
        data = text.encode()
        bad_size, good_size = (
            sum(len(compressor.compress(block)) for block in _blocks(data))
            for compressor in self._compressors
        )
        return bad_size - good_size, len(data)


def _normalise_savings(saved_bytes, text_bytes, typical_saving: float):
    """Scale the per-byte saving by the typical one, applying tanh so that outliers cannot distort calibration."""
    return np.tanh(
        (saved_bytes / typical_saving + PRIOR_BYTES) / (text_bytes + PRIOR_BYTES)
    )


@dataclass(frozen=True)
class CompressionModel:
    """Trained dictionaries, the typical per-byte saving of good text, and the probability calibration."""

    dictionaries: Dictionaries
    typical: float
    calibration: Calibration

    def score(self, text: str) -> tuple[float]:
        return (
            (
                self.calibration(
                    _normalise_savings(*self.dictionaries.saving(text), self.typical)
                )
                if text.strip()
                else 0.0
            ),
        )


def _fit_model(
    rows: list[Row], prior: float, dictionary_bytes: int
) -> CompressionModel:
    out_of_fold_dicts = [
        Dictionaries.build([row for row in rows if row.fold != fold], dictionary_bytes)
        for fold in range(FOLDS)
    ]
    saved_bytes, text_bytes = (
        np.array([out_of_fold_dicts[row.fold].saving(row.text) for row in rows], float)
        .reshape(-1, 2)
        .T
    )
    is_good = np.array([row.label == 1 for row in rows], bool)
    typical_saving = max(
        float(np.median((saved_bytes / text_bytes)[is_good])) if is_good.any() else 0,
        0.01,
    )
    calibration = calibrate(
        _normalise_savings(saved_bytes, text_bytes, typical_saving), is_good, prior
    )
    return CompressionModel(
        Dictionaries.build(rows, dictionary_bytes), typical_saving, calibration
    )


def train_compression_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleBound = SampleBound(rows=3000, text_bytes=12 << 20),
    dictionary_bytes: int = 256 << 10,
) -> CompressionModel:
    """Train a model to predict `label` (1 good, 0 bad) on a sample of the labelled `docs`, limited by `bound`.

    Calibration uses out-of-fold scores. Rows with null or other label values are ignored. If either class is
    missing, the score of every non-blank text is the smoothed fraction of good labels.
    """
    with short_lived():
        sample = draw_labelled_sample(
            docs, labels.filter(col(label).isin(0, 1)), label, bound
        )
        return sample.fit(
            partial(_fit_model, prior=sample.prior, dictionary_bytes=dictionary_bytes)
        )


def score_quality(
    docs: DataFrame, model: CompressionModel, min_score: float = 0.3
) -> DataFrame:
    """Add `score`, the probability that `text` is good, and `accepted`, whether the score is at least `min_score`.

    All blocks are weighted equally regardless of text length, and duplicate rows get identical results. Null,
    empty or blank text scores 0. Existing `score` and `accepted` columns are overwritten and other columns pass
    through. Empty input produces an empty result.
    """
    return annotate(docs, model.score, "score double").withColumn(
        "accepted", col("score") >= min_score
    )
