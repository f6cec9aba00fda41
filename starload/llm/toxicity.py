"""Detect toxic passages as maximal-scoring segments (Ruzzo and Tompa, 1999) of word log-odds.

Under a Dirichlet prior, each term that is significantly more common in toxic documents gets its own log-odds;
all other words share a slightly negative background value. The best segment score of a clean document then
follows an extreme value distribution (Karlin and Altschul, 1990), which gives each passage a p-value adjusted
for document length. The surprisal (-log p) of all significant passages is summed and calibrated on held-out data.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from starload.llm.tasks import annotate
from starload.llm.training import (
    FOLDS,
    Calibration,
    SampleBound,
    calibrate,
    draw_labelled_sample,
)
from starload.scratch import materialize_with_metrics, short_lived

STEM_LETTERS = 5
PRIOR_COUNT = 0.5
MIN_LOG_ODDS = 2.0
_MIN_TOXIC_TEXTS = 3
_MAX_TERM_COUNT_PER_TEXT = 2
_WORD = re.compile(r"\w+")


class Segment(NamedTuple):
    """A span from `start` to `end`, with the cumulative score `before` and `after` it."""

    start: int
    end: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


def find_maximal_segments(positive_segments: Iterable[Segment]) -> list[Segment]:
    """Find all maximal-scoring segments of a sequence in linear time, given its positive elements in order."""
    stack, predecessors = [], []
    for segment in positive_segments:
        index = len(stack) - 1
        while index >= 0 and not (
            stack[index].before < segment.before and stack[index].after >= segment.after
        ):
            predecessor = predecessors[index]
            if stack[index].before < segment.before:
                segment = segment._replace(
                    start=stack[index].start, before=stack[index].before
                )
                del stack[index:], predecessors[index:]
            index = predecessor
        stack.append(segment)
        predecessors.append(index)
    return stack


def _stem(word: str) -> str:
    return word[:STEM_LETTERS] + "*"


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for toxic words and fallback stems (ending in `*`), with a background value for all other words."""

    terms: dict[str, float]
    background: float

    def scan(self, text: str) -> tuple[int, list[Segment]]:
        """Return the word count and the maximal-scoring segments, with character offsets."""
        num_words, total, positive_segments = 0, 0.0, []
        for match in _WORD.finditer(text):
            word = match[0].lower()
            log_odds = self.terms.get(word) or self.terms.get(
                _stem(word), self.background
            )
            if log_odds > 0:
                positive_segments.append(
                    Segment(*match.span(), total, total + log_odds)
                )
            num_words, total = num_words + 1, total + log_odds
        return num_words, find_maximal_segments(positive_segments)


def _build_lexicon(
    terms: Sequence[str], counts: np.ndarray, totals: np.ndarray, num_tested: int
) -> Lexicon:
    """Build a lexicon from per-term and total counts in the clean and toxic classes."""
    rates = (counts + PRIOR_COUNT) / (totals + PRIOR_COUNT * (len(terms) + 1))
    log_odds = np.log(rates[:, 1] / rates[:, 0])
    expected = np.outer(counts.sum(axis=1), totals / max(1, totals.sum()))
    likelihood_ratio = (
        counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=1)
    selected = np.flatnonzero(
        (log_odds >= MIN_LOG_ODDS) & (likelihood_ratio >= math.log(2 + num_tested))
    )
    clean_background, toxic_background = 1 - rates[selected].sum(axis=0)
    return Lexicon(
        {terms[i]: float(log_odds[i]) for i in selected},
        math.log(toxic_background / clean_background),
    )


def _count_terms(text: str) -> tuple[list[tuple[str, int]]]:
    words = [word.lower() for word in _WORD.findall(text)]
    term_counts = Counter(
        [*words, *(_stem(word) for word in set(words) if len(word) >= STEM_LETTERS)]
    )
    return (
        [
            (term, min(count, _MAX_TERM_COUNT_PER_TEXT))
            for term, count in term_counts.items()
        ],
    )


def _learn_lexicons(sample_df: DataFrame) -> tuple[Lexicon, list[Lexicon]]:
    """Fit one lexicon on the whole bounded sample, and one per fold with that fold held out."""
    terms_df = annotate(
        sample_df, _count_terms, "terms array<struct<term: string, uses: int>>"
    ).selectExpr("2 * fold + label AS cell", "label", "inline(terms)")
    cell_sums = {
        f"cell_{cell}": F.sum(when(col("cell") == cell, col("uses")))
        for cell in range(2 * FOLDS)
    }
    doc_counts = F.sum("label").alias("toxic_texts"), F.count("*").alias("texts")
    counts_df, metrics = materialize_with_metrics(
        terms_df.groupBy("term").agg(
            *doc_counts,
            *(zeroifnull(total).alias(name) for name, total in cell_sums.items()),
        ),
        tested=count_if(col("texts") >= _MIN_TOXIC_TEXTS),
        **{name: zeroifnull(F.sum(name)) for name in cell_sums},
    )
    candidates = sorted(
        counts_df.filter(col("toxic_texts") >= _MIN_TOXIC_TEXTS)
        .select("term", *cell_sums)
        .collect()
    )
    terms = [row.term for row in candidates]
    num_tested = metrics["tested"]
    counts = np.array([row[1:] for row in candidates], float).reshape(-1, FOLDS, 2)
    totals = np.array([metrics[name] for name in cell_sums], float).reshape(FOLDS, 2)

    def fit_on_folds(folds: np.ndarray) -> Lexicon:
        return _build_lexicon(
            terms, counts[:, folds].sum(axis=1), totals[folds].sum(axis=0), num_tested
        )

    return fit_on_folds(np.arange(FOLDS)), [
        fit_on_folds(np.arange(FOLDS) != fold) for fold in range(FOLDS)
    ]


@dataclass(frozen=True)
class ChanceLaw:
    """Null distribution for clean text: segments occur at `rate` per word, and their score tail decays at `decay`."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, scans: Sequence[tuple[int, list[Segment]]]) -> "ChanceLaw":
        scores = [segment.score for _, segments in scans for segment in segments]
        return cls(
            (len(scores) + 1) / (sum(num_words for num_words, _ in scans) + 1),
            (len(scores) + 1) / (sum(scores) + 1),
        )

    def surprise(self, score: float, num_words: int) -> float:
        """Return the negative log of the Gumbel probability that clean text of `num_words` words reaches `score`."""
        standardized = self.decay * score - math.log(self.rate * num_words)
        return (
            standardized
            if standardized > 30
            else -math.log(-math.expm1(-math.exp(-standardized)))
        )


def _score_segments(
    null_dist: ChanceLaw, significance: float, num_words: int, segments: list[Segment]
) -> tuple[float, list[tuple]]:
    """Return a document's raw score and significant passages. If none is significant, score the best segment."""
    scored = [
        (segment, null_dist.surprise(segment.score, num_words)) for segment in segments
    ]
    significant = [
        (segment, surprisal)
        for segment, surprisal in scored
        if surprisal >= -math.log(significance)
    ]
    total = sum(surprisal for _, surprisal in significant) or max(
        (surprisal for _, surprisal in scored), default=0
    )
    passages = [
        (segment.start, segment.end, segment.score, math.exp(-surprisal))
        for segment, surprisal in significant
    ]
    return math.log1p(total), passages


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon with its null distribution, passage p-value threshold and score calibration."""

    lexicon: Lexicon
    law: ChanceLaw
    significance: float
    calibration: Calibration

    def assess(self, text: str) -> tuple[float, list[tuple]]:
        raw_score, passages = _score_segments(
            self.law, self.significance, *self.lexicon.scan(text)
        )
        return self.calibration(raw_score), passages


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_limits: SampleBound = SampleBound(),
    significance: float = 0.05,
) -> ToxicityModel:
    """Train a model to predict `label_col` (1 toxic, 0 clean) on a sample of `docs` capped by `sample_limits`.

    The null distribution and calibration are fitted on out-of-fold scores. Null labels and other label values
    are ignored. Unless both classes are present, every document's score is the smoothed fraction of toxic labels.
    """
    with short_lived():
        sample = draw_labelled_sample(
            docs, labels.filter(col(label_col).isin(0, 1)), label_col, sample_limits
        )
        (lexicon, fold_lexicons), rows = _learn_lexicons(sample.rows), sample.collect()
    scans = [fold_lexicons[row.fold].scan(row.text) for row in rows]
    is_toxic = np.array([row.label == 1 for row in rows], bool)
    null_dist = ChanceLaw.fit([scans[index] for index in np.flatnonzero(~is_toxic)])
    raw_scores = np.array(
        [_score_segments(null_dist, significance, *scan)[0] for scan in scans]
    )
    return ToxicityModel(
        lexicon, null_dist, significance, calibrate(raw_scores, is_toxic, sample.prior)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and all its significant `passages`.

    Each passage has code point offsets `start` and `end` (exclusive), `log_odds` and `p_value`.
    Text is never truncated, and duplicate rows get identical results. Segments are merged only if that
    increases their score. Null or empty text scores the same as any text with no toxic words.
    Existing columns with the output names are replaced and others pass through. Empty input yields empty output.
    """
    passage_type = "struct<start: long, end: long, log_odds: double, p_value: double>"
    return annotate(docs, model.assess, f"score double, passages array<{passage_type}>")
