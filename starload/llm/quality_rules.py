"""Text quality filtering with two fixed thresholds and interpretable rules learned from labels."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit

from starload.llm.decision_lists import Rule, first_match, learn_rules
from starload.llm.tasks import annotate
from starload.llm.training import SampleBound, draw_labelled_sample
from starload.llm.words import sliding_windows
from starload.scratch import short_lived

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
_COUNTED_CHARACTERS = {
    "n_symbols": SYMBOLS,
    "n_capitals": ascii_uppercase,
    "n_digits": digits,
    "n_marks": punctuation,
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_COUNTED_CHARACTERS,
)

# Ratio features available to the rules, as (numerator, denominator) column pairs.
STATISTICS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_marks", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class BaseThresholds:
    """Length and repetition thresholds that every document must meet, regardless of the labels."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        num_words = col("n_words")
        return (num_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * num_words
        )


def _count_words_in_repeats(words: list[bytes]) -> int:
    repeated = {
        ngram
        for ngram, count in Counter(sliding_windows(words, REPEAT_WINDOW)).items()
        if count > 1
    }
    if not repeated:
        return 0
    start_mask = np.fromiter(
        map(repeated.__contains__, sliding_windows(words, REPEAT_WINDOW)), np.int8
    )
    return np.count_nonzero(np.convolve(start_mask, np.ones(REPEAT_WINDOW, np.int8)))


def _compute_text_counts(text: str) -> tuple[int, ...]:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    num_whitespace = len(raw) - sum(map(len, words))
    char_counts = (
        len(raw) - len(raw.translate(None, chars.encode()))
        for chars in _COUNTED_CHARACTERS.values()
    )
    num_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(text) - num_whitespace,
        len(lines),
        num_dup_lines,
        _count_words_in_repeats(words),
        *char_counts,
    )


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`, computed over the full `text`.

    `word_chars` counts code points within words. `n_lines` counts non-blank lines, and `n_dup_lines` those
    that duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that occurs more than once.
    """
    return annotate(
        docs, _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )


def _statistic_columns() -> dict[str, Column]:
    return {
        name: col(numer) / greatest(denom, lit(1))
        for name, (numer, denom) in STATISTICS.items()
    }


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limits: SampleBound = SampleBound(),
    thresholds: BaseThresholds = BaseThresholds(),
) -> tuple[Rule, ...]:
    """Learn a decision list that flags label 0 (versus 1) from a sample of `docs` capped by `sample_limits`.

    Null labels, other label values and documents that fail the base thresholds are ignored.
    Returns no rules unless both classes are present.
    """
    with short_lived():
        sample = draw_labelled_sample(
            docs, labels.filter(col(label_col).isin(0, 1)), label_col, sample_limits
        )
        features_df = (
            with_counts(sample.rows)
            .filter(~thresholds.failed())
            .withColumns(_statistic_columns())
        )
        table = features_df.select("key", "label", *STATISTICS).toArrow().sort_by("key")
    return learn_rules(
        {name: table[name].to_numpy() for name in STATISTICS},
        table["label"].to_numpy() == 0,
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    thresholds: BaseThresholds = BaseThresholds(),
) -> DataFrame:
    """Add the `COUNT_COLUMNS`, `base_failed` (too short or too repetitive), the first matching `rule`, and `kept`.

    A document is kept if it meets the base thresholds (inclusive) and matches no rule. Text is never
    truncated, and duplicate rows get identical results. Null or empty text has no words and fails.
    Existing columns with the output names are replaced and others pass through. Empty input yields empty output.
    """
    flagged_df = with_counts(docs).withColumns(
        {
            "base_failed": thresholds.failed(),
            "rule": first_match(rules, _statistic_columns()),
        }
    )
    return flagged_df.withColumn("kept", ~col("base_failed") & isnull("rule"))
