"""Language identification by averaged embeddings of hashed subwords and a linear softmax (Joulin et al., 2017).

In addition to the labelled languages, the softmax has an unknown-language class, trained on excerpts with a
permuted alphabet. A length-dependent temperature is fitted on held-out excerpts, so the score is a calibrated
probability and a single threshold rejects both ambiguous texts and texts in unknown languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import cycle, islice, product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from starload.llm.tasks import annotate
from starload.llm.training import SampleBound, draw_labelled_sample
from starload.scratch import short_lived

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
_EXCERPT_CHARS = (8, 800)
_MIXED_SHARE = 0.4
_CHUNK_CHARS = 1 << 16
_CALIBRATION_EXCERPTS = 2500
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _letter_lookup_table() -> np.ndarray:
    """Build a table that maps each letter's code point to itself and all other code points to 0."""
    code_points = np.arange(0x110000, dtype="<u4")
    return code_points * np.strings.isalpha(code_points.view("<U1"))


def _encode_letters(text: str) -> np.ndarray:
    return _letter_lookup_table().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )


def _hash_subwords(letters: np.ndarray, hash_bits: int) -> np.ndarray:
    """Return the hash buckets of all character n-grams up to length four, including word boundaries."""
    is_letter = letters > 0
    hashes = (letters + 1) * _HASH_MULTIPLIER
    ngram_hashes = [hashes[is_letter]]
    in_word = is_letter[:-1] | is_letter[1:]
    for offset in range(1, MAX_SUBWORD_LENGTH):
        hashes = (hashes[:-1] + letters[offset:]) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes[in_word])
        in_word = in_word[:-1] & is_letter[offset:-1]
    return np.concatenate(ngram_hashes) >> (32 - hash_bits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one embedding per hash bucket and a softmax whose last class is "unknown language".

    The logits of a text with n subwords are multiplied by `sharpness * n / (n + damping)`.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    damping: float = 0.0

    @property
    def bits(self) -> int:
        return len(self.embeddings).bit_length() - 1

    def summed_logits(self, subwords: np.ndarray) -> np.ndarray:
        return (
            np.ones(len(subwords), np.float32)
            @ self.embeddings.take(subwords, axis=0)
            @ self.weights
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language of the full text and its probability."""
        logits = np.zeros(len(self.languages) + 1)
        n_subwords = 0
        for start in range(0, len(text), _CHUNK_CHARS):
            subwords = _hash_subwords(
                _encode_letters(text[start : start + _CHUNK_CHARS]), self.bits
            )
            logits = logits + self.summed_logits(subwords)
            n_subwords = n_subwords + len(subwords)
        if not n_subwords or not self.languages:
            return UNDETERMINED, 0.0
        probs = _softmax(logits * self.sharpness / (n_subwords + self.damping))
        best = logits[:-1].argmax()
        return self.languages[best], float(probs[best])


def _sample_excerpts(
    texts: list[list[str]], hash_bits: int, rng: np.random.Generator
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(label, subwords)` for excerpts of random offset and length, cycling through the classes forever.

    Some are augmented with a shorter excerpt in a random language, so the model learns the dominant language.
    """

    def sample_excerpt(label: int, length: int) -> np.ndarray:
        text = texts[label][rng.integers(len(texts[label]))]
        start = rng.integers(max(0, len(text) - length) + 1)
        return _encode_letters(text[start : start + length])

    for label in cycle(range(len(texts) + 1)):
        length, random_label = int(
            np.exp(rng.uniform(*np.log(_EXCERPT_CHARS)))
        ), rng.integers(len(texts))
        letters = sample_excerpt(label if label < len(texts) else random_label, length)
        if label == len(texts):
            alphabet, inverse = np.unique(letters[letters > 0], return_inverse=True)
            letters[letters > 0] = rng.permutation(alphabet)[inverse]
        elif rng.random() < _MIXED_SHARE:
            letters = np.append(
                letters,
                sample_excerpt(random_label, int(len(letters) * rng.uniform(0.2, 0.8))),
            )
        if letters.any():
            yield label, _hash_subwords(letters, hash_bits)


def _run_sgd(
    model: LanguageModel, examples: Iterator[tuple[int, np.ndarray]], steps: int
) -> None:
    """Train in place by SGD on the cross-entropy loss, one excerpt per step, with linear learning rate decay."""
    for step, (label, subwords) in enumerate(islice(examples, steps)):
        buckets, counts = np.unique(subwords, return_counts=True)
        freqs = counts.astype(np.float32) / len(subwords)
        vectors = model.embeddings[buckets]
        lr = 1 - step / steps
        mean_embedding = freqs @ vectors
        error = _softmax(mean_embedding @ model.weights)
        error[label] -= 1
        # Normalize the update so the step size of the mean embedding does not depend on excerpt length.
        model.embeddings[buckets] = vectors - np.outer(
            freqs * (0.5 * lr / (freqs @ freqs)), model.weights @ error
        )
        model.weights[:] -= 0.002 * lr * np.outer(mean_embedding, error)


def _calibrate_model(
    model: LanguageModel, examples: Iterator[tuple[int, np.ndarray]]
) -> LanguageModel:
    labels, excerpts = zip(*islice(examples, _CALIBRATION_EXCERPTS), strict=True)
    logits = np.array([model.summed_logits(subwords) for subwords in excerpts], float)
    counts = np.array([[len(subwords)] for subwords in excerpts])

    def log_loss(params: tuple[float, float]) -> float:
        probs = _softmax(logits * params[0] / (counts + params[1]))
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-4).mean()

    param_grid = product(np.geomspace(0.1, 20, 24), [0, 10, 30, 100, 300, 1000])
    # The rank of the weights is at most the number of classes, so this projection preserves all predictions.
    basis, weights = np.linalg.qr(model.weights)
    return LanguageModel(
        model.languages,
        model.embeddings @ basis,
        weights,
        *min(param_grid, key=log_loss),
    )


def _fit_model(
    rows: list[Row], steps_per_language: int, hash_bits: int, dimensions: int, seed: int
) -> LanguageModel:
    rows = [row for row in rows if any(map(str.isalpha, row.text))]
    languages = tuple(sorted({row.label for row in rows}))
    rng = np.random.default_rng(seed)
    weights = rng.normal(
        0, dimensions**-0.5, (dimensions, len(languages) + 1)
    ).astype(np.float32)
    model = LanguageModel(
        languages, np.zeros((1 << hash_bits, dimensions), np.float32), weights
    )
    if not languages:
        return model

    def get_texts(held_out: bool) -> list[list[str]]:
        groups = [
            [row for row in rows if row.label == language] for language in languages
        ]
        return [
            [row.text for row in group if (row.fold == 0) == held_out]
            or [group[0].text]
            for group in groups
        ]

    _run_sgd(
        model,
        _sample_excerpts(get_texts(held_out=False), hash_bits, rng),
        steps_per_language * (len(languages) + 1),
    )
    return _calibrate_model(
        model, _sample_excerpts(get_texts(held_out=True), hash_bits, rng)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `accepted` (whether the score exceeds `min_score`).

    Predictions depend only on `text`, which is never truncated, so duplicate rows get identical results. Text
    that is null, empty or has no letters is labelled `und` with score 0. Ties are broken by code point order.
    Existing columns with these three names are replaced and others pass through. Empty input stays empty.
    """
    scored = annotate(docs, model.predict, "lang_pred string, score double")
    return scored.withColumn("accepted", col("score") > min_score)


def train_language_model(
    docs: DataFrame,
    sample_bound: SampleBound = SampleBound(rows=4000, text_bytes=16 << 20),
    steps_per_language: int = 2500,
    hash_bits: int = 17,
    dimensions: int = 16,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, on a sample of `docs` limited by `sample_bound`.

    Rows with a null `doc_id` or `lang`, or with no letters, are ignored. If no rows remain, the model
    always predicts `und`.
    """
    with short_lived():
        sample = draw_labelled_sample(docs, docs, "lang", sample_bound)
        return sample.fit(
            lambda rows: _fit_model(
                rows, steps_per_language, hash_bits, dimensions, seed
            )
        )
