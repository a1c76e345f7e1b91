"""Quality filtering with heuristic rules and a logistic regression on hashed n-grams."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from ledgerflow.llm.batches import map_texts
from ledgerflow.llm.rows import column
from ledgerflow.llm.training import FOLDS, Calibration, LabelledSample, sigmoid
from ledgerflow.llm.words import GOLDEN_RATIO_64, decode, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_CHARACTER_GRAMS = (2, 4)
_NGRAM_BATCH_SIZE = 1 << 16
_HASH_BITS = 18
_NUM_BUCKETS = 1 << _HASH_BITS

_INTERCEPT = 2.0
_EPOCHS = 5
_LEARNING_RATE = 2.0
_WEIGHT_DECAY = 1e-5

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


class SparseFeatures(NamedTuple):
    """An L2-normalised sparse feature vector."""

    slots: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class NgramModel:
    """A calibrated linear model with one weight per hash bucket.

    The intercept is fixed in favour of high quality, so a document is rejected only on known
    low-quality features. Documents in languages missing from the training sample are kept.
    """

    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(cls, sample: LabelledSample) -> "NgramModel":
        """Fit one model per fold, calibrate on out-of-fold margins, and average the weights."""
        examples = [ngram_features(text) for text in sample.texts]
        folds = sample.folds()
        margins = np.zeros(len(examples))
        mean_weights = np.zeros(_NUM_BUCKETS, np.float32)
        for fold in range(FOLDS):
            weights = _fit_sgd(examples, sample.labels, np.flatnonzero(folds != fold))
            held_out_indices = np.flatnonzero(folds == fold)
            margins[held_out_indices] = [
                _margin(weights, examples[index]) for index in held_out_indices
            ]
            mean_weights += weights / FOLDS
        return cls(mean_weights, Calibration.fit(margins, sample.labels))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability that each text is high quality."""
        margins = [_margin(self.weights, ngram_features(text)) for text in texts]
        return self.calibration(np.array(margins))


def assess_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add the ``compute_text_stats`` metrics, the model's ``probability`` and two filter flags.

    ``base_failed`` flags too few words or too much repetition; ``kept`` requires passing both rules
    and the probability threshold. Each row is scored independently on its full text, without a
    shuffle. Null or empty text has no words and fails. Existing output columns are overwritten.
    """

    def process_batch(texts: list[bytes]) -> list[tuple]:
        probabilities = model.probabilities(texts).tolist()
        return [
            (*compute_text_stats(text), probability)
            for text, probability in zip(texts, probabilities)
        ]

    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    passes_filter = ~base_failed & (col("probability") >= thresholds.min_probability)
    metrics_df = map_texts(docs, text_col, process_batch, _METRICS_SCHEMA)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_filter})


def drop_low_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving duplicates and the input columns."""
    packed_df = docs.select(
        struct("*").alias("whole_row"), column(text_col).alias("text")
    )
    return (
        assess_quality(packed_df, model, thresholds)
        .filter("kept")
        .select("whole_row.*")
    )


def compute_text_stats(text: bytes) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated n-grams.

    Words are split on ASCII whitespace, and blank lines are ignored.
    """
    words = text.split()
    n_whitespace = len(text) - sum(map(len, words))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(decode(text)) - n_whitespace,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
    )


def ngram_features(text: bytes) -> SparseFeatures:
    """Return square-root relative frequencies of hashed words, bigrams and character n-grams."""
    unigram_hashes = word_hashes(text.split())
    code_points = np.frombuffer(decode(text).encode("utf-32-le"), np.uint32)
    # Bigrams are hashed by difference, so all doubled words, even unseen ones, share one bucket.
    bucket_arrays = [
        _to_bucket_indices(unigram_hashes),
        _to_bucket_indices(
            (unigram_hashes[1:] - unigram_hashes[:-1]) * GOLDEN_RATIO_64
        ),
    ]
    bucket_arrays += [
        _to_bucket_indices(
            window_hashes(
                code_points[start : start + _NGRAM_BATCH_SIZE + length - 1], length
            )
        )
        for length in _CHARACTER_GRAMS
        for start in range(0, len(code_points), _NGRAM_BATCH_SIZE)
    ]
    buckets, counts = np.unique(np.concatenate(bucket_arrays), return_counts=True)
    return SparseFeatures(
        buckets, np.sqrt(counts / max(1, counts.sum()), dtype=np.float32)
    )


def _to_bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int32)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words in repeated n-grams, finding candidates by hash and verifying them exactly."""
    hashes = window_hashes(word_hashes(words), REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidate_starts = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    ngrams = [
        b" ".join(words[start : start + REPEAT_WINDOW]) for start in candidate_starts
    ]
    counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in zip(candidate_starts, ngrams) if counts[ngram] > 1
    ]
    return int(np.minimum(np.diff([*repeat_starts, len(words)]), REPEAT_WINDOW).sum())


def _margin(weights: np.ndarray, features: SparseFeatures) -> float:
    return float(np.sum(weights.take(features.slots) * features.values)) + _INTERCEPT


def _fit_sgd(
    examples: Sequence[SparseFeatures], labels: np.ndarray, train_indices: np.ndarray
) -> np.ndarray:
    """Minimise log loss on ``train_indices`` by stochastic gradient descent with a fixed seed."""
    weights = np.zeros(_NUM_BUCKETS, np.float32)
    rng = np.random.default_rng(0)
    for epoch in range(_EPOCHS):
        learning_rate = _LEARNING_RATE / (1 + epoch)
        for index in rng.permutation(train_indices):
            buckets, values = examples[index]
            error = float(sigmoid(_margin(weights, examples[index])) - labels[index])
            weights[buckets] -= learning_rate * (
                error * values + _WEIGHT_DECAY * weights[buckets]
            )
    return weights
