"""Bounded sampling of labelled texts and logistic regression helpers shared by the small models."""

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from ledgerflow.llm.rows import column, store, to_utf8_bytes
from ledgerflow.workspace import scratch_folder

FOLDS = 3

_NEWTON_STEPS = 200
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts with binary labels: 1 for good and 0 for bad."""

    texts: list[bytes]
    labels: np.ndarray

    def folds(self) -> np.ndarray:
        """Return each text's cross-validation fold. Duplicates share a fold to prevent leakage."""
        return np.array([zlib.crc32(text) % FOLDS for text in self.texts], dtype=int)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 4_000,
    max_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LabelledSample:
    """Return a deterministic uniform sample of at most ``max_rows`` texts and ``max_bytes`` bytes.

    Null ids, labels other than 0 or 1, and ids with conflicting labels are excluded. Duplicate rows
    count once. Texts larger than 1/16 of ``max_bytes`` are skipped so they cannot dominate the
    byte budget.
    """
    texts = docs.select(
        column(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    sampled_labels = (
        labels.select(
            column(id_col).alias("id"), column(label_col).cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .filter("label = greatest")
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    examples = texts.join(broadcast(sampled_labels), "id").select(
        xxhash64("id", "text").alias("draw"),
        length("text").alias("size"),
        "text",
        "label",
    )
    with scratch_folder(docs.sparkSession) as scratch:
        examples = store(
            examples.filter(col("size") <= max_bytes // 16).distinct(), scratch
        )
        sizes = (
            examples.select("draw", "size").orderBy("draw").limit(max_rows).collect()
        )
        num_within_budget = int(
            np.sum(np.cumsum([size for _, size in sizes]) <= max_bytes)
        )
        if not num_within_budget:
            return LabelledSample([], np.zeros(0, dtype=int))
        sample = (
            examples.filter(col("draw") <= sizes[num_within_budget - 1].draw)
            .toArrow()
            .sort_by("draw")
        )
    return LabelledSample(sample["text"].to_pylist(), sample["label"].to_numpy())


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression and return its coefficients.

    Uses Newton's method with step halving. Expects a few dense features and targets in [0, 1].
    """

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        log_loss = weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss + ridge / 2 * candidate @ candidate

    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - targets)) + ridge * coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(gradient)), gradient)
        current_loss = compute_loss(coefficients)
        if gradient @ step <= _TOLERANCE * (1 + current_loss):
            return coefficients
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    raise ArithmeticError(f"The logistic fit did not converge in {_NEWTON_STEPS} steps")


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: the probability of label 1 as a logistic function of a raw score."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit the calibration on held-out scores.

        If either class is missing or the scores are constant, every score maps to the smoothed
        positive rate (0.5 for empty input).
        """
        num_positive = int(np.sum(labels == 1))
        num_negative = int(np.sum(labels == 0))
        if not (num_positive and num_negative and scores.std()):
            return cls(0.0, float(np.log((num_positive + 1) / (num_negative + 1))))
        # Label smoothing keeps the slope finite when the scores perfectly separate the classes.
        targets = np.where(
            labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        ones = np.ones(len(scores))
        features = np.column_stack((scores / scores.std(), ones))
        slope, intercept = fit_logistic(features, targets, ones, ridge=1e-6)
        return cls(float(slope / scores.std()), float(intercept))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
