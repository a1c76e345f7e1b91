"""Compression-based quality classifier: good text compresses better with a good-text dictionary."""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from ledgerflow.llm.batches import map_texts
from ledgerflow.llm.training import FOLDS, Calibration, LabelledSample

_LEVEL = 3

# Compress texts in blocks. Otherwise a long text would act as its own dictionary, and only its
# beginning would affect the score.
_BLOCK_BYTES = 512

# Dictionary size is 1/16 of the smaller class's text, clamped to these limits. Together with short
# segments, this makes it capture patterns typical of its class rather than whole passages.
_LEAST_DICTIONARY_BYTES = 8 << 10
_MOST_DICTIONARY_BYTES = 64 << 10
_PIECE_BYTES = 16

# Short texts are noisy, so smooth each text with this many extra bytes at the typical advantage.
_PRIOR_BYTES = 64


@dataclass(frozen=True)
class Dictionaries:
    """A pair of zstandard dictionaries, one for good text and one for bad text."""

    good: bytes
    bad: bytes

    @classmethod
    def build(cls, sample: LabelledSample, train_mask: np.ndarray) -> "Dictionaries":
        """Build both dictionaries from the distinct blocks of texts selected by ``train_mask``."""
        class_blocks = []
        for label in (1, 0):
            texts = compress(sample.texts, train_mask & (sample.labels == label))
            class_blocks.append(
                list(dict.fromkeys(b for text in texts for b in _split_blocks(text)))
            )
        min_class_bytes = min(sum(map(len, blocks)) for blocks in class_blocks)
        size = min(
            max(min_class_bytes // 16, _LEAST_DICTIONARY_BYTES), _MOST_DICTIONARY_BYTES
        )
        return cls(*(_build_dictionary(blocks, size) for blocks in class_blocks))

    def savings(self, texts: list[bytes]) -> np.ndarray:
        """Return the bytes saved per text by using the good dictionary instead of the bad one."""
        compress_good = _create_compressor(self.good).compress
        compress_bad = _create_compressor(self.bad).compress
        return np.array(
            [
                sum(
                    len(compress_bad(b)) - len(compress_good(b))
                    for b in _split_blocks(text)
                )
                for text in texts
            ]
        )


@dataclass(frozen=True)
class CompressionClassifier:
    """Classifier that maps the savings between two dictionaries to a calibrated probability."""

    dictionaries: Dictionaries
    typical_advantage: float
    calibration: Calibration

    @classmethod
    def fit(cls, sample: LabelledSample) -> "CompressionClassifier":
        """Build the dictionaries from the sample and calibrate them by cross-validation."""
        folds = sample.folds()
        savings = np.zeros(len(sample.texts))
        for fold in range(FOLDS):
            holdout_mask = folds == fold
            fold_dictionaries = Dictionaries.build(sample, ~holdout_mask)
            savings[holdout_mask] = fold_dictionaries.savings(
                list(compress(sample.texts, holdout_mask))
            )
        prior = (
            float(np.median(_compute_smoothed_savings(sample.texts, savings, 0)))
            if sample.texts
            else 0.0
        )
        calibration = Calibration.fit(
            _compute_smoothed_savings(sample.texts, savings, prior), sample.labels
        )
        return cls(
            Dictionaries.build(sample, np.full(len(folds), True)), prior, calibration
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``advantage`` (savings per byte) and ``score`` (probability that the text is good).

        Each row is scored independently on its full text without a shuffle, so duplicates get the
        same score. Null or empty texts fall back to the sample's median advantage. Existing
        columns with these two names are replaced; all others are preserved.
        """

        def score_batch(texts: list[bytes]) -> list[tuple]:
            savings = self.dictionaries.savings(texts)
            advantages = _compute_smoothed_savings(
                texts, savings, self.typical_advantage
            )
            return list(zip(advantages.tolist(), self.calibration(advantages).tolist()))

        return map_texts(docs, text_col, score_batch, "advantage double, score double")


def _compute_smoothed_savings(
    texts: list[bytes], savings: np.ndarray, prior: float
) -> np.ndarray:
    sizes = np.array([len(text) for text in texts])
    return (savings + prior * _PRIOR_BYTES) / (sizes + _PRIOR_BYTES)


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _build_dictionary(blocks: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to a raw-content dictionary if there is too little data."""
    if sum(map(len, blocks)) < 2 * size:
        return b"".join(blocks)
    return zstandard.train_dictionary(
        size, blocks, k=_PIECE_BYTES, d=6, level=_LEVEL
    ).as_bytes()


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=_LEVEL, dict_data=dict_data, write_dict_id=False
    )
