"""Text decoding, shingling and hashing helpers for code that runs on the executors."""

from collections.abc import Iterable, Sequence
from itertools import islice

import numpy as np
import xxhash

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def decode(text: bytes) -> str:
    """Decode UTF-8 text, replacing invalid bytes with U+FFFD."""
    return text.decode("utf-8", "replace")


def shingles(words: Sequence[bytes], length: int) -> Iterable[tuple[bytes, ...]]:
    """Return all ``length``-word shingles in order. Shorter input yields one, or none if empty."""
    return zip(
        *(islice(words, offset, None) for offset in range(min(length, len(words))))
    )


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``length`` values in log(length) passes."""
    hashes = values.astype(np.uint64) + GOLDEN_RATIO_64
    window_size = 1
    while window_size < length:
        shift = min(window_size, length - window_size)
        left = hashes[:-shift] * GOLDEN_RATIO_64
        left ^= left >> np.uint64(29)
        left += hashes[shift:]
        hashes, window_size = left, window_size + shift
    return hashes * GOLDEN_RATIO_64
