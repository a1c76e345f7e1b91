"""MinHash sketches for finding short items inside long documents.

The Jaccard similarity of a short item and a long document is close to zero, so their signatures
cannot be compared. Instead, each item's sketch consists of its smallest shingle hashes (bottom-k
MinHash), and the fraction of that sketch found among a document's hashes estimates containment
(Broder, 1997; Koslicki and Zabeti, 2019).

Items are bucketed by size. Each bucket's sketch length is just over twice the number of missing
shingles allowed for its largest item. An item that meets the threshold therefore always becomes a
candidate, and every candidate is then verified against the actual shingles.
"""

import math
import re
from collections.abc import Iterator, Sequence, Set
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgerflow.llm.words import decode, shingles, window_hashes, word_hashes

# Shorter items, such as the answer "yes", would produce false positives in many documents.
MIN_QUOTED_WORDS = 3

_FILTER_BITS = 23

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
# Punctuation and spaces from the Latin-1, General Punctuation and CJK Unicode blocks.
_OTHER_PUNCTUATION = re.compile(
    "[\N{NO-BREAK SPACE}-\N{INVERTED QUESTION MARK}"
    "\N{EN QUAD}-\N{NOMINAL DIGIT SHAPES}"
    "\N{IDEOGRAPHIC SPACE}-\N{DITTO MARK}]"
)


class Sketch(NamedTuple):
    """An item's bottom-k hashes, the required hit count and the shingle length to search with."""

    minima: np.ndarray
    needed_hits: int
    sought_length: int

    @classmethod
    def of(cls, item: bytes, threshold: float, shingle_words: int) -> "Sketch":
        """Build an item's sketch using the sketch length of its size bucket."""
        words = extract_normalized_words(item)
        length = min(len(words), shingle_words)
        hashes = np.unique(window_hashes(word_hashes(words), length))
        min_hashes = hashes[: _sketch_length(len(hashes), threshold)].copy()
        needed_hits = len(min_hashes) - _max_missing_shingles(len(hashes), threshold)
        return cls(
            min_hashes,
            needed_hits,
            length if length >= MIN_QUOTED_WORDS else shingle_words,
        )


def extract_normalized_words(text: bytes) -> list[bytes]:
    """Tokenize a text into case-folded words, dropping punctuation."""
    casefolded = _OTHER_PUNCTUATION.sub(" ", decode(text).casefold())
    return casefolded.encode().translate(_ASCII_PUNCTUATION_TO_SPACE).split()


def hash_document_shingles(words: Sequence[bytes], lengths: Set[int]) -> np.ndarray:
    """Hash a document's shingles for all requested lengths."""
    unigram_hashes = word_hashes(words)
    return np.concatenate(
        [
            window_hashes(unigram_hashes, n)
            for n in _get_matchable_lengths(words, lengths)
        ]
    )


def build_shingle_set(
    words: Sequence[bytes], lengths: Set[int]
) -> set[tuple[bytes, ...]]:
    """Return a document's distinct shingles for all requested lengths."""
    return {
        shingle
        for n in _get_matchable_lengths(words, lengths)
        for shingle in shingles(words, n)
    }


def verify_containment(
    item: bytes, doc_shingles: Set, threshold: float, shingle_words: int
) -> tuple[int, int, bool]:
    """Return an item's distinct and shared shingle counts, and whether it meets the threshold."""
    item_shingles = set(shingles(extract_normalized_words(item), shingle_words))
    n_shared = len(item_shingles & doc_shingles)
    return (
        len(item_shingles),
        n_shared,
        len(item_shingles) - n_shared
        <= _max_missing_shingles(len(item_shingles), threshold),
    )


@dataclass(frozen=True)
class SketchIndex:
    """An in-memory collection of items with an inverted index of their sketches."""

    item_ids: list[int | None]
    texts: list[bytes]
    threshold: float
    shingle_words: int
    lengths: frozenset[int]
    minima: np.ndarray
    owners: np.ndarray
    needed_hits: np.ndarray
    may_be_minimum: np.ndarray

    @classmethod
    def build(
        cls,
        item_ids: list[int | None],
        texts: list[bytes],
        threshold: float,
        shingle_words: int,
    ) -> "SketchIndex":
        """Sketch the items and build an inverted index sorted by hash."""
        sketches = [Sketch.of(text, threshold, shingle_words) for text in texts]
        lengths = frozenset(
            {shingle_words, *(sketch.sought_length for sketch in sketches)}
        )
        min_hashes = np.concatenate(
            [np.zeros(0, np.uint64), *(sketch.minima for sketch in sketches)]
        )
        item_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), [len(s.minima) for s in sketches]
        )
        needed_hits = np.array([sketch.needed_hits for sketch in sketches])
        order = min_hashes.argsort()
        hash_filter = np.zeros(1 << _FILTER_BITS, bool)
        hash_filter[_low_bits(min_hashes)] = True
        postings = min_hashes[order], item_indices[order], needed_hits, hash_filter
        return cls(item_ids, texts, threshold, shingle_words, lengths, *postings)

    def matches(self, text: bytes) -> Iterator[tuple[int | None, int, int]]:
        """Yield ``(item_id, n_shingles, n_shared)`` for each item contained in the text."""
        words = extract_normalized_words(text)
        candidates = self.candidates(words)
        doc_shingles = build_shingle_set(words, self.lengths) if candidates else set()
        for item_index in candidates:
            *counts, is_match = verify_containment(
                self.texts[item_index], doc_shingles, self.threshold, self.shingle_words
            )
            if is_match:
                yield self.item_ids[item_index], *counts

    def candidates(self, words: Sequence[bytes]) -> list[int]:
        """Return the indices of items with enough sketch hits in ``words``."""
        hashes = hash_document_shingles(words, self.lengths)
        hashes = hashes[self.may_be_minimum[_low_bits(hashes)]]
        if not len(hashes):
            return []
        hashes = np.unique(hashes)
        ranges = zip(
            self.minima.searchsorted(hashes), self.minima.searchsorted(hashes, "right")
        )
        hit_items = np.concatenate([self.owners[start:end] for start, end in ranges])
        item_indices, hit_counts = np.unique(hit_items, return_counts=True)
        return item_indices[hit_counts >= self.needed_hits[item_indices]].tolist()


def _get_matchable_lengths(words: Sequence[bytes], lengths: Set[int]) -> set[int]:
    """Return the requested shingle lengths, capped at the document's word count."""
    return {min(length, len(words)) for length in lengths}


def _max_missing_shingles(n_shingles: int, threshold: float) -> int:
    """Return how many of an item's shingles can be missing while still meeting the threshold."""
    return n_shingles - math.ceil(round(threshold * n_shingles, 9))


def _sketch_length(n_shingles: int, threshold: float) -> int:
    """Return the sketch length for an item's size bucket. Bucket upper bounds are powers of two."""
    bucket_upper_bound = 1 << max(0, n_shingles - 1).bit_length()
    return 2 * _max_missing_shingles(bucket_upper_bound, threshold) + 2


def _low_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << _FILTER_BITS) - 1)).view(np.int64)
