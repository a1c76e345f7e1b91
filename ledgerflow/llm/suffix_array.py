"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) in NumPy.

A text is an array of non-negative integers terminated by a unique 0 sentinel. A suffix is S-type if
it is smaller than the next suffix and L-type if it is larger. LMS stands for leftmost S-type.
"""

import numpy as np

_EMPTY = -1
_EMPTY_BYTES = np.int64(_EMPTY).tobytes()


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the text's suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate(([False], is_s_type[1:] & ~is_s_type[:-1]))
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from LMS positions sorted by their first symbol sorts the LMS substrings.
    initial_order = _induced_sort(
        text, is_s_type, lms_positions[text[lms_positions].argsort(kind="stable")]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    del initial_order
    reduced_text = _rank_lms_substrings(text, lms_positions, lms_order)
    if int(reduced_text.max()) + 1 < len(reduced_text):
        lms_order = suffix_array(reduced_text)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def compute_permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``suffixes`` and their longest common prefix (LCP) length.

    Both arrays are indexed by text position. When a suffix and its predecessor follow the same
    symbol, the LCP is one less than at the previous position, so only the remaining (irreducible)
    positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    irreducible = np.flatnonzero((np.roll(text, 1) != text[predecessors - 1])[:-1])
    # The position at which a common prefix ends never decreases along the text.
    positions = np.arange(len(text))
    prefix_ends = positions.copy()
    prefix_ends[irreducible] += _compute_lcp_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return predecessors, np.maximum.accumulate(prefix_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes its last position's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring, in text order. Equal substrings share a rank."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order]
    is_new_rank = np.ones(len(lms_order), bool)
    pairs = np.flatnonzero(lengths[1:] == lengths[:-1])
    a = starts[pairs]
    b = starts[pairs + 1]
    offsets = lengths[pairs]
    while len(pairs):
        is_equal = text[a + offsets] == text[b + offsets]
        is_new_rank[pairs[is_equal & (offsets == 0)] + 1] = False
        active = np.flatnonzero(is_equal & (offsets > 0))
        pairs = pairs[active]
        a = a[active]
        b = b[active]
        offsets = offsets[active] - 1
    ranks = np.cumsum(is_new_rank) - 1
    reduced_text = np.empty(len(lms_order), np.min_scalar_type(ranks[-1]))
    reduced_text[lms_order] = ranks
    return reduced_text


def _compute_lcp_lengths(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes starting at ``a`` and ``b``."""
    lengths = np.zeros(len(a), np.int64)
    pairs = np.arange(len(a))
    offset = 0
    while len(pairs):
        shifted_text = text[offset:]
        active = np.flatnonzero(shifted_text[a] == shifted_text[b])
        pairs = pairs[active]
        a = a[active]
        b = b[active]
        offset = offset + 1
        lengths[pairs] = offset
    return lengths


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from ``sorted_lms``, then of S-type from L-type."""
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    s_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    # Each symbol's bucket holds its L-type suffixes, followed by its S-type suffixes.
    region_sizes = np.column_stack((bucket_sizes - s_counts, s_counts)).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(bucket_sizes)), region_sizes)

    # Position 0 has no predecessor, so it is a safe placeholder for slots the first pass skips.
    suffixes = np.where(is_l_slot, _EMPTY, 0)
    symbols = text[sorted_lms]
    cumulative_lms_counts = np.cumsum(np.bincount(symbols, minlength=len(bucket_sizes)))
    suffixes[
        (bucket_ends - cumulative_lms_counts)[symbols] + np.arange(len(sorted_lms))
    ] = sorted_lms
    suffixes = _run_induction_pass(
        text, suffixes, ~is_s_type, bucket_ends - bucket_sizes
    )

    suffixes = np.where(is_l_slot, suffixes, _EMPTY)
    suffixes[0] = len(text) - 1
    return _run_induction_pass(
        text, suffixes[::-1], is_s_type, len(text) - bucket_ends
    )[::-1]


def _run_induction_pass(
    text: np.ndarray,
    suffixes: np.ndarray,
    is_target_type: np.ndarray,
    bucket_heads: np.ndarray,
) -> np.ndarray:
    """For each ``i`` in ``suffixes``, append suffix ``i - 1`` to its bucket if of the target type.

    All entries before the first empty slot are final, so they are processed in one vectorized step.
    """
    buffer = bytearray(suffixes.tobytes())
    suffixes = np.frombuffer(buffer, np.int64)
    follows_target_type = np.concatenate(([False], is_target_type[:-1]))
    start = 0
    while start < len(suffixes):
        empty_offset = buffer.find(_EMPTY_BYTES, start * suffixes.itemsize)
        end = len(suffixes) if empty_offset < 0 else empty_offset // suffixes.itemsize
        block = suffixes[start:end]
        induced = block.compress(follows_target_type.take(block)) - 1
        induced = induced.take(text.take(induced).argsort(kind="stable"))
        symbols = text.take(induced).astype(np.int64)
        slots = (
            bucket_heads.take(symbols)
            + np.arange(len(induced))
            - symbols.searchsorted(symbols)
        )
        suffixes[slots] = induced
        np.add.at(bucket_heads, symbols, 1)
        start = end
    return suffixes
