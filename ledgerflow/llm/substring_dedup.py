"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is any ``min_bytes`` consecutive bytes of a text, and its *anchor* (minimizer) is the
minimum hash of the shorter n-grams inside it. Equal windows have equal anchors, so sharding by
anchor sends all occurrences of a window to the same suffix array. Consecutive windows with the same
anchor are grouped into a *segment*.

Three steps keep shards small without missing any repeats. Segments whose anchor occurs only once
are filtered out. Duplicate segments are sent to a shard once, and only if a unique segment shares
their anchor. Segments of a skewed anchor that exceeds one shard are processed recursively as a
separate corpus, with longer n-grams.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    ifnull,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from ledgerflow.llm.batches import map_groups, map_texts, find_run_boundaries
from ledgerflow.llm.rows import (
    KEY_COLUMNS,
    column,
    columns_except,
    row_key,
    store,
    to_utf8_bytes,
)
from ledgerflow.llm.suffix_array import compute_permuted_lcp, suffix_array
from ledgerflow.llm.words import window_hashes
from ledgerflow.operators.joins import lookup_join
from ledgerflow.workspace import scratch_folder

MIN_BYTES = 200
SHARD_BYTES = 1 << 20

# N-gram length per recursion level, as a fraction of the window size. At the last level, each
# segment is a single window.
_GRAM_SHARES = (0.32, 0.7, 0.92, 1.0)
_WINDOWS_AT_ONCE = 1 << 18

_SEGMENT = ["anchor", "digest"]
_SEGMENTS = "segments array<struct<anchor long, digest long, start int, end int, sightings int>>"
_REPEATS = "anchor long, digest long, repeat_start long, repeat_end long"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes`` bytes.

    Returns each row's id, ``n_bytes``, the removed byte ``spans`` and the ``kept`` bytes.

    A byte is removed if a window covering it also occurs elsewhere, in the same text or another.
    All occurrences are removed, including the first. Spans are maximal, end-exclusive and may split
    a UTF-8 character, which is why ``kept`` is binary. Null texts are treated as empty, and texts
    shorter than a window are unchanged. Duplicate rows count as repeats of each other and are all
    returned. Ids may be null or duplicated, and other columns are ignored.
    """
    texts = docs.select(
        column(id_col).alias("id"),
        *row_key(id_col, text_col),
        to_utf8_bytes(text_col).alias("text")
    )
    grams = sorted({max(1, round(fraction * min_bytes)) for fraction in _GRAM_SHARES})
    with scratch_folder(docs.sparkSession) as scratch:
        repeats = store(
            _repeats(texts.drop("id"), min_bytes, grams, shard_bytes, scratch)
        )
    texts_with_spans = lookup_join(texts, repeats, KEY_COLUMNS, "left").withColumn(
        "spans", ifnull("spans", array())
    )
    offset_cols = ["spans.start", "spans.end"]
    deduplicated = map_texts(
        texts_with_spans,
        "text",
        _remove_ranges,
        "n_bytes long, kept binary",
        also=offset_cols,
    )
    return deduplicated.select(col("id").alias(id_col), "n_bytes", "spans", "kept")


def _repeats(
    texts: DataFrame, window: int, grams: Sequence[int], shard_bytes: int, scratch: str
) -> DataFrame:
    """Return the maximal ``spans`` covered by repeated windows, for each row key that has any."""
    occurrences = _find_shared_segments(texts, window, grams[0], scratch)
    distinct_segments = store(_deduplicate_segments(occurrences), scratch)
    size = col("end") - col("start")
    is_skewed = col("load") > shard_bytes
    all_duplicated = bool_and(col("copies") > 1).alias("all_copied")
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.sum(size).alias("load"), all_duplicated
    )
    candidate_anchors = store(
        anchor_stats.filter("NOT all_copied").drop("all_copied"), scratch
    )
    segments = store(
        _with_segment_text(
            lookup_join(distinct_segments, candidate_anchors, "anchor"), texts
        ),
        scratch,
    )

    if len(grams) == 1 or candidate_anchors.filter(is_skewed).isEmpty():
        repeats = _search_shards(segments, window, shard_bytes)
    else:
        # Emit duplicated segments twice so the recursive call still sees them as repeats.
        explode_duplicates = explode(sequence(lit(1), least("copies", lit(2))))
        skewed_corpus = segments.filter(is_skewed).select(
            *_SEGMENT, "text", explode_duplicates
        )
        skewed_corpus = store(
            skewed_corpus.select(*_SEGMENT, "text").toDF(*KEY_COLUMNS, "text"), scratch
        )
        skewed_repeats = store(
            _repeats(skewed_corpus, window, grams[1:], shard_bytes, scratch), scratch
        )
        repeats = _search_shards(segments.filter(~is_skewed), window, shard_bytes)
        repeats = repeats.union(skewed_repeats.select(*KEY_COLUMNS, inline("spans")))
    repeats = repeats.union(
        distinct_segments.filter("copies > 1").select(*_SEGMENT, lit(0), size)
    )

    repeat_occurrences = lookup_join(occurrences, store(repeats, scratch), _SEGMENT)
    absolute_range = expr(
        "struct(start + repeat_start AS start, start + repeat_end AS end)"
    )
    # The collected set is bounded: a text has fewer distinct ranges than bytes.
    ranges = repeat_occurrences.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_set(absolute_range)).alias("ranges")
    )
    return ranges.select(*KEY_COLUMNS, _merge_ranges(col("ranges")).alias("spans"))


def _find_shared_segments(
    texts: DataFrame, window: int, gram_size: int, scratch: str
) -> DataFrame:
    """Return the keys and offsets (no text) of segments whose anchor occurs more than once."""

    def segment_batch(batch: list[bytes]) -> list[tuple]:
        return [(list(_iter_segments(text, window, gram_size)),) for text in batch]

    with scratch_folder(texts.sparkSession) as temp_dir:
        segments = map_texts(texts, "text", segment_batch, _SEGMENTS).select(
            *KEY_COLUMNS, inline("segments")
        )
        segments = store(segments, temp_dir)
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum("sightings").alias("sightings")
        )
        shared_anchors = store(
            anchor_counts.filter("sightings > 1").select("anchor"), temp_dir
        )
        return store(
            lookup_join(segments.drop("sightings"), shared_anchors, "anchor"), scratch
        )


def _deduplicate_segments(occurrences: DataFrame) -> DataFrame:
    """Return one row per segment, with its occurrence count (``copies``) and first location."""
    first_occurrence = F.min(struct(*KEY_COLUMNS, "start", "end")).alias("first")
    segment_counts = occurrences.groupBy(*_SEGMENT).agg(
        count("*").alias("copies"), first_occurrence
    )
    return segment_counts.select(*_SEGMENT, "copies", "first.*")


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment's ``text`` from its source row and drop the source key columns."""
    segment_struct = struct(*columns_except(segments, KEY_COLUMNS))
    segments_by_doc = segments.groupBy(*KEY_COLUMNS).agg(
        collect_list(segment_struct).alias("wanted")
    )
    sources = texts.dropDuplicates(KEY_COLUMNS).join(segments_by_doc, KEY_COLUMNS)
    offset_cols = ["wanted.start", "wanted.end"]
    extracted = map_texts(
        sources, "text", _extract_ranges, "text array<binary>", also=offset_cols
    )
    return extracted.select(inline(arrays_zip("wanted", "text"))).select(
        "wanted.*", "text"
    )


def _search_shards(segments: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    projected = segments.select(*_SEGMENT, "copies", "text")
    search_shard = partial(_find_repeats_in_shard, window=window)
    return map_groups(projected, "anchor", search_shard, _REPEATS, shard_bytes)


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return ifnull(left["end"] < right["start"], lit(True))

    opening_ranges = F.filter(ranges, lambda span, i: has_gap(get(ranges, i - 1), span))
    closing_ranges = F.filter(ranges, lambda span, i: has_gap(span, get(ranges, i + 1)))
    return arrays_zip(
        opening_ranges["start"].alias("start"), closing_ranges["end"].alias("end")
    )


def _iter_segments(
    text: bytes, window: int, gram_size: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the anchor, digest, start, end and anchor occurrence count of each segment.

    The count (``sightings``) is 2 if a window may repeat within the segment, and 1 otherwise.
    """
    grams_per_window = window - gram_size + 1
    for offset in range(0, len(text) - window + 1, _WINDOWS_AT_ONCE):
        block = np.frombuffer(
            text[offset : offset + _WINDOWS_AT_ONCE + window - 1], np.uint8
        )
        anchors = _sliding_minimum(
            window_hashes(block, gram_size).view(np.int64), grams_per_window
        )
        boundaries = find_run_boundaries(anchors)
        runs = pairwise((boundaries + offset).tolist())
        for anchor, (run_start, run_end) in zip(
            anchors[boundaries[:-1]].tolist(), runs
        ):
            for start in range(run_start, run_end, grams_per_window):
                last_start = min(start + grams_per_window, run_end) - 1
                segment = text[start : last_start + window]
                # Two windows in a segment can be equal only if the bytes all its windows share recur.
                overlap = segment[last_start - start : window]
                may_repeat = segment.find(overlap, last_start - start + 1) >= 0
                digest = xxhash.xxh3_64_intdigest(segment) - (1 << 63)
                yield anchor, digest, start, last_start + window, 1 + may_repeat


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        shift = min(width, window_size - width)
        values = np.minimum(values[:-shift], values[shift:])
        width = width + shift
    return values


def _find_repeats_in_shard(segments: pa.Table, window: int) -> pa.Table:
    """Build a suffix array over the shard and return repeated ranges in segments that occur once."""
    segment_texts = segments["text"].to_pylist()
    sizes = np.array([len(segment) + 1 for segment in segment_texts])
    separators = np.cumsum(sizes) - 1
    # Shift byte values by 2 to reserve 0 for the end sentinel and 1 for the segment separator.
    text = (
        np.frombuffer(b"\0".join([*segment_texts, b"\0"]), np.uint8).astype(np.uint16)
        + 2
    )
    text[separators], text[-1] = 1, 0
    predecessors, plcp = compute_permuted_lcp(text, suffix_array(text))

    is_window_start = np.repeat(separators, sizes) - np.arange(len(text) - 1) >= window
    match_positions = np.flatnonzero(is_window_start & (plcp[:-1] >= window))
    is_repeat = np.zeros_like(is_window_start)
    is_repeat[match_positions] = is_repeat[predecessors[match_positions]] = True
    is_repeat &= np.repeat(segments["copies"].to_numpy() == 1, sizes)

    starts, ends = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    segment_indices = separators.searchsorted(starts)
    segment_offsets = (separators + 1 - sizes)[segment_indices]
    repeats = segments.select(_SEGMENT).take(segment_indices)
    repeats = repeats.append_column("repeat_start", pa.array(starts - segment_offsets))
    return repeats.append_column(
        "repeat_end", pa.array(ends - segment_offsets + window - 1)
    )


def _extract_ranges(
    texts: list[bytes], starts: list[list[int]], ends: list[list[int]]
) -> list[tuple]:
    """Return the substrings of each text at the given byte ranges."""
    return [
        ([text[start:end] for start, end in zip(*bounds)],)
        for text, *bounds in zip(texts, starts, ends)
    ]


def _remove_ranges(
    texts: list[bytes], starts: list[list[int]], ends: list[list[int]]
) -> list[tuple]:
    """Return each text's original length and the bytes left after removing its sorted ranges."""
    return [
        (
            len(text),
            b"".join(
                text[start:end]
                for start, end in zip([0, *span_ends], [*span_starts, None])
            ),
        )
        for text, span_starts, span_ends in zip(texts, starts, ends)
    ]
