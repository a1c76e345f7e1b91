"""Near-duplicate detection with SimHash and an exact, tiled Hamming distance search.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Fingerprints are
bucketed so that any two within the Hamming radius share a bucket (Manku, Jain and Das Sarma, 2007).
Each bucket is sorted by popcount and split into tiles. Tile pairs are compared with XOR and
popcount, and skipped if their popcounts already differ by more than the radius.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledgerflow.graph.rings import connected_components
from ledgerflow.llm.batches import map_groups, map_texts, find_run_boundaries
from ledgerflow.llm.rows import KEY_COLUMNS, column, fetch_rows, row_key, store
from ledgerflow.llm.words import shingles
from ledgerflow.operators.joins import lookup_join
from ledgerflow.workspace import scratch_folder

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 256

_BITS = 64
_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15

# Comparing a fingerprint with this many others costs about as much as shuffling it twice more.
_DEFAULT_BUCKET_LIMIT = 16 * TILE_SIZE


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, 64-bit ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints are connected when they differ in at most ``max_distance`` bits. A null or blank
    text has fingerprint zero and is matched like any other. Duplicate rows are preserved, and
    sharing an id does not connect rows. ``component_id`` is null only if every id in the group is
    null. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    grouped = lookup_join(
        fingerprints, _find_representatives(fingerprints, max_distance), "fingerprint"
    )
    return grouped.select(
        col("id").alias(id_col), "fingerprint", col("leader.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns.

    The row with the smallest id is kept, nulls last. Ties are broken deterministically by hash.
    """
    representatives = _find_representatives(
        _compute_fingerprints(docs, shingle_words, id_col, text_col), max_distance
    )
    retained_keys = (
        representatives.filter("fingerprint = leader.fingerprint")
        .select("leader.*")
        .select(*KEY_COLUMNS)
    )
    return fetch_rows(docs, retained_keys, id_col, text_col)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the text's shingle hashes."""
    joined_shingles = map(b" ".join, shingles(text.lower().split(), shingle_words))
    hashes = map(xxhash.xxh64_intdigest, joined_shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_hashes = 0
    while len(batch := np.fromiter(islice(hashes, _VOTE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, dtype=np.uint16)
        )
        num_hashes += len(batch)
    return int(np.packbits(2 * bit_counts > num_hashes).view(np.int64)[0])


def find_spanning_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    scratch: str,
    part_size: int = 32 * TILE_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning the near-duplicate groups of materialized fingerprints.

    A skewed bucket with more than ``part_size`` fingerprints is split into parts. Each pair of
    parts forms a *cell* that any task can process. A cell emits only a spanning forest rather than
    every matching pair.
    """
    num_fingerprints = distinct_fingerprints.count()
    masks = _bucket_masks(num_fingerprints, max_distance)
    # Combine sparse buckets until they fill about half a tile.
    num_buckets = max(1, 2 * num_fingerprints // TILE_SIZE)
    buckets = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(num_buckets))
        + table_idx * num_buckets
        for table_idx, mask in enumerate(masks)
    ]
    bucketed = distinct_fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    part_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / part_size).alias("parts")
    )
    bucketed = lookup_join(
        bucketed, store(part_counts.filter("parts > 1"), scratch), "bucket", "left"
    )

    num_parts = coalesce("parts", lit(1))
    part = pmod(F.hash("fingerprint"), num_parts)
    other_part = col("other")
    cells = bucketed.withColumn(
        "other", explode(sequence(lit(0), num_parts - 1))
    ).select(
        xxhash64("bucket", least(part, other_part), greatest(part, other_part)).alias(
            "cell"
        ),
        "fingerprint",
        (part <= other_part).alias("is_left"),
        (part >= other_part).alias("is_right"),
    )
    return map_groups(
        cells,
        "cell",
        partial(_build_spanning_forests, radius=max_distance),
        "a long, b long",
    )


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fingerprint pairs within Hamming distance ``radius``, tile by tile.

    Both arrays must be unsigned and sorted by popcount.
    """
    left_popcounts, right_popcounts = (
        np.bitwise_count(side).astype(int) for side in (left, right)
    )
    for left_start in range(0, len(left), TILE_SIZE):
        tile = left[left_start : left_start + TILE_SIZE, None]
        popcounts = left_popcounts[left_start : left_start + TILE_SIZE]
        low, high = right_popcounts.searchsorted(
            (popcounts[0] - radius, popcounts[-1] + radius + 1)
        )
        for right_start in range(low, high, TILE_SIZE):
            is_match = (
                np.bitwise_count(
                    tile ^ right[right_start : min(right_start + TILE_SIZE, high)]
                )
                <= radius
            )
            rows, columns = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            yield rows + left_start, columns + right_start


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    def fingerprint_batch(batch: list[bytes]) -> list[tuple]:
        return [(fingerprint(text, shingle_words),) for text in batch]

    texts = docs.select(
        column(id_col).alias("id"),
        *row_key(id_col, text_col),
        column(text_col).alias("text"),
    )
    return store(
        map_texts(texts, "text", fingerprint_batch, "fingerprint long").drop("text")
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the first row of its group in id order."""
    sort_key = struct(isnull("id").alias("lacks_id"), "id", *KEY_COLUMNS, "fingerprint")
    with scratch_folder(fingerprints.sparkSession) as scratch:
        distinct_fingerprints = store(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader")),
            scratch,
        )
        components = connected_components(
            find_spanning_edges(distinct_fingerprints, max_distance, scratch)
        )
        components = components.select(col("node").alias("fingerprint"), "label")
        members = store(distinct_fingerprints.join(components, "fingerprint"), scratch)
        representatives = store(
            members.groupBy("label").agg(F.min("leader").alias("leader")), scratch
        )
        assignments = lookup_join(
            members.drop("leader"), representatives, "label"
        ).drop("label")
        return store(
            distinct_fingerprints.join(
                components, "fingerprint", "left_anti"
            ).unionByName(assignments)
        )


def _bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    With ``radius + k`` bit blocks, at least ``k`` must match exactly. A larger ``k`` needs more
    masks but produces smaller buckets, so it grows with ``num_fingerprints``.
    """
    if not 0 <= radius < 16:
        raise ValueError("The bit distance must be from 0 to 15")
    required_bits = math.log2(max(1, num_fingerprints / _DEFAULT_BUCKET_LIMIT))
    blocks_per_mask = next(
        (k for k in (1, 2, 3) if _BITS * k / (radius + k) >= required_bits), 4
    )
    boundaries = [
        _BITS * block // (radius + blocks_per_mask)
        for block in range(radius + blocks_per_mask + 1)
    ]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = [sum(subset) for subset in combinations(block_masks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_spanning_forests(cells: pa.Table, radius: int) -> pa.Table:
    """Return edges from each component's root to its other fingerprints, within each cell."""
    cell_ids = cells["cell"].to_numpy()
    fingerprints = cells["fingerprint"].to_numpy().view(np.uint64)
    order = np.lexsort((fingerprints, np.bitwise_count(fingerprints), cell_ids))
    fingerprints = fingerprints[order]
    is_left, is_right = (
        cells[side].to_numpy()[order] for side in ("is_left", "is_right")
    )

    root_fingerprints = fingerprints.copy()
    for start, end in pairwise(find_run_boundaries(cell_ids).tolist()):
        members = fingerprints[start:end]
        roots = np.arange(end - start)
        left = np.flatnonzero(is_left[start:end])
        right = np.flatnonzero(is_right[start:end])
        for rows, columns in find_pairs_within_radius(
            members[left], members[right], radius
        ):
            _union_pairs(roots, left[rows], right[columns])
        root_fingerprints[start:end] = members[roots]
    is_child = root_fingerprints != fingerprints
    return pa.table(
        {
            "a": root_fingerprints[is_child].view(np.int64),
            "b": fingerprints[is_child].view(np.int64),
        }
    )


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Run vectorized union-find, updating ``roots`` in place so that each pair shares a root."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
