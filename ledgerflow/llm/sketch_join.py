"""Join-based MinHash containment search for benchmarks that are too large to broadcast.

The first pass reduces each document to the hashes that may appear in a sketch, and joins them with
the sketches to find candidates. The second pass fetches only the candidate texts to verify them.
Texts are keyed by digest, so duplicates are joined and verified once.
"""

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    monotonically_increasing_id,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    unhex,
)

from ledgerflow.llm.batches import map_texts
from ledgerflow.llm.item_sketches import (
    Sketch,
    hash_document_shingles,
    build_shingle_set,
    extract_normalized_words,
    verify_containment,
)
from ledgerflow.llm.rows import store, to_utf8_bytes
from ledgerflow.operators.joins import (
    MAX_FILTER_WORDS,
    lookup_join,
    bloom_filter_by_key,
    many_to_many_join,
)
from ledgerflow.workspace import scratch_folder


def join_items(
    texts: DataFrame, items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Left join each row to the benchmark items that its ``text`` contains.

    Adds ``item_id``, ``n_shingles`` and ``n_shared``, which are null for unmatched rows.
    """
    keyed_texts = texts.withColumn("digest", unhex(sha2(to_utf8_bytes("text"), 256)))
    contents = keyed_texts.select("digest", "text")
    with scratch_folder(texts.sparkSession) as scratch:
        items = store(_build_sketches(items, threshold, shingle_words), scratch)
        shingle_lengths = frozenset(
            {shingle_words, *items.agg(collect_set("sought_length")).first()[0]}
        )
        filtered_hashes = store(
            _apply_bitmap_filter(
                contents, _build_bitmap_filter(items), shingle_lengths
            ),
            scratch,
        )
        candidates = store(_find_candidates(filtered_hashes, items, scratch), scratch)
        candidate_texts = bloom_filter_by_key(
            contents, candidates, "digest"
        ).dropDuplicates(["digest"])
        pairs = lookup_join(candidates, store(candidate_texts, scratch), "digest")
        matches = store(
            _verify_candidates(pairs, threshold, shingle_words, shingle_lengths)
        )
    return lookup_join(keyed_texts, matches, "digest", "left").drop("digest")


def select_rarest_hashes(items: DataFrame, doc_frequencies: DataFrame) -> DataFrame:
    """Select the ``item``, ``hash`` pairs to probe for candidates, using prefix filtering.

    ``doc_frequencies`` is a materialized table of the document ``count`` per ``hash``. A document
    matching ``needed_hits`` minima must match one outside the ``needed_hits - 1`` most frequent, so
    those are dropped. This stops boilerplate shared by many items and documents from creating pairs.
    """
    postings = items.select("item", "needed_hits", explode("minima").alias("hash"))
    # Each collected list is bounded by the sketch size.
    by_frequency_desc = sort_array(collect_list(struct("count", "hash")), asc=False)
    item_hashes = lookup_join(postings, doc_frequencies, "hash").groupBy(
        "item", "needed_hits"
    )
    item_hashes = item_hashes.agg(by_frequency_desc["hash"].alias("held"))
    rarest_hashes = F.slice("held", col("needed_hits"), size("held"))
    return item_hashes.select("item", explode(rarest_hashes).alias("hash"))


def _build_sketches(
    items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    def sketch_batch(batch: list[bytes]) -> list[tuple]:
        sketches = (Sketch.of(text, threshold, shingle_words) for text in batch)
        return [(minima.view(np.int64), *counts) for minima, *counts in sketches]

    schema = "minima array<long>, needed_hits int, sought_length int"
    item_sketches = map_texts(items, "text", sketch_batch, schema).withColumnRenamed(
        "text", "item_text"
    )
    return item_sketches.withColumn("item", monotonically_increasing_id())


def _build_bitmap_filter(items: DataFrame) -> np.ndarray:
    """Build a bitmap of all sketch minima, capped at ``MAX_FILTER_WORDS`` 64-bit words.

    The false positive rate rises as the bitmap fills up.
    """
    num_postings = items.agg(F.sum(size("minima"))).first()[0] or 0
    bitmap = np.zeros(min(num_postings + 1, MAX_FILTER_WORDS), np.int64)
    bitmap_words = (
        items.select(explode("minima").alias("hash"))
        .groupBy((shiftrightunsigned("hash", 6) % len(bitmap)).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _apply_bitmap_filter(
    contents: DataFrame, bitmap: np.ndarray, shingle_lengths: frozenset[int]
) -> DataFrame:
    """Return the ``hashes`` that pass the bitmap filter, for each ``digest`` with at least one."""
    broadcast_bitmap = contents.sparkSession.sparkContext.broadcast(bitmap)

    def filter_hashes(text: bytes) -> np.ndarray:
        hashes = hash_document_shingles(extract_normalized_words(text), shingle_lengths)
        bitmap_words = broadcast_bitmap.value
        is_set = bitmap_words[(hashes >> 6) % len(bitmap_words)] >> (hashes & 63) & 1
        return np.unique(hashes[is_set == 1]).view(np.int64)

    def filter_batch(batch: list[bytes]) -> list[tuple]:
        return [(filter_hashes(text),) for text in batch]

    filtered_hashes = map_texts(
        contents, "text", filter_batch, "hashes array<long>"
    ).drop("text")
    return filtered_hashes.filter(size("hashes") > 0).dropDuplicates(["digest"])


def _find_candidates(
    filtered_hashes: DataFrame, items: DataFrame, scratch: str
) -> DataFrame:
    """Return the ``digest`` and item pairs that share at least ``needed_hits`` sketch minima."""
    doc_postings = filtered_hashes.select("digest", explode("hashes").alias("hash"))
    doc_frequencies = store(doc_postings.groupBy("hash").count(), scratch)
    probes = store(select_rarest_hashes(items, doc_frequencies), scratch)
    pairs = store(
        many_to_many_join(doc_postings, probes, ["hash"])
        .select("digest", "item")
        .distinct(),
        scratch,
    )
    enriched_pairs = lookup_join(
        lookup_join(pairs, items, "item"), filtered_hashes, "digest", keys_from=pairs
    )
    num_hits = size(array_intersect("hashes", "minima"))
    return enriched_pairs.filter(num_hits >= col("needed_hits")).select(
        "digest", "item_id", "item_text"
    )


def _verify_candidates(
    pairs: DataFrame,
    threshold: float,
    shingle_words: int,
    shingle_lengths: frozenset[int],
) -> DataFrame:
    def verify_batch(texts: list[bytes], items: list[bytes]) -> list[tuple]:
        get_shingles = lru_cache(maxsize=1)(
            lambda text: build_shingle_set(
                extract_normalized_words(text), shingle_lengths
            )
        )
        return [
            verify_containment(item, get_shingles(doc), threshold, shingle_words)
            for doc, item in zip(texts, items)
        ]

    schema = "n_shingles int, n_shared int, is_enough boolean"
    overlaps = map_texts(pairs, "text", verify_batch, schema, also=["item_text"])
    return overlaps.filter("is_enough").select(
        "digest", "item_id", "n_shingles", "n_shared"
    )
