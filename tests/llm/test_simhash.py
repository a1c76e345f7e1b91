"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from ledgerflow.llm import queries, simhash
from ledgerflow.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    starts = range(max(1, len(words) - 3)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def compute_reference_clusters(texts: list[str | None]) -> list[tuple[int, int]]:
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return list(zip(fingerprints, find_connected_components(doc_ids, edges).values()))


def generate_near_duplicate_chain(count: int) -> list[str]:
    words = prose(1, 600).split()
    rng = random.Random(2)
    texts = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


@given(st.text("aBÉ \n\x1c\xa0", max_size=60))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(
        text.encode()
    ) % 2**64 == compute_reference_fingerprint(text)


def test_fingerprint_uses_all_shingles_of_long_text():
    text = "same " * 70_000 + prose(1, 50) * 1_500
    assert simhash.fingerprint(
        text.encode()
    ) % 2**64 == compute_reference_fingerprint(text)


def test_near_duplicates_are_clustered_transitively(spark, as_if_huge):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicate_chain(60),
        *[prose(5, 80)] * 40,
        *EDGE_CASE_TEXTS,
    ]
    clusters_df = simhash.near_duplicate_groups(documents(spark, texts))
    actual = [
        (fp % 2**64, component_id)
        for fp, component_id in collect_by_doc_id(
            clusters_df, "fingerprint", "component_id"
        )
    ]
    assert actual == compute_reference_clusters(texts)
    assert any(
        (a ^ b).bit_count() > 4
        for (a, component_a), (b, component_b) in combinations(actual, 2)
        if component_a == component_b
    )


@pytest.mark.parametrize("part_size", [100, 10_000])
def test_spanning_edges_preserve_dense_components_with_fewer_edges(
    spark, tmp_path, part_size
):
    rng = random.Random(4)
    centres = [0, -1, *[rng.getrandbits(63)] * 6]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        for _ in range(150)
    ]
    fingerprints = {
        centre ^ mask ^ rng.choice(flip_masks[:9])
        for centre in centres
        for mask in flip_masks
    }
    fingerprints_df = materialize(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    )

    spanning_edges = simhash.find_spanning_edges(
        fingerprints_df, 4, str(tmp_path), part_size
    ).collect()
    all_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    assert find_connected_components(
        fingerprints, spanning_edges
    ) == find_connected_components(fingerprints, all_edges)
    assert len(set(spanning_edges)) < len(all_edges)


def test_skips_tiles_when_popcount_gap_exceeds_radius():
    low_popcount = np.zeros(simhash.TILE_SIZE, np.uint64)
    high_popcount = np.full(simhash.TILE_SIZE, 31, np.uint64)
    fingerprints = np.concatenate((low_popcount, high_popcount))
    assert (
        len(list(simhash.find_pairs_within_radius(fingerprints, fingerprints, 4))) == 2
    )
    assert (
        len(list(simhash.find_pairs_within_radius(fingerprints, fingerprints, 5))) == 4
    )


@pytest.mark.parametrize("count", [0, 10**6, 10**8, 10**10, 10**11, 10**12])
@given(st.sets(st.integers(0, 63), max_size=4))
def test_fingerprints_within_radius_share_bucket_at_any_corpus_size(
    count, differing_bits
):
    diff_mask = sum(1 << bit for bit in differing_bits)
    assert any(mask & diff_mask == 0 for mask in simhash._bucket_masks(count, 4))


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    texts = [text_a, text_a, text_a, text_b, text_b, text_c, text_c, None, ""]
    docs_df = documents(spark, texts, ids=[7, 7, 9, 7, None, None, None, 4, 3])
    actual = collect_by_doc_id(simhash.drop_near_duplicates(docs_df), "doc_id", "text")
    assert len(actual) == 4 and set(actual) == {
        (None, text_c),
        (3, ""),
        (7, text_a),
        (7, text_b),
    }


def test_simhash_query_matches_reference(spark, small_dir):
    texts = collect_by_doc_id(queries.read_table(spark, small_dir, "documents"), "text")
    actual = collect_by_doc_id(
        queries.simhash_near_dedup(spark, small_dir), "fingerprint", "component_id"
    )
    assert actual == [
        (f"{fp:016x}", component_id)
        for fp, component_id in compute_reference_clusters(texts)
    ]
