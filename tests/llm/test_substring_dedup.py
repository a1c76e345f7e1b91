"""Test suffix arrays against a naive sort, and deduplication against brute-force window counts."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import queries, substring_dedup
from ledgerflow.llm.substring_dedup import remove_repeated_substrings
from ledgerflow.llm.suffix_array import compute_permuted_lcp, suffix_array
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose


def compute_reference_dedup(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window] for text in encoded for i in range(len(text) - window + 1)
    )
    results = []
    for text in encoded:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], deduplicated))
    return results


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 6),
    st.lists(st.integers(1, 300)),
)
def test_suffix_array_and_lcp_match_reference(pattern, repeats, tail):
    symbols = [*pattern * repeats, *tail, 0]
    text = np.array(symbols, np.uint16)
    suffix_order = suffix_array(text)
    assert suffix_order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    predecessors, lcp = compute_permuted_lcp(text, suffix_order)
    for prev_start, start in zip(suffix_order, suffix_order[1:]):
        assert predecessors[start] == prev_start
        assert lcp[start] == len(
            os.path.commonprefix([symbols[prev_start:], symbols[start:]])
        )


def test_removes_only_duplicates_of_at_least_window_length(spark):
    long_enough, too_short = (
        "".join(random.Random(n).choices("abcdefg", k=n)) for n in (200, 199)
    )
    texts = [f"1{long_enough}2", f"3{long_enough}", f"4{too_short}5", f"6{too_short}7"]
    texts += [long_enough[:100], long_enough[100:], "z" * 200, "y" * 201]
    actual = collect_by_doc_id(
        remove_repeated_substrings(documents(spark, texts)), "kept"
    )
    assert actual == [b"12", b"3", *(text.encode() for text in texts[2:7]), b""]


def test_edge_case_and_long_texts_match_reference(spark):
    passage = prose(0, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 150 + "è",
        "ê" + "é" * 99 + "ë",
        prose(1, 50_000) + passage,
    ]
    texts += [
        passage + prose(2, 40) + passage,
        texts[-1][249_000:252_000],
        prose(3, 45) * 3,
    ]
    actual = collect_by_doc_id(
        remove_repeated_substrings(documents(spark, texts)), "spans", "kept"
    )
    assert actual == compute_reference_dedup(texts, 200)


@pytest.mark.parametrize("window", [1, 12, 25])
def test_binary_alphabet_texts_match_reference(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [4, 1], k=rng.randrange(120))) for _ in range(80)
    ]
    actual = collect_by_doc_id(
        remove_repeated_substrings(documents(spark, texts), window), "spans", "kept"
    )
    assert actual == compute_reference_dedup(texts, window)


def test_line_shared_by_all_documents_is_split_across_shards(spark, as_if_huge):
    shared_line = prose(9, 40)[:185]
    texts = [
        prose(i % 90, 30) + shared_line + prose(i % 70 + 100, 30) for i in range(150)
    ]
    repeats_patch = mock.patch.object(
        substring_dedup, "_repeats", wraps=substring_dedup._repeats
    )
    with repeats_patch as repeats_spy:
        deduplicated_df = remove_repeated_substrings(
            documents(spark, texts), shard_bytes=4_000
        )
    assert collect_by_doc_id(
        deduplicated_df, "spans", "kept"
    ) == compute_reference_dedup(texts, 200)
    assert repeats_spy.call_count > 2


def test_removes_repeated_text_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (prose(seed, 60) for seed in range(3))
    docs_df = documents(
        spark, [text_a, text_a, text_b, text_c, text_c], ids=[1, 1, 1, None, None]
    )
    actual = Counter(
        collect_by_doc_id(remove_repeated_substrings(docs_df), "doc_id", "kept")
    )
    assert actual == {(1, b""): 2, (1, text_b.encode()): 1, (None, b""): 2}


def test_duplicate_row_is_sharded_once_and_only_if_near_duplicate_exists(
    spark, as_if_huge
):
    def count_shard_rows(texts: list[str]) -> int:
        counts = []
        original_search = substring_dedup._search_shards

        def count_and_search(segments_df, *args):
            counts.append(segments_df.count())
            return original_search(segments_df, *args)

        with mock.patch.object(substring_dedup, "_search_shards", count_and_search):
            deduplicated_df = remove_repeated_substrings(
                documents(spark, texts, ids=[7] * len(texts))
            )
        assert Counter(collect_by_doc_id(deduplicated_df, "kept")) == Counter(
            expected for _, expected in compute_reference_dedup(texts, 200)
        )
        return sum(counts)

    text = prose(1, 200)
    near_duplicate = f"{text[:600]}#{text[600:]}"
    assert (
        count_shard_rows([text] * 500 + [near_duplicate])
        == count_shard_rows([text] * 2 + [near_duplicate])
        > 0
    )
    assert count_shard_rows([text] * 500) == 0


def test_suffix_array_dedup_query_matches_reference(spark, small_dir):
    texts = collect_by_doc_id(queries.read_table(spark, small_dir, "documents"), "text")
    sizes = [len(text.encode()) for text in texts]
    expected = [
        (
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for size, (spans, deduplicated) in zip(
            sizes, compute_reference_dedup(texts, 200)
        )
    ]
    result_df = queries.suffix_array_dedup(spark, small_dir)
    assert (
        collect_by_doc_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
