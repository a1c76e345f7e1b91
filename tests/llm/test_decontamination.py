"""Test the containment search against a brute-force comparison of all document-item pairs."""

import random
import re

import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.decontamination import drop_contaminated, find_contamination
from ledgerflow.llm.item_sketches import SketchIndex, extract_normalized_words
from ledgerflow.llm.rows import store
from ledgerflow.llm.sketch_join import select_rarest_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)

parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [0, 1 << 20], ids=["joined", "broadcast"]
)


def shingle_set(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return (
        {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def compute_reference_matches(
    texts: list[str | None], items: list[str | None]
) -> list[tuple]:
    item_shingle_sets = [shingle_set(item) for item in items]
    return [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in enumerate(map(shingle_set, texts))
        for item_id, item_shingles in enumerate(item_shingle_sets)
        if item_shingles
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]


def as_tuples(matches_df) -> list[tuple]:
    return sorted(map(tuple, matches_df.drop("containment").collect()))


@parametrize_join_strategy
def test_finds_exactly_the_items_meeting_containment_threshold(spark, limit):
    rng = random.Random(1)
    items = [
        prose(size, size)
        for size in (5, 6, 9, 12, 13, 14, 20, 21, 36, 37, 60, 200, 700)
    ]
    texts = []
    for doc_id in range(300):
        words = rng.choice(items).split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.7, 1.02))])
        texts.append(
            f"{prose(1_000 + doc_id, 150)} {excerpt} {prose(2_000 + doc_id, 20)}"
        )
    docs_df = documents(spark, texts)
    items_df = benchmark(spark, items)

    expected = compute_reference_matches(texts, items)
    assert 100 < len(expected) < 250
    assert (
        as_tuples(find_contamination(docs_df, items_df, broadcast_bytes=limit))
        == expected
    )
    clean_ids = collect_by_doc_id(
        drop_contaminated(docs_df, items_df, broadcast_bytes=limit), "doc_id"
    )
    assert clean_ids == sorted(set(range(300)) - {match[0] for match in expected})


def test_detects_items_despite_case_punctuation_and_gaps(spark):
    item = prose(1, 60)
    words = item.split()
    quoted_text = "\N{LEFT DOUBLE QUOTATION MARK}" + "\N{NO-BREAK SPACE}".join(words)
    text_with_gap = " ".join([*words[:30], prose(2, 100_000), *words[30:]])
    docs_df = documents(
        spark,
        [
            "!! ".join(words).upper(),
            quoted_text,
            text_with_gap,
            " ".join(reversed(words)),
        ],
    )
    assert collect_by_doc_id(
        find_contamination(docs_df, benchmark(spark, [item])), "n_shared"
    ) == [56, 56, 52]


@parametrize_join_strategy
def test_short_items_need_three_words_to_match_inside_longer_text(spark, limit):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "just two words among many more"])
    items_df = benchmark(
        spark, [None, "", "?!", "two words", "words among many", "among more many"]
    )
    matches_df = find_contamination(
        docs_df, items_df.union(items_df), broadcast_bytes=limit
    )
    assert as_tuples(matches_df) == [(4, 3, 1, 1), (10, 4, 1, 1)]
    assert (
        drop_contaminated(docs_df, items_df.limit(0), broadcast_bytes=limit).count()
        == docs_df.count()
    )
    assert (
        drop_contaminated(docs_df.limit(0), items_df, broadcast_bytes=limit).collect()
        == []
    )


def test_join_handles_skew_duplicates_and_edge_case_rows(spark, as_if_huge):
    item = prose(1, 30)
    clean_texts = [*EDGE_CASE_TEXTS, prose(2, 50)] * 2
    contaminated_texts = [prose(seed, 20) + item for seed in range(10, 70)] + [
        item
    ] * 60
    texts = contaminated_texts + clean_texts
    docs_df = store(
        with_conflicting_columns(documents(spark, texts, ids=[None] * len(texts)))
    )
    items_df = benchmark(spark, [item, None]).selectExpr(
        "bigint(NULL) AS item_id", "text"
    )
    matches = find_contamination(docs_df, items_df, broadcast_bytes=0).collect()
    assert matches == [(None, None, 26, 26, 1.0)] * len(contaminated_texts)
    clean_df = drop_contaminated(docs_df, items_df, broadcast_bytes=0)
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(collect_by_doc_id(clean_df, "text"), key=repr) == sorted(
        clean_texts, key=repr
    )


def test_join_keys_exclude_most_frequent_sketch_hashes(spark):
    sketches = [(0, 3, [1, 2, 3, 4]), (1, 3, [1, 2, 8, 9]), (2, 1, [1])]
    items_df = spark.createDataFrame(
        sketches, "item long, needed_hits int, minima array<long>"
    )
    hash_counts_df = spark.createDataFrame(
        [(1, 900), (2, 800), (3, 2), (4, 1)], "hash long, count long"
    )
    assert sorted(select_rarest_hashes(items_df, store(hash_counts_df)).collect()) == [
        (0, 3),
        (0, 4),
        (2, 1),
    ]


def test_common_prefix_does_not_produce_false_candidates():
    common_prefix = "which of the following statements is true "
    items = [(common_prefix + prose(seed, 40)).encode() for seed in range(200)]
    index = SketchIndex.build(list(range(200)), items, 0.8, 5)
    assert index.candidates(
        extract_normalized_words(items[7] + prose(999, 500).encode())
    ) == [7]


def test_decontamination_query_matches_brute_force_reference(spark, medium_dir):
    texts = collect_by_doc_id(
        queries.read_table(spark, medium_dir, "documents"), "text"
    )
    items = collect_by_doc_id(
        queries.read_table(spark, medium_dir, "benchmark").toDF("doc_id", "text"),
        "text",
    )
    matches = as_tuples(queries.benchmark_decontamination(spark, medium_dir))
    assert matches and matches == compute_reference_matches(texts, items)
