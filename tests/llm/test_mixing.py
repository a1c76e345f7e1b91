"""Test source mixing against iteratively computed reference targets."""

import random
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.session import configured
from tests.llm.corpus import collect_by_doc_id, documents


def compute_reference_targets(sizes: dict, budget: int) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {source: n % 3 + 1 for n, source in enumerate(sources)}, {}
    while weights:
        budget_per_weight = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }
    return targets


def assert_fair_allocation(shares_df, sources: list) -> None:
    rows_by_source = defaultdict(list)
    for source, row in zip(sources, shares_df.orderBy("doc_id").collect(), strict=True):
        rows_by_source[source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(sizes, sum(sizes.values())).items():
        rows = rows_by_source[source]
        assert all(row[2:4] == (sizes[source], pytest.approx(target)) for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
        repeat_counts = {row.taken / row.size for row in rows if row.size} or {0}
        assert (
            repeat_counts <= {0, 1, 2, 3}
            and max(repeat_counts) - min(repeat_counts) <= 1
        )
    assert sum(row.taken for rows in rows_by_source.values() for row in rows) <= sum(
        sizes.values()
    )


@pytest.fixture(scope="module")
def corpus() -> tuple[list, list]:
    rng = random.Random(5)
    source_names = [
        "hot",
        "B",
        "a",
        "é",
        "😀",
        "\N{FULLWIDTH LATIN SMALL LETTER Z}",
        "",
        None,
    ]
    sources = [
        *rng.choices(source_names, [60, 1, 2, 9, 4, 9, 5, 9], k=900),
        "blank",
        "blank",
    ]
    return ["w\t" * rng.randrange(40) for _ in range(900)] + [None, " "], sources


def test_source_allocation_is_within_one_document_of_target(spark, corpus, as_if_huge):
    texts, sources = corpus
    assert_fair_allocation(
        mix_sources(documents(spark, texts, sources=sources)).shares(), sources
    )


def test_mix_is_deterministic_regardless_of_partitioning(spark, corpus):
    docs_df = documents(spark, corpus[0], sources=corpus[1])
    baseline = collect_by_doc_id(mix_sources(docs_df).shares(), "taken")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert (
            collect_by_doc_id(mix_sources(docs_df.repartition(5)).shares(), "taken")
            == baseline
        )
    assert collect_by_doc_id(mix_sources(docs_df, seed=1).shares(), "taken") != baseline


def test_interleaves_sources_in_proportion_to_weights(spark):
    docs_df = documents(
        spark, ["two words"] * 300, sources=["books", "web", "spam"] * 100
    )
    weights_df = spark.createDataFrame(
        [("books", 3.0), ("web", 1.0)], "source string, weight double"
    )
    rows = mix_sources(docs_df, weights_df, budget_share=0.8).documents().collect()
    assert [row.word_offset for row in rows] == list(range(0, 480, 2))
    for start in range(0, 240, 20):
        assert Counter(row.source for row in rows[start : start + 20]) == {
            "books": 15,
            "web": 5,
        }
    assert [row.epoch for row in rows if row.source == "books"] == [0] * 100 + [1] * 80


def test_excess_budget_repeats_documents_up_to_max_epochs(spark):
    docs_df = documents(
        spark, ["a b", "a b", "c", None], ids=[1, 1, None, 2], sources="xxyy"
    )
    mix = mix_sources(docs_df, budget_share=10, max_epochs=2)
    assert collect_by_doc_id(mix.shares(), "doc_id", "taken") == [
        (None, 2),
        (1, 4),
        (1, 4),
        (2, 0),
    ]
    assert Counter(collect_by_doc_id(mix.documents(), "text")) == {"a b": 4, "c": 2}


def test_source_mix_query_matches_reference_targets(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    shares_df = queries.source_mix(spark, medium_dir)
    assert collect_by_doc_id(shares_df, "size") == [
        len(text.encode().split()) for text in collect_by_doc_id(docs_df, "text")
    ]
    assert_fair_allocation(shares_df, collect_by_doc_id(docs_df, "source"))
