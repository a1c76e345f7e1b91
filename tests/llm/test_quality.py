"""Test text statistics against a naive reference, and both quality models on held-out texts."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from ledgerflow.llm import queries
from ledgerflow.llm.compression import CompressionClassifier
from ledgerflow.llm.quality_rules import NgramModel, assess_quality, compute_text_stats
from ledgerflow.llm.training import (
    Calibration,
    LabelledSample,
    sample_labelled_texts,
    sigmoid,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, junk, prose

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(
            {
                i + j
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for j in range(5)
            }
        ),
    )


def probabilities(model, docs_df) -> np.ndarray:
    if isinstance(model, NgramModel):
        return np.array(
            collect_by_doc_id(assess_quality(docs_df, model), "probability")
        )
    return np.array(collect_by_doc_id(model.score(docs_df), "score"))


@given(
    st.text("aé# \n\r\xa0") | st.lists(st.sampled_from("ab"), max_size=30).map(" ".join)
)
def test_text_stats_match_reference(text):
    assert compute_text_stats(text.encode()) == plain_counts(text)


def test_base_rules_apply_exact_thresholds(spark, sample):
    repeated_phrase = "la le li lo lu "
    texts = [
        prose(1, 9),
        prose(1, 10),
        *(repeated_phrase + prose(2, n) + repeated_phrase for n in (39, 40)),
    ]
    assessed_df = assess_quality(
        documents(spark, texts + EDGE_CASE_TEXTS), NgramModel.fit(sample)
    )
    assert collect_by_doc_id(assessed_df, *COUNT_COLUMNS) == [
        plain_counts(text) for text in texts + EDGE_CASE_TEXTS
    ]
    should_pass = [False, True, False, True] + [False] * len(EDGE_CASE_TEXTS)
    assert collect_by_doc_id(assessed_df, "base_failed", "kept") == [
        (not passed, passed) for passed in should_pass
    ]


@pytest.mark.parametrize("model_class", [NgramModel, CompressionClassifier])
def test_long_text_is_scored_beyond_its_prefix(spark, sample, model_class):
    clean_prefix = prose(900, 2_000)
    junk_prefix = junk(901, 2_000)
    docs_df = documents(
        spark,
        [
            clean_prefix + junk(902, 100_000),
            junk_prefix + prose(903, 100_000),
            *EDGE_CASE_TEXTS,
        ],
    )
    scores = probabilities(model_class.fit(sample), docs_df)
    assert scores[0] < 0.3 < 0.7 < scores[1] and ((0 <= scores) & (scores <= 1)).all()


@pytest.mark.parametrize("model_class", [NgramModel, CompressionClassifier])
@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([1, 1], 0.75), ([0], 1 / 3)])
def test_falls_back_to_smoothed_prior_when_class_is_missing(
    spark, model_class, labels, share
):
    model = model_class.fit(
        LabelledSample([b"some text"] * len(labels), np.array(labels, int))
    )
    assert probabilities(model, documents(spark, EDGE_CASE_TEXTS)) == pytest.approx(
        share
    )


@pytest.mark.parametrize("model_class", [NgramModel, CompressionClassifier])
def test_model_is_accurate_on_held_out_documents(spark, large_dir, model_class):
    docs_df, labels_df = (
        queries.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = model_class.fit(
        sample_labelled_texts(docs_df, labels_df.filter("doc_id % 3 > 0"))
    )
    held_out_df = docs_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    scores = probabilities(model, held_out_df)
    true_labels = np.array(collect_by_doc_id(held_out_df, "quality"))
    assert np.mean((scores >= 0.5) == true_labels) > 0.98
    assert np.mean((scores - true_labels) ** 2) < 0.02


def test_unseen_script_is_not_classified_as_low_quality(sample):
    assert (
        NgramModel.fit(sample).probabilities(["这是一个完全陌生的文档".encode()]) > 0.5
    )


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 0.01, 20_000)
    calibration = Calibration.fit(
        scores, (rng.random(20_000) < sigmoid(200 * scores + 1)).astype(int)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (200, 1), rel=0.05
    )


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark, ["a", "a", "b", "c", "d", None, "e"], ids=[1, 1, 2, 3, 4, 5, None]
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 0),
        (6, 1),
        (None, 1),
    ]
    sampled = sample_labelled_texts(
        docs_df, spark.createDataFrame(label_rows, "doc_id long, quality int")
    )
    assert sorted(zip(sampled.texts, sampled.labels)) == [(b"", 0), (b"a", 1)]

    large_df = documents(
        spark, [f"{n:010}" for n in range(500)], ids=[n % 100 for n in range(500)]
    )
    labels_df = large_df.select("doc_id", lit(1).alias("quality"))
    assert len(sample_labelled_texts(large_df, labels_df, max_rows=30).texts) == 30
    assert len(sample_labelled_texts(large_df, labels_df, max_bytes=205).texts) == 20
    assert sample_labelled_texts(large_df.limit(0), labels_df).texts == []


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    scored_rows = collect_by_doc_id(
        queries.quality_classifier(spark, small_dir), "held_out", "score", "predicted"
    )
    expected_held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(len(scored_rows))
    ]
    assert [row[0] for row in scored_rows] == expected_held_out
    assert all(predicted == (score >= 0.7) for _, score, predicted in scored_rows)

    docs_df, labels_df = (
        queries.read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_label = expr(
        "if(crc32(binary(string(doc_id))) % 4 = 2, 1 - quality, quality)"
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.drop("lang", "source").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored_df = queries.quality_classifier(spark, str(tmp_path))
    assert (
        collect_by_doc_id(rescored_df, "held_out", "score", "predicted") == scored_rows
    )


def test_quality_rules_query_matches_reference(spark, small_dir):
    texts = collect_by_doc_id(queries.read_table(spark, small_dir, "documents"), "text")
    assert collect_by_doc_id(
        queries.quality_rules(spark, small_dir), *COUNT_COLUMNS
    ) == [*map(plain_counts, texts)]
