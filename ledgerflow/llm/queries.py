"""Queries that run each operator with default parameters on a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    lower,
    lpad,
    sha2,
    signum,
    size,
    sort_array,
    transform,
)

from ledgerflow.llm.compression import CompressionClassifier
from ledgerflow.llm.decontamination import find_contamination
from ledgerflow.llm.licenses import scan_licenses
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.pii.candidates import BASE_KINDS
from ledgerflow.llm.pii.detection import find_personal_data, fit_span_classifier
from ledgerflow.llm.quality_rules import NgramModel, assess_quality
from ledgerflow.llm.simhash import near_duplicate_groups
from ledgerflow.llm.substring_dedup import remove_repeated_substrings
from ledgerflow.llm.tokens import count_tokens
from ledgerflow.llm.training import sample_labelled_texts
from ledgerflow.llm.webpages.extraction import extract_main_text, layout_extractor

GOOD_SCORE = 0.7
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_model(spark: SparkSession, data_dir: str) -> NgramModel:
    """Train the n-gram quality model on the labelled documents in ``data_dir``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return NgramModel.fit(sample_labelled_texts(docs, labels))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with the compression classifier, holding out 25% of labels for testing."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    scored_df = CompressionClassifier.fit(
        sample_labelled_texts(docs, train_labels)
    ).score(docs)
    predicted = (col("score") >= GOOD_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the amount of overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name mentions, license labels and best match score.

    ``score`` is the maximum containment across the document's notices; a mention scores 1.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    mention_labels = col("mentions.label")
    notice_labels = col("notices.label")
    score = greatest(array_max("notices.containment"), signum(size("mentions")))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(mention_labels).alias("base_labels"),
        format_labels(concat(mention_labels, notice_labels)).alias("labels"),
        score.alias("score"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and compute its length."""
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages"), layout_extractor(spark)
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and n-gram model."""
    docs = read_table(spark, data_dir, "documents")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed_df = assess_quality(docs, fit_quality_model(spark, data_dir))
    return assessed_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "probability"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication stats and a hash of the remaining text."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window.

    The vocabulary is read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_model = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).read_bytes()
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_model)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count with round-robin source weights of 1, 2 and 3."""
    return mix_sources(read_table(spark, data_dir, "documents")).shares()


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of its base spans."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span.is_base)
    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
