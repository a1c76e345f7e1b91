"""Test all operators and queries on empty tables, nulls, duplicates and column name conflicts."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id, unhex

from ledgerflow.llm import queries
from ledgerflow.llm.__main__ import QUERIES, main
from ledgerflow.llm.batches import map_groups
from ledgerflow.llm.compression import CompressionClassifier
from ledgerflow.llm.decontamination import find_contamination
from ledgerflow.llm.licenses import scan_licenses
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.pii.detection import find_personal_data, fit_span_classifier
from ledgerflow.llm.quality_rules import NgramModel, assess_quality
from ledgerflow.llm.rows import fetch_rows, row_key
from ledgerflow.llm.simhash import near_duplicate_groups
from ledgerflow.llm.substring_dedup import remove_repeated_substrings
from ledgerflow.llm.tokens import count_tokens
from ledgerflow.llm.webpages.extraction import extract_main_text, layout_extractor
from ledgerflow.session import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    prose,
    with_conflicting_columns,
)

COLUMNS = {
    "simhash_near_dedup": "doc_id:bigint,fingerprint:string,component_id:bigint",
    "quality_classifier": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "benchmark_decontamination": "doc_id:bigint,item_id:bigint",
    "license_scan": "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,"
    "last_word:bigint,base_labels:string,labels:string,score:double",
    "html_extraction": "page_id:bigint,url:string,text:string,n_chars:bigint",
    "quality_rules": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    "suffix_array_dedup": "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string",
    "token_counts": "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    "pii_spans": "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
}


@pytest.fixture(scope="module")
def operators(spark, sample, vocabulary) -> dict:
    benchmark_df = benchmark(spark, [prose(1, 80)[:150]])
    return {
        "simhash_near_dedup": near_duplicate_groups,
        "quality_classifier": CompressionClassifier.fit(sample).score,
        "benchmark_decontamination": lambda df: find_contamination(df, benchmark_df),
        "license_scan": scan_licenses,
        "html_extraction": lambda df: extract_main_text(
            df, layout_extractor(spark), "text"
        ),
        "quality_rules": lambda df: assess_quality(df, NgramModel.fit(sample)),
        "suffix_array_dedup": remove_repeated_substrings,
        "token_counts": lambda df: count_tokens(df, vocabulary),
        "source_mix": lambda df: mix_sources(df).shares(),
        "pii_spans": lambda df: find_personal_data(df, fit_span_classifier(df)),
    }


def write_dataset(docs_df, path) -> str:
    docs_df.write.parquet(f"{path}/documents.parquet")
    docs_df.selectExpr("doc_id", "int(NULL) AS quality").write.parquet(
        f"{path}/labels.parquet"
    )
    docs_df.selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    pages_df = docs_df.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    pages_df.write.parquet(f"{path}/pages.parquet")
    return str(path)


@pytest.fixture(scope="module", params=[0, 3], ids=["no rows", "only nulls"])
def blank_folder(request, spark, tmp_path_factory) -> tuple[str, int]:
    nulls = [None] * request.param
    docs_df = documents(spark, nulls, nulls, nulls)
    return write_dataset(docs_df, tmp_path_factory.mktemp("blank")), request.param


@pytest.mark.parametrize("name", COLUMNS)
def test_query_preserves_schema_and_row_count_on_empty_or_null_input(
    spark, blank_folder, name
):
    data_dir, row_count = blank_folder
    result_df = getattr(queries, name)(spark, data_dir)
    assert result_df.schema.simpleString().startswith(f"struct<{COLUMNS[name]}")
    assert len(result_df.collect()) == (
        0 if name == "benchmark_decontamination" else row_count
    )


@pytest.mark.parametrize("name", COLUMNS)
def test_conflicting_column_names_do_not_affect_results(spark, operators, name):
    texts = [*EDGE_CASE_TEXTS, prose(1, 80)] * 2
    docs_df = documents(spark, texts, ids=[i % 11 or None for i in range(len(texts))])
    # Add a synthetic row containing invalid UTF-8.
    docs_df = docs_df.union(
        docs_df.limit(1).withColumn("text", unhex(lit("61FFC3")).cast("string"))
    )
    expected_df = operators[name](docs_df).drop("text")
    actual_df = operators[name](with_conflicting_columns(docs_df)).select(
        *expected_df.columns
    )
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
    assert expected_df.count() == (
        2 if name == "benchmark_decontamination" else len(texts) + 1
    )


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    assert [query.__name__ for query in QUERIES] == list(COLUMNS)
    main(["license_scan", small_dir, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    docs_path = f"{small_dir}/documents.parquet"
    assert output_df.count() == spark.read.parquet(docs_path).count()


def test_map_groups_does_not_split_groups_at_batch_or_table_boundaries(spark):
    def count_by_key(table: pa.Table) -> pa.Table:
        return table.group_by("key").aggregate([([], "count_all")])

    df = spark.range(900).selectExpr("bigint(sqrt(id)) AS key")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        counts_df = map_groups(
            df, "key", count_by_key, "key long, count_all long", table_bytes=100
        )
        assert sorted(counts_df.collect()) == [(key, 2 * key + 1) for key in range(30)]


def test_fetch_rows_spreads_skewed_key_across_partitions(spark, as_if_huge):
    docs_df = spark.range(3000).selectExpr(
        "greatest(id, 2000) AS doc_id", "'a' AS text", "id AS turn"
    )
    keys_df = docs_df.select(*row_key("doc_id", "text"), "turn")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        fetched_df = fetch_rows(
            with_conflicting_columns(docs_df.drop("turn")), keys_df, "doc_id", "text"
        )
        partition_counts = fetched_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 1_000
    assert sorted(fetched_df.select(*docs_df.columns).collect()) == docs_df.collect()
