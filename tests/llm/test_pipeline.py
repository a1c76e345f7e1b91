"""Test the corpus pipeline on injected cases. The email address and all texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark,
    collect_by_doc_id,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
ITEM = prose(500, 30)
LONG_TEXT = prose(501, 5_000)
CLEAN_TEXTS = [prose(seed, 100) for seed in range(90)]
INJECTED_TEXTS = [
    LONG_TEXT,
    LONG_TEXT + "edited",
    CLEAN_TEXTS[3].replace(" ", "  "),
    prose(502, 300) + ITEM + prose(503, 300),
    prose(504, 50) + "jo@example.com",
]
LOW_QUALITY_TEXTS = [junk(seed, 100) for seed in range(600, 630)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS + INJECTED_TEXTS + LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS
    docs_df = documents(
        spark, texts, sources=[f"source{n % 2}" for n in range(len(texts))]
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels_df = docs_df.filter("doc_id < 120").selectExpr(
        "doc_id", "int(doc_id < 95) AS quality"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    benchmark(spark, [ITEM]).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes, dropped_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = set(collect_by_doc_id(docs_df, "doc_id"))
        docs_df = stage(spark, docs_df, folder)
        dropped_ids.append(
            sorted(input_ids - set(collect_by_doc_id(docs_df, "doc_id")))
        )
        assert docs_df.dtypes == expected_dtypes
    assert dropped_ids == [list(range(95, 135)), [91, 92], [93], []]
    expected_texts = [*CLEAN_TEXTS, LONG_TEXT, prose(504, 50) + "[EMAIL]"]
    assert collect_by_doc_id(docs_df, "text", "n_chars") == [
        (text, len(text)) for text in expected_texts
    ]


def test_run_mixes_only_documents_that_pass_all_stages(spark, folder):
    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in mixed_rows} <= {*range(91), 94}
    assert len({row.word_offset for row in mixed_rows}) == len(mixed_rows) > 90
    assert not any("@" in row.text for row in mixed_rows)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, folder, name):
    docs_df = documents(spark, [])
    result_df = STAGES[name](spark, docs_df, folder)
    assert result_df.collect() == [] and result_df.dtypes[:4] == docs_df.dtypes


@pytest.mark.parametrize(("name", "copies"), list(zip(STAGES, [2, 1, 2, 2, 2])))
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, folder, name, copies
):
    texts = [LONG_TEXT, LONG_TEXT, *EDGE_CASE_TEXTS]
    nulls = [None] * len(texts)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=nulls, sources=nulls)
    )
    result_df = STAGES[name](spark, docs_df, folder)
    assert Counter(collect_by_doc_id(result_df, "text"))[LONG_TEXT] == copies
    if name == "source_mix":
        result_df = result_df.drop("epoch", "word_offset")
        docs_df = docs_df.drop("epoch")
    assert result_df.dtypes == docs_df.dtypes
