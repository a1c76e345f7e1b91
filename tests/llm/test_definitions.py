"""Test the corpus queries against their reference SQL definitions."""

from collections import Counter

import duckdb
import pytest

from ledgerflow.llm import definitions, queries
from tests.comparing import SPARK_TYPES
from tests.llm.corpus import EDGE_CASE_TEXTS, benchmark, documents, prose

DEFINITIONS = {
    queries.benchmark_decontamination: definitions.BENCHMARK_DECONTAMINATION_SQL,
    queries.license_scan: definitions.LICENSE_SCAN_SQL,
    queries.suffix_array_dedup: definitions.SUFFIX_ARRAY_DEDUP_SQL,
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("odd")
    passage = prose(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        passage + "MIT License",
        f"All rights reserved.\n{prose(2, 9)}{passage}",
    ]
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    items = [*EDGE_CASE_TEXTS, "all rights reserved", passage + prose(3, 9)]
    benchmark(spark, items).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
@pytest.mark.parametrize("query", DEFINITIONS)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = query(spark, data_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(
                name, queries.read_table(spark, data_dir, name).toArrow()
            )
        expected = connection.sql(DEFINITIONS[query])
        types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert (
            Counter(map(tuple, result_df.collect()))
            == Counter(expected.fetchall())
            != {}
        )
