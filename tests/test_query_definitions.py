"""Every query with reference SQL must return exactly the same result as that SQL."""

from pathlib import Path

import pytest

from ledgerflow.queries import get_query_catalog
from tests.comparing import assert_matches_sql, get_reference_sql

QUERIES = get_query_catalog()
DEFINITIONS = {name: get_reference_sql(query) for name, query in QUERIES.items()}
WITH_SQL = [name for name, sql in DEFINITIONS.items() if sql]
WITHOUT_SQL = [name for name, sql in DEFINITIONS.items() if not sql]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, DEFINITIONS[name])


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in docs_text] == []
