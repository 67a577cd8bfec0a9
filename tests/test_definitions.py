"""Test that every query with an exact result matches its SQL definition."""

from __future__ import annotations

import pytest

from livetally.catalog import QUERIES
from livetally.definitions import get_query_sql
from tests.support import assert_matches_sql_definition, run_cases_concurrently

EXACT_QUERIES = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.fixture(scope="module")
def comparisons(request, spark, as_if_large, data_dir, awkward_dir, empty_dir):
    inputs = {
        "sample": (spark, str(data_dir / "sf0.001")),
        "awkward": (as_if_large, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def check_query(name: str, tables: str) -> None:
        session, tables_dir = inputs[tables]
        rows = assert_matches_sql_definition(
            QUERIES[name](session, tables_dir), QUERIES[name], tables_dir
        )
        assert (
            rows or tables != "awkward"
        ), "the awkward tables should give every query some rows"

    yield from run_cases_concurrently(request, check_query)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_sql_definition(request, comparisons, name, tables):
    comparisons[request.node.name].result()
