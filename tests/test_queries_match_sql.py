"""Verify that each query with reference SQL returns the same rows as that SQL."""

import pytest

from fundtally.cli import get_query_catalog
from tests.plain_sql import get_reference_sql, run_sql
from tests.tables import assert_same_rows

QUERIES_WITH_REFERENCE_SQL = {
    name: query
    for name, query in get_query_catalog().items()
    if get_reference_sql(query)
}


@pytest.mark.parametrize(
    "query", QUERIES_WITH_REFERENCE_SQL.values(), ids=list(QUERIES_WITH_REFERENCE_SQL)
)
def test_query_matches_reference_sql(result_of, data_dir, query):
    expected = run_sql(data_dir, get_reference_sql(query))
    assert expected
    assert_same_rows(result_of(query), expected)
