"""Test that every query expressible in SQL matches its reference SQL statement."""

import pytest

from daybook.catalog import catalog
from daybook.statements import has_statement, load_statement
from tests.rows import assert_same_rows, query_duckdb

QUERIES = catalog()
QUERIES_WITH_SQL = sorted(filter(has_statement, QUERIES))


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, exports, name, tables):
    folder = exports[tables].folder
    actual = QUERIES[name](spark, folder).toArrow()
    expected = query_duckdb(folder, load_statement(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (len(expected) == 0) == (tables == "empty")
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_reference_sql_accepts_empty_tables(spark, exports, name):
    assert QUERIES[name](spark, exports["empty"].folder).collect() == []
