"""Tests that each query with reference SQL returns the same rows, column names and types as DuckDB."""

import inspect

import pytest

from pairsmith.queries.catalogue import all_queries
from tests.helpers import to_multiset, run_sql


def _get_query_sql_params():
    for name, query in all_queries().items():
        if sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, sql, id=name)


def _get_column_types(table):
    return [(field.name, field.type) for field in table.schema]


def _to_row_multiset(table):
    return to_multiset(row.values() for row in table.to_pylist())


@pytest.mark.parametrize(("query", "sql"), list(_get_query_sql_params()))
def test_query_matches_sql(spark, tables, query, sql):
    actual = query(spark, tables).toArrow()
    expected = run_sql(tables, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert _to_row_multiset(actual) == _to_row_multiset(expected)
