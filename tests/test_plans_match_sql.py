"""Check that every query with reference SQL returns the same result as that SQL in DuckDB."""

import inspect

import pytest

from roomtally.plans import catalog
from tests.support import assert_same_rows, run_duckdb_sql


def queries_with_sql():
    for name, query in catalog().items():
        if sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, request, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    actual = query(spark, data_dir).toArrow()
    expected = run_duckdb_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(expected) or tables == "empty_dir"
    assert_same_rows(actual, expected)
