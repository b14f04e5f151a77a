"""Test each query that has reference SQL against the result of running that SQL in DuckDB."""

import pytest

from tests.support import assert_same_rows, run_duckdb_query, get_sql_reference_cases


@pytest.mark.parametrize(("query", "sql"), list(get_sql_reference_cases()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_duckdb_query(data_dir, sql))
