"""Tests for catalog queries against their reference SQL, where available, on the sample tables."""

import pytest

from meterhouse.catalog import discover_queries
from meterhouse.cross_checks import load_cross_check_sql
from tests.comparison import assert_same_rows, connect_duckdb

CROSS_CHECK_SQL = load_cross_check_sql()
# Edge cases for load and streaming queries are covered by their own tests.
READ_ONLY_QUERIES = [
    name
    for name in CROSS_CHECK_SQL
    if not discover_queries()[name].__module__.startswith(
        ("meterhouse.plans", "meterhouse.streaming")
    )
]
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", CROSS_CHECK_SQL)
def test_query_matches_reference_sql(spark, sample, name):
    data_dir = sample("sf0.001").folder
    result = discover_queries()[name](spark, data_dir)
    assert_same_rows(result, connect_duckdb(data_dir), CROSS_CHECK_SQL[name])

    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_query_matches_reference_sql_on_edge_cases_without_broadcasts(
    spark, awkward, no_broadcasts, name
):
    result = discover_queries()[name](spark, awkward.folder)
    assert_same_rows(result, connect_duckdb(awkward.folder), CROSS_CHECK_SQL[name])


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in discover_queries().values())
