"""Test that each query with a reference SQL implementation returns the same rows as that SQL."""

import inspect

import pytest

from seqfeed.operators import joins
from seqfeed.queries.catalog import catalog
from tests.support import assert_matches_sql

QUERIES = catalog()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_realistic_tables(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL[name], odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "rolling_throughput",
        "remaining_time",
        "lr_audit",
        "resume_points",
        "hardest_samples",
    ],
)
def test_matches_sql_when_tables_exceed_broadcast_threshold(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL[name], odd_dir)
