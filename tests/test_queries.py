"""Tests that compare every query with a SQL equivalent against DuckDB."""

import pytest

from tallyhouse.queries import (
    baskets_sql,
    feeds_sql,
    models_sql,
    sales_sql,
    steps_sql,
    streams_sql,
    text_sql,
)
from tallyhouse.queries.registry import discover_queries
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        text_sql,
        feeds_sql,
        sales_sql,
        baskets_sql,
        streams_sql,
        models_sql,
        steps_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_sample_data(spark, sample_data, name):
    data_dir = str(sample_data / "sf0.001")
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_edge_case_data_with_large_scale_plans(
    spark, large_scale, awkward_dir, name
):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, STATEMENTS[name])
