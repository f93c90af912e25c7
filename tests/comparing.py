"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.sources.tables import SCHEMAS

# Ratios, logarithms and fitted values may differ by floating-point error. Sums of amounts are exact.
_INEXACT_COLUMNS = {
    "coverage",
    "cumulative_share",
    "growth",
    "intercept",
    "joined_share",
    "lift",
    "order_share",
    "pmi",
    "return_rate",
    "score",
    "slope",
}

# Sums of quotients, rounded to six decimal places like all other amounts.
_ROUNDED_COLUMNS = {"price_effect", "volume_effect"}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return connect(data_dir).sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of nested tuples, nulls first."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return normalize_rows(zip(*columns))


def normalize_rows(rows) -> list[tuple]:
    """Convert rows to the format and sort order returned by ``collect_sorted_rows``."""
    return sorted(map(_to_nested_tuples, rows), key=_sort_key)


def components_of(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component (naive reference implementation)."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    relation = connect(data_dir).sql(sql)
    assert df.columns == list(relation.columns)
    for (name, actual), expected in zip(
        df.dtypes, (str(dtype).lower() for dtype in relation.types)
    ):
        if not actual.startswith("array"):
            assert (name, actual) == (name, _SPARK_TYPES.get(expected, expected))

    actual_rows = collect_sorted_rows(df)
    expected_rows = normalize_rows(relation.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual == expected or all(
            map(_values_match, actual, expected, df.columns)
        ), (actual, expected)


def _values_match(actual, expected, column: str) -> bool:
    if column in _ROUNDED_COLUMNS:
        return math.isclose(actual, expected, rel_tol=1e-15, abs_tol=1e-6)
    if column in _INEXACT_COLUMNS and None not in (actual, expected):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-10)
    return actual == expected


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if value is None:
        return (0,)
    return (1, tuple(map(_sort_key, value)) if isinstance(value, tuple) else value)
