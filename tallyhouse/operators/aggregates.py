"""Grouped aggregations. Each uses partial aggregation before the shuffle, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.quoting import quoted


def named_columns(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword name."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def summarize(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute each named SQL aggregate, e.g. ``total="sum(amount)"``."""
    return df.groupBy(*keys).agg(*named_columns(**aggregates))


def count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count per key in column ``n``."""
    return summarize(df, keys, n="count(*)")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing the ``order_by`` columns in sequence with nulls sorting lowest.

    The remaining columns break ties, so the result is deterministic regardless of input order.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = summarize(
        df, keys, _winner=f"max(struct({quoted(*order_by, *tiebreak_cols)}))"
    )
    return max_rows.selectExpr(
        *(
            quoted(name) if name in keys else f"_winner.{quoted(name)}"
            for name in df.columns
        )
    )
