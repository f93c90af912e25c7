"""Add group-level aggregates to every row, with skew handling for large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.sizing import detect_hot_keys
from tallyhouse.scratch import materialize

_MIN_HOT_KEY_ROWS = 100


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], n_rows: int, **aggregates: str
) -> DataFrame:
    """Add SQL aggregates computed over each row's group. The grouping ``keys`` must not be null.

    Regular groups use a single window and therefore one shuffle. Hot keys, whose groups exceed the average partition
    size, are pre-aggregated map-side and joined back. ``n_rows`` is the approximate row count, used to size the sample
    for hot key detection.
    """
    hot_key_threshold = max(
        n_rows // settings.get_shuffle_partitions(df.sparkSession), _MIN_HOT_KEY_ROWS
    )
    hot_keys = detect_hot_keys(df, keys, least_rows=hot_key_threshold)
    window_columns = {
        name: F.expr(sql).over(Window.partitionBy(*keys))
        for name, sql in aggregates.items()
    }
    if not hot_keys:
        return df.withColumns(window_columns)
    hot_rows = df.filter(hot_keys.is_hot)
    hot_aggregates = materialize(summarize(hot_rows, keys, **aggregates), "hot-totals")
    regular_rows = df.filter(f"NOT {hot_keys.is_hot}").withColumns(window_columns)
    return regular_rows.unionByName(
        balanced_join(hot_rows, hot_aggregates, keys, "inner")
    )
