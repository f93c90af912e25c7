"""Sketches: approximate summaries whose size does not grow with the data."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.quoting import quoted
from tallyhouse.operators.aggregates import count_by_key, summarize

_SKETCHES_PER_MERGE = 256


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a table of at most ``depth * width`` cells.

    It never underestimates. The probability of overestimating by more than a fraction ``e`` of the total count is
    at most ``(e * width) ** -depth``: with the defaults, under 0.1% for ``e`` of 0.001%. Sketches with the same
    dimensions can be merged by summing their cells.
    """

    width: int = 2**20
    depth: int = 3

    def summarize(self, df: DataFrame, column: str) -> DataFrame:
        """Build the sketch of a column as (cell, n) rows, omitting empty cells."""
        return count_by_key(df.selectExpr(self._cells(column)), "cell")

    def estimate(self, sketch: DataFrame, queries: DataFrame, column: str) -> DataFrame:
        """Return (column, n_estimate) for each distinct value in ``queries``."""
        probes = queries.select(column).distinct().selectExpr("*", self._cells(column))
        return summarize(
            probes.join(sketch, "cell", "left"),
            [column],
            n_estimate="min(coalesce(n, 0))",
        )

    def _cells(self, column: str) -> str:
        cell_exprs = (
            f"{row * self.width} + pmod(xxhash64({row}, {quoted(column)}), {self.width})"
            for row in range(self.depth)
        )
        return f"explode(array({', '.join(cell_exprs)})) AS cell"


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return (column, n_estimate, total) for values that make up at least ``min_share`` of all rows, in one pass.

    The frequent-items sketch is sized for an error below a fifth of ``min_share``, and the reporting threshold is
    three quarters of it. Every value that reaches ``min_share`` is therefore reported, and none below half of it is.
    Sketches are merged in two levels, so no single task has to merge the sketches of all the others.
    """
    max_tracked = math.ceil(20 / min_share)
    max_reported = math.ceil(2 / min_share)
    partial_sketches = summarize(
        df.selectExpr(
            quoted(column), f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS _merge"
        ),
        ["_merge"],
        sketch=f"approx_top_k_accumulate({quoted(column)}, {max_tracked})",
        n="count(*)",
    )
    # Use a constant grouping key. Without one, empty tasks also run the combine, which fails on zero sketches.
    single_group = partial_sketches.selectExpr("0 AS _merge", "sketch", "n")
    merged = summarize(
        single_group,
        ["_merge"],
        sketch=f"approx_top_k_combine(sketch, {max_tracked})",
        total="sum(n)",
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {max_reported})) AS ({quoted(column)}, n_estimate)"
    return merged.selectExpr(top_k_expr, "total").filter(
        f"n_estimate >= total * {0.75 * min_share!r}D"
    )
