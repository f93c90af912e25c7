"""Connected components. Each iteration is materialized, so losing an executor recomputes at most one iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.scratch import materialize, materialize_with_metrics

# An iteration can only drop edges or move their endpoints to smaller node ids, so unchanged metrics imply convergence.
_CONVERGENCE_METRICS = {
    "n_edges": "count(*)",
    "node_sum": "sum(CAST(low AS decimal(20,0)) + high)",
}


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the smallest node in its component.

    ``edges`` must be distinct (low, high) rows with ``low < high``. Alternating large-star and small-star steps
    (Kiveris et al., 2014) turn each component into a star. Paths shrink by a constant factor per iteration. The
    edge count never grows, so the broadcast size check is only needed once.
    """
    edges, metrics = materialize_with_metrics(edges, "edges", **_CONVERGENCE_METRICS)
    use_broadcast = fits_broadcast(edges)
    previous_metrics = None
    while metrics != previous_metrics:
        large_star = _with_min_neighbour(edges, "low", use_broadcast).selectExpr(
            "coalesce(least, low) AS low", "high"
        )
        if not use_broadcast:
            large_star = materialize(large_star, "edges")
        small_star = _with_min_neighbour(large_star, "high", use_broadcast).selectExpr(
            "least AS low", "if(low = least, high, low) AS high"
        )
        previous_metrics = metrics
        edges, metrics = materialize_with_metrics(
            small_star.distinct(), "edges", **_CONVERGENCE_METRICS
        )
    return edges.selectExpr("high AS node", "low AS root")


def _with_min_neighbour(
    edges: DataFrame, node_col: str, use_broadcast: bool
) -> DataFrame:
    """Add ``least``, the smallest neighbour of the node in ``node_col``, or null if no neighbour is smaller than it."""
    minima = summarize(edges, ["high"], least="min(low)").toDF(node_col, "least")
    return (
        edges.join(F.broadcast(minima), node_col, "left")
        if use_broadcast
        else balanced_join(edges, minima, [node_col], "left")
    )
