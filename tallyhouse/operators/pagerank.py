"""PageRank on the item co-occurrence graph, computed directly from baskets without building an edge list.

With ``W`` the link weights and ``S`` their row sums (an item's ``strength``), ``y = score / S`` solves the
symmetric system ``(S - damping * W) y = teleport``. The conjugate gradient method solves it in far fewer iterations
than power iteration. This module uses the variant of Chronopoulos and Gear (1989), with one pass over the data per
iteration. Each iteration is materialized, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.errors import JobError
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.joins import BroadcastJoin, SaltedJoin, choose_join_strategy
from tallyhouse.operators.sizing import estimate_partition_count
from tallyhouse.scratch import materialize_with_metrics

# Multiplies the link weight matrix by a vector (item, u) and returns the product as (item, gathered).
LinkSums = Callable[[DataFrame], DataFrame]

_MAX_ITERATIONS = 200


def compute_basket_pagerank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return (item, score) for linked items, weighting each link by the number of baskets its two items share.

    Every score is within the relative ``tolerance`` of its exact value.
    """
    item_join = choose_join_strategy(
        baskets.holdings, baskets.item_counts, ["item"], "inner"
    )
    small = baskets.small
    if isinstance(item_join, BroadcastJoin):
        # A broadcast join preserves partitioning, so the rows only need to be partitioned by basket once.
        small = (
            small.repartition(estimate_partition_count(small), "basket")
            .sortWithinPartitions("basket")
            .persist()
        )
    try:
        link_sums = _build_link_sums(small, baskets.large, item_join)
        strengths = link_sums(baskets.item_counts.selectExpr("item", "1D AS u")).toDF(
            "item", "strength"
        )
        return _solve(strengths.filter("strength > 0"), link_sums, damping, tolerance)
    finally:
        small.unpersist()


def _build_link_sums(
    small: DataFrame, large: DataFrame | None, item_join: BroadcastJoin | SaltedJoin
) -> LinkSums:
    """Build the matrix-vector product function: per item, sum (basket total - own value) over its baskets."""
    basket_join = (
        None
        if large is None
        else choose_join_strategy(
            large, large.select("basket").distinct(), ["basket"], "inner"
        )
    )

    def compute_link_sums(vector: DataFrame) -> DataFrame:
        contributions = item_join(small, vector).selectExpr(
            "item", "sum(u) OVER (PARTITION BY basket) - u AS others"
        )
        if large is not None:
            large_values = item_join(large, vector)
            basket_totals = summarize(large_values, ["basket"], total="sum(u)")
            contributions = contributions.union(
                basket_join(large_values, basket_totals).selectExpr("item", "total - u")
            )
        return summarize(contributions, ["item"], gathered="sum(others)")

    return compute_link_sums


def _solve(
    strengths: DataFrame, link_sums: LinkSums, damping: float, tolerance: float
) -> DataFrame:
    """Iterate on ``y`` from a constant initial guess until its error is provably within ``tolerance``.

    ``u`` is the preconditioned residual and ``p`` the search direction; ``au`` and ``ap`` are their products
    with the system matrix.
    """
    items, totals = materialize_with_metrics(
        strengths, "strengths", n_items="count(*)", strength="sum(strength)"
    )
    if totals["n_items"] == 0:
        return items.toDF("item", "score")
    initial_y = 1 / totals["strength"]
    teleport_expr = f"{(1 - damping) / totals['n_items']!r}D"
    initial_ay_expr = f"{(1 - damping) * initial_y!r}D * strength"
    state = items.selectExpr(
        "*",
        f"{initial_y!r}D AS y",
        f"{teleport_expr} - {initial_ay_expr} AS residual",
        "0D AS p",
        "0D AS ap",
    )

    step_size = previous_energy = None
    for _ in range(_MAX_ITERATIONS):
        state = state.selectExpr("*", "residual / strength AS u")
        with_link_sums = state.join(link_sums(state.select("item", "u")), "item")
        state, metrics = materialize_with_metrics(
            with_link_sums.selectExpr(
                *state.columns, f"residual - {damping!r}D * gathered AS au"
            ),
            "pagerank",
            energy="sum(residual * u)",
            curvature="sum(au * u)",
            misfit=f"max(abs(residual) / ({teleport_expr} + {initial_ay_expr}))",
            least="min(y)",
        )
        if _has_converged(tolerance, metrics["misfit"], metrics["least"], initial_y):
            return state.selectExpr("item", "y * strength AS score")
        energy = metrics["energy"]
        momentum = 0.0 if step_size is None else energy / previous_energy
        step_size = energy / (
            metrics["curvature"]
            - (0.0 if step_size is None else momentum * energy / step_size)
        )
        previous_energy = energy
        state = _update_solver_state(state, momentum, step_size)
    raise JobError(f"PageRank did not reach its tolerance in {_MAX_ITERATIONS} steps")


def _update_solver_state(
    state: DataFrame, momentum: float, step_size: float
) -> DataFrame:
    with_new_direction = state.selectExpr(
        "item",
        "strength",
        "y",
        "residual",
        f"u + {momentum!r}D * p AS p",
        f"au + {momentum!r}D * ap AS ap",
    )
    return with_new_direction.selectExpr(
        "item",
        "strength",
        f"y + {step_size!r}D * p AS y",
        f"residual - {step_size!r}D * ap AS residual",
        "p",
        "ap",
    )


def _has_converged(
    tolerance: float, max_rel_residual: float, min_y: float, initial_y: float
) -> bool:
    """Return whether the residuals guarantee the relative ``tolerance`` for every item.

    With ``A`` the system matrix, residuals are bounded by ``max_rel_residual * A (solution + initial_y)``. The inverse
    of ``A`` has no negative entries, so errors are bounded by ``max_rel_residual * (solution + initial_y)``. In relative
    terms, that bound is largest for the item with the smallest value, ``min_y``.
    """
    return max_rel_residual * (min_y + initial_y) <= tolerance * (
        min_y - max_rel_residual * initial_y
    )
