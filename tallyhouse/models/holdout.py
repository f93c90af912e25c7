"""Deterministic train/test splitting and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame


def is_held_out(id_col: str) -> str:
    """Return a SQL predicate that selects the 20% of ids held out from training for evaluation."""
    return f"({id_col} % 5 = 0)"


def sample_whole_orders(
    order_lines: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample approximately ``fraction`` of the orders, keeping all lines of each sampled order.

    Sampling depends only on a seeded hash of the order id, so it needs no shuffle and is stable across reruns
    and as new data arrives.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    hash_expr = f"shiftrightunsigned(xxhash64({seed:d}, sales_order_id), 2)"
    return order_lines.filter(f"{hash_expr} < {int(fraction * 2**62)}")
