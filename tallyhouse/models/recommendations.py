"""Item-to-item product recommendations based on co-occurrence in orders."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.models.holdout import is_held_out
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.baskets import (
    find_top_cooccurring_items,
    find_cooccurrences,
    materialize_baskets,
)
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.ordering import top_k
from tallyhouse.plans.bought_together import get_basket_items
from tallyhouse.scratch import materialize

logger = logging.getLogger(__name__)

# Strength of the popularity prior, in pseudo-orders added to each product's observed orders.
_PRIOR_ORDERS = 20


@dataclass(frozen=True)
class Recommendations:
    """Recommendations and their hit counts. A hit is a recommended pair that co-occurs in a held-out order.

    Attributes:
        rows: (product_id, suggestion_rank, suggested_id).
        baseline_hits: The hit count of a baseline that always recommends the best sellers.
    """

    rows: DataFrame
    hits: int
    baseline_hits: int


def recommend(order_lines: DataFrame, k: int = 5) -> Recommendations:
    """Compute the top ``k`` recommendations for every product in the training orders.

    The ranking is exact over all other products, regardless of order size. A single co-occurrence is mostly
    noise, so counts are reduced by one and then smoothed towards overall popularity.
    """
    basket_items = get_basket_items(order_lines)
    training_baskets, holdout_items = run_concurrently(
        order_lines.sparkSession,
        lambda: materialize_baskets(
            basket_items.filter(f"NOT {is_held_out('basket')}")
        ),
        lambda: materialize(
            basket_items.filter(is_held_out("basket")).distinct(), "held-out-holdings"
        ),
    )
    best_sellers = _build_popularity_baseline(training_baskets.item_counts, k)
    score_expr = f"n - 1 + {_PRIOR_ORDERS} * popularity / {training_baskets.n_baskets}"
    candidates = summarize(
        find_top_cooccurring_items(training_baskets, 2, k, score_expr).unionByName(
            best_sellers.selectExpr("*", "1L AS n")
        ),
        ["item", "other"],
        score=f"max({score_expr})",
    )
    recommendations = materialize(
        top_k(candidates, ["item"], [F.desc("score"), "other"], k, "rank"),
        "suggestions",
    )

    hits, baseline_hits = _count_hits(holdout_items, recommendations, best_sellers)
    logger.info(
        "held-out hits: %d, against %d for the best sellers", hits, baseline_hits
    )
    output_rows = recommendations.selectExpr(
        "item AS product_id", "rank AS suggestion_rank", "other AS suggested_id"
    )
    return Recommendations(output_rows, hits, baseline_hits)


def _build_popularity_baseline(item_counts: DataFrame, k: int) -> DataFrame:
    """Return (item, other, popularity) rows pairing each item with the ``k`` most often ordered other items."""
    top_items = item_counts.orderBy(F.desc("n"), "item").limit(k + 1)
    sorted_top_items = top_items.selectExpr(
        "sort_array(collect_list(struct(-n AS place, item AS other, n AS popularity)))"
    )
    other_items_expr = (
        f"slice(filter(leaders, leader -> leader.other != item), 1, {k:d})"
    )
    return (
        item_counts.withColumn("leaders", sorted_top_items.scalar())
        .selectExpr("item", f"inline({other_items_expr})")
        .drop("place")
    )


def _count_hits(
    holdout_items: DataFrame, recommendations: DataFrame, baseline: DataFrame
) -> tuple[int, int]:
    tagged_pairs = recommendations.selectExpr("item", "other", "true AS learned").union(
        baseline.selectExpr("item", "other", "false")
    )
    return tuple(
        find_cooccurrences(holdout_items, tagged_pairs)
        .selectExpr("count_if(learned)", "count_if(NOT learned)")
        .first()
    )
