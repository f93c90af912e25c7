"""Market basket analysis: frequent product pairs and bundles, product groups and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.baskets import (
    Baskets,
    find_frequent_itemsets,
    count_cooccurring_items,
    find_frequent_pairs,
    find_spanning_edges,
    materialize_baskets,
)
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.pagerank import compute_basket_pagerank
from tallyhouse.plans.sales_report import filter_sold_lines
from tallyhouse.scratch import materialize


def get_basket_items(order_lines: DataFrame) -> DataFrame:
    """Return the order (``basket``) and product (``item``) of each sold line, keeping duplicates and ignoring returns."""
    return filter_sold_lines(order_lines).selectExpr(
        "sales_order_id AS basket", "product_id AS item"
    )


def build_order_baskets(order_lines: DataFrame) -> Baskets:
    """Build one basket of products per order."""
    return materialize_baskets(get_basket_items(order_lines))


def find_product_pairs(order_lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that appear in at least ``min_orders`` orders. Lift is 1 for products bought independently."""
    baskets = build_order_baskets(order_lines)
    return find_frequent_pairs(baskets, min_orders).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "n AS n_orders",
        "n_a AS orders_a",
        "n_b AS orders_b",
        f"double(n) * {baskets.n_baskets} / (double(n_a) * n_b) AS lift",
    )


def find_frequent_bundles(
    order_lines: DataFrame,
    min_orders: int = 3,
    support_divisor: int = 10_000,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of up to ``max_size`` products.

    An itemset must appear in at least ``min_orders`` orders and in at least ``1 / support_divisor`` of all orders.
    """
    baskets = build_order_baskets(order_lines)
    itemsets = find_frequent_itemsets(
        baskets,
        max(min_orders, (baskets.n_baskets + support_divisor - 1) // support_divisor),
        max_size,
    )
    return itemsets.selectExpr(
        "items AS product_ids",
        "n AS n_orders",
        f"n / {baskets.n_baskets} AS order_share",
    )


def find_product_groups(
    order_lines: DataFrame, min_orders: int = 2, confidence_divisor: int = 10
) -> DataFrame:
    """Return each sold product's group, identified by its smallest product id, and the group's size.

    Two products are linked if they share at least ``min_orders`` orders and at least ``1 / confidence_divisor`` of
    each product's orders. Groups are the connected components of the resulting graph.
    """
    baskets = build_order_baskets(order_lines)
    roots = find_connected_components(
        find_spanning_edges(baskets, min_orders, confidence_divisor)
    ).toDF("product_id", "group_id")

    members = baskets.item_counts.selectExpr("item AS product_id").join(
        roots, "product_id", "left"
    )
    members = members.selectExpr(
        "product_id", "coalesce(group_id, product_id) AS group_id"
    )
    group_sizes = summarize(roots, ["group_id"], group_size="count(*) + 1")
    return balanced_join(members, group_sizes, ["group_id"], "left").selectExpr(
        "product_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def compute_product_centrality(order_lines: DataFrame) -> DataFrame:
    """Return the number of co-purchased products and the PageRank score for each product ever ordered with another."""
    baskets = build_order_baskets(order_lines)
    scores, degrees = run_concurrently(
        order_lines.sparkSession,
        lambda: compute_basket_pagerank(baskets),
        lambda: materialize(count_cooccurring_items(baskets), "partner-counts"),
    )
    return scores.join(degrees, "item").selectExpr(
        "item AS product_id", "n_partners AS n_links", "score"
    )
