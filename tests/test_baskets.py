"""Tests for frequent pairs, itemsets, connected components and centrality against brute-force results."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tallyhouse import scratch
from tallyhouse.models.recommendations import recommend
from tallyhouse.operators.baskets import (
    find_frequent_itemsets,
    count_cooccurring_items,
    find_frequent_pairs,
    find_spanning_edges,
    materialize_baskets,
)
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.pagerank import compute_basket_pagerank
from tallyhouse.plans.bought_together import build_order_baskets, find_product_groups
from tallyhouse.queries.baskets import product_centrality
from tests.building import table
from tests.comparing import components_of, normalize_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def contents():
    rng = Random(6)
    items = [*range(-3, 12), 63, 64, 2**40, *range(100, 112)]
    sizes = [1] * 10 + [2, 3, 4] * 12 + [7, 8, 9, 12, 12, len(items)]
    return [sorted(rng.sample(items, size)) for size in sizes] + [
        [500],
        [600, 601],
        *[[1, 2, 700, 701]] * 3,
    ]


@pytest.fixture
def baskets(spark, either_scale, contents):
    rows = [(basket, item) for basket, items in enumerate(contents) for item in items]
    return materialize_baskets(
        table(spark, "basket bigint, item bigint", rows + rows[::5])
    )


def count_itemsets(contents, size) -> Counter:
    return Counter(subset for items in contents for subset in combinations(items, size))


def exact_pagerank(contents) -> dict:
    pair_counts = count_itemsets(contents, 2)
    items = sorted({item for pair in pair_counts for item in pair})
    weights = np.array(
        [[pair_counts[min(a, b), max(a, b)] for a in items] for b in items]
    )
    coefficients = np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            items, np.linalg.solve(coefficients, np.full(len(items), 0.15 / len(items)))
        )
    )


def exact_partner_counts(contents) -> Counter:
    return Counter(item for pair in count_itemsets(contents, 2) for item in pair)


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs_match_brute_force(baskets, contents, min_shared):
    support = Counter(item for items in contents for item in items)
    expected = [
        (a, b, n, support[a], support[b])
        for (a, b), n in count_itemsets(contents, 2).items()
        if n >= min_shared
    ]
    assert collect_sorted_rows(
        find_frequent_pairs(baskets, min_shared)
    ) == normalize_rows(expected)


def test_frequent_itemsets_match_brute_force(baskets, contents):
    expected = [
        (items, n)
        for size in (2, 3, 4)
        for items, n in count_itemsets(contents, size).items()
        if n >= 3
    ]
    assert any(len(items) == 4 for items, _ in expected)
    assert collect_sorted_rows(find_frequent_itemsets(baskets, 3, 4)) == normalize_rows(
        expected
    )


def test_cooccurring_item_counts_and_pagerank_match_brute_force(baskets, contents):
    assert dict(collect_sorted_rows(count_cooccurring_items(baskets))) == {
        **exact_partner_counts(contents),
        500: 0,
    }
    assert dict(collect_sorted_rows(compute_basket_pagerank(baskets))) == pytest.approx(
        exact_pagerank(contents), rel=0.001
    )


def test_handles_basket_with_five_billion_pairs(spark):
    large_basket_df = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    baskets = materialize_baskets(
        large_basket_df.union(
            table(spark, "basket bigint, item bigint", [(1, 5), (1, 6), (1, -1)])
        )
    )
    assert collect_sorted_rows(find_frequent_pairs(baskets, 2)) == [(5, 6, 2, 2, 2)]
    assert collect_sorted_rows(
        count_cooccurring_items(baskets).groupBy("n_partners").count()
    ) == [(2, 1), (99_999, 99_998), (100_000, 2)]


@pytest.mark.parametrize(("min_shared", "one_in"), [(2, 2), (4, 3)])
def test_spanning_edges_preserve_connected_components(
    spark, baskets, contents, min_shared, one_in
):
    support = Counter(item for items in contents for item in items)
    pair_counts = count_itemsets(contents, 2).items()
    edges = [
        (a, b)
        for (a, b), n in pair_counts
        if n >= min_shared and n * one_in >= max(support[a], support[b])
    ]
    spanning_edges = collect_sorted_rows(
        find_spanning_edges(baskets, min_shared, one_in)
    )
    assert edges and set(spanning_edges) <= set(edges)
    assert components_of(support, spanning_edges) == components_of(support, edges)


@pytest.fixture
def two_huge_orders(spark, monkeypatch):
    """Build two orders of 20,000 sparse product IDs, 15,000 in common. Fail if a scratch table exceeds 300,000 rows."""
    original_store = scratch._store

    def store_with_size_check(rows, path):
        assert (stored_df := original_store(rows, path)).count() <= 300_000
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_with_size_check)
    order_ids_expr = "filter(array(if(id < 20000, 1, 0), if(id >= 5000, 2, 0), 11 + id div 2 * 5), order_id -> order_id > 0)"
    return spark.range(25_000).selectExpr(
        f"explode({order_ids_expr}) AS sales_order_id",
        "1000 * id AS product_id",
        "1 AS order_qty",
    )


def test_product_groups_scale_to_large_orders(two_huge_orders):
    assert collect_sorted_rows(
        find_product_groups(two_huge_orders).groupBy("group_size").count()
    ) == [(2, 10_000), (15_000, 15_000)]


def test_cooccurring_item_counts_scale_to_large_orders(two_huge_orders):
    counts_df = (
        count_cooccurring_items(build_order_baskets(two_huge_orders))
        .groupBy("n_partners")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(19_999, 10_000), (24_999, 15_000)]


def test_recommendations_scale_to_large_orders(two_huge_orders):
    assert (
        recommend(two_huge_orders).rows.filter("product_id != suggested_id").count()
        == 5 * 25_000
    )


def test_connected_components_of_path_star_and_cycle(spark):
    path_nodes = Random(7).sample(range(1000, 1100), 100)
    edges = [
        *pairwise(path_nodes),
        *((50, leaf) for leaf in range(20, 40)),
        *pairwise([-1, 3, 2, 4, -1]),
    ]
    roots_df = find_connected_components(
        table(spark, "low bigint, high bigint", map(sorted, edges))
    )
    components = [sorted(path_nodes), [*range(20, 40), 50], [-1, 2, 3, 4]]
    assert collect_sorted_rows(roots_df) == normalize_rows(
        (node, component[0]) for component in components for node in component[1:]
    )


def test_product_centrality_on_edge_case_orders(spark, awkward_dir):
    orders_sql = """SELECT list_sort(list(DISTINCT product_id)) FROM order_details
                WHERE order_qty > 0 AND product_id IS NOT NULL GROUP BY sales_order_id"""
    contents = [products for (products,) in run_sql(awkward_dir, orders_sql)]
    rows = collect_sorted_rows(product_centrality(spark, awkward_dir))
    assert {product: degree for product, degree, _ in rows} == exact_partner_counts(
        contents
    )
    assert {product: score for product, _, score in rows} == pytest.approx(
        exact_pagerank(contents), rel=0.001
    )
