"""Market basket analysis: item co-occurrence and frequent itemsets.

Results are exact for baskets of any size. Only baskets of up to ``spark.tallyhouse.largeBasketItems`` items are
exploded directly into pairs, which bounds the fan-out per row; each function documents how it handles larger ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.aggregates import count_by_key, summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.ordering import top_k
from tallyhouse.scratch import materialize


@dataclass(frozen=True)
class Baskets:
    """Materialized basket-item rows and their summary statistics.

    Attributes:
        holdings: The distinct (basket, item) rows.
        small: The rows of baskets small enough to explode directly into pairs.
        large: The remaining rows, with their basket's ``size``; None if there are no large baskets.
        item_counts: (item, n), the number of baskets that contain each item.
    """

    holdings: DataFrame
    small: DataFrame
    large: DataFrame | None
    item_counts: DataFrame
    n_baskets: int


def materialize_baskets(df: DataFrame) -> Baskets:
    """Deduplicate (basket, item) rows and build ``Baskets``. Items must be integers, and both columns non-null."""
    spark = df.sparkSession
    basket_items = materialize(df.select("basket", "item").distinct(), "holdings")
    sizes = summarize(basket_items, ["basket"], size="count(*)")
    item_counts, (n_baskets, max_size) = run_concurrently(
        spark,
        lambda: materialize(count_by_key(basket_items, "item"), "item-counts"),
        sizes.selectExpr("count(*)", "coalesce(max(size), 0)").first,
    )
    size_threshold = settings.get_large_basket_items(spark)
    if max_size <= size_threshold:
        return Baskets(basket_items, basket_items, None, item_counts, n_baskets)
    large_sizes = materialize(sizes.filter(f"size > {size_threshold}"), "basket-sizes")
    with_sizes = materialize(
        balanced_join(basket_items, large_sizes, ["basket"], "left"), "sized-holdings"
    )
    small_baskets = with_sizes.filter("size IS NULL").drop("size")
    large_baskets = with_sizes.filter("size IS NOT NULL")
    return Baskets(basket_items, small_baskets, large_baskets, item_counts, n_baskets)


def find_frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return (item_a, item_b, n, n_a, n_b) for item pairs that co-occur in at least ``min_support`` baskets.

    ``item_a`` is the lower id, ``n`` is the pair's support count, and ``n_a`` and ``n_b`` are those of each item.
    Items in fewer than ``min_support`` baskets cannot qualify, and are pruned before pairs are generated.
    """
    frequent_items = baskets.item_counts.filter(f"n >= {min_support:d}")
    cooccurrences = _explode_small_basket_pairs(
        _filter_by_items(baskets.small, frequent_items)
    )
    if baskets.large is None:
        pair_counts = count_by_key(cooccurrences, "item_a", "item_b")
    else:
        pair_counts = _count_pairs_with_prefix_filter(
            cooccurrences, _filter_by_items(baskets.large, frequent_items), min_support
        )
    pairs = materialize(pair_counts.filter(f"n >= {min_support:d}"), "shared-pairs")
    for side in "ab":
        pairs = balanced_join(
            pairs,
            frequent_items.toDF(f"item_{side}", f"n_{side}"),
            [f"item_{side}"],
            "inner",
        )
    return pairs.select("item_a", "item_b", "n", "n_a", "n_b")


def find_spanning_edges(
    baskets: Baskets, min_support: int, support_divisor: int
) -> DataFrame:
    """Return distinct (low, high) edges that preserve the connected components of the co-occurrence graph.

    Two items are adjacent if they co-occur in at least ``min_support`` baskets and at least ``1 / support_divisor``
    of each item's baskets. Pairs that co-occur in a small basket are counted individually. All other edges depend
    only on large baskets, where items with the same baskets and support threshold are collapsed into one group.
    """
    if baskets.large is None:
        edges = find_frequent_pairs(baskets, min_support).filter(
            f"n * {support_divisor:d} >= greatest(n_a, n_b)"
        )
        return edges.selectExpr("item_a AS low", "item_b AS high")
    threshold_expr = f"greatest({min_support:d}, (n + {support_divisor - 1:d}) div {support_divisor:d})"
    items = baskets.item_counts.filter(f"n >= {min_support:d}").join(
        _fingerprint_large_basket_sets(baskets.large), "item", "left"
    )
    items = items.selectExpr(
        "item",
        f"{threshold_expr} AS need",
        "basket_set",
        "coalesce(basket_set.n, 0) AS n_large",
    )
    items = materialize(items, "item-needs")
    edges = _find_small_basket_edges(baskets, items).union(
        _find_large_basket_edges(baskets, items, min_support)
    )
    return edges.distinct()


def count_cooccurring_items(baskets: Baskets) -> DataFrame:
    """Return (item, n_partners), the number of distinct other items that co-occur with each item.

    If all baskets are small, they are encoded as bitmaps of 64-bit words, and each item's basket bitmaps are ORed
    together. For large baskets, the union is computed once per distinct set of baskets.
    """
    if baskets.large is not None:
        return _count_cooccurring_items_with_large_baskets(baskets)
    basket_items = baskets.holdings
    item_bits = basket_items.selectExpr(
        "basket", "shiftright(item, 6) AS word", "shiftleft(1L, int(item & 63)) AS bit"
    )
    basket_bitmaps = summarize(item_bits, ["basket", "word"], bits="bit_or(bit)")
    neighbor_bitmaps = summarize(
        basket_items.join(basket_bitmaps, "basket"),
        ["item", "word"],
        bits="bit_or(bits)",
    )
    return summarize(neighbor_bitmaps, ["item"], n_partners="sum(bit_count(bits)) - 1")


def find_top_cooccurring_items(
    baskets: Baskets, min_support: int, k: int, score_expr: str
) -> DataFrame:
    """Return (item, other, popularity, n) for each item's top ``k`` co-occurring items that meet ``min_support``.

    ``score_expr`` is a SQL expression that must increase with both ``n``, the co-occurrence count, and ``popularity``,
    the basket count of ``other``. The lower id wins ties. When pairing within large baskets, items that occur in the
    same large baskets are collapsed into one group.
    """
    order_by = [F.expr(score_expr).desc(), F.asc("other")]
    if baskets.large is None:
        pairs = find_frequent_pairs(baskets, min_support)
    else:
        pairs = _find_top_k_candidates(baskets, min_support, k, order_by)
    directed_pairs = pairs.selectExpr(
        "stack(2, item_a, item_b, n_b, item_b, item_a, n_a) AS (item, other, popularity)",
        "n",
    )
    return top_k(directed_pairs, ["item"], order_by, k, "rank").drop("rank")


def find_cooccurrences(basket_items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each ``pairs`` row (item, other, ...) once per basket containing both. Probes the baskets of ``item``."""
    probes = balanced_join(
        basket_items.select("basket", "item"),
        pairs,
        ["item"],
        "inner",
        many_to_many=True,
    )
    return probes.join(
        basket_items.selectExpr("basket", "item AS other"),
        ["basket", "other"],
        "left_semi",
    ).drop("basket")


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int
) -> DataFrame:
    """Return (items, n) for sorted itemsets of 2 to ``max_size`` items found in at least ``min_support`` baskets.

    Itemsets are extended one item at a time, rarest item first (Apriori; Agrawal and Srikant, 1994). A basket
    containing a frequent itemset is probed only for candidate extensions, so its subsets are never enumerated.
    """
    rarest_first_expr = (
        "if(n_a <= n_b, array(item_a, item_b), array(item_b, item_a)) AS items"
    )
    levels = [
        materialize(
            find_frequent_pairs(baskets, min_support).selectExpr(
                rarest_first_expr, "n"
            ),
            "frequent-sets",
        )
    ]
    frequent_pairs = levels[0].selectExpr("items[0] AS last", "items[1] AS item")
    paired_items = levels[0].selectExpr("explode(items) AS item").distinct()
    basket_items = materialize(
        _merge_duplicate_baskets(baskets, paired_items), "paired-holdings"
    )

    singletons = basket_items.selectExpr("basket", "array(item) AS items", "copies")
    occurrences = _extend_itemsets(
        singletons,
        frequent_pairs.selectExpr("array(last) AS items", "item"),
        basket_items,
    )
    for _ in range(3, max_size + 1):
        occurrences = materialize(
            _extend_itemsets(
                occurrences,
                _generate_candidate_extensions(levels[-1], frequent_pairs),
                basket_items,
            ),
            "set-occurrences",
        )
        frequent_itemsets = summarize(occurrences, ["items"], n="sum(copies)").filter(
            f"n >= {min_support:d}"
        )
        levels.append(materialize(frequent_itemsets, "frequent-sets"))
    return reduce(DataFrame.union, levels).selectExpr("sort_array(items) AS items", "n")


def _filter_by_items(basket_items: DataFrame, items: DataFrame) -> DataFrame:
    return balanced_join(basket_items, items.select("item"), ["item"], "inner")


def _collect_basket_items(small_baskets: DataFrame) -> DataFrame:
    """Return (basket, items) with the items sorted ascending. The small-basket size limit bounds the arrays."""
    return summarize(
        small_baskets.repartition("basket"),
        ["basket"],
        items="sort_array(collect_list(item))",
    )


def _explode_small_basket_pairs(small_baskets: DataFrame) -> DataFrame:
    """Return one (item_a, item_b) row for each small basket that contains both items."""
    exploded = _collect_basket_items(small_baskets).selectExpr(
        "items", "posexplode(items) AS (place, item_b)"
    )
    return exploded.selectExpr("explode(slice(items, 1, place)) AS item_a", "item_b")


def _fingerprint_large_basket_sets(large_baskets: DataFrame) -> DataFrame:
    """Return (item, basket_set) with each item's large-basket count, a 128-bit hash of that set, and its largest."""
    hash_fields = "bit_xor(xxhash64(1, basket)) AS low_bits, bit_xor(xxhash64(2, basket)) AS high_bits"
    largest_field = "max(struct(size, basket)) AS largest"
    return summarize(
        large_baskets,
        ["item"],
        basket_set=f"struct(count(*) AS n, {hash_fields}, {largest_field})",
    )


def _with_group_leaders(items: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``leader``, the lowest item id with the same ``keys``, and ``n_alike``, the group size, then materialize."""
    leaders = materialize(
        summarize(items, keys, leader="min(item)", n_alike="count(*)"), "leaders"
    )
    return materialize(balanced_join(items, leaders, keys, "inner"), "led-items")


def _find_small_basket_edges(baskets: Baskets, items: DataFrame) -> DataFrame:
    """Find edges by counting pairs in small baskets, then probing the large baskets of whichever item has fewer."""
    pairs = count_by_key(
        _explode_small_basket_pairs(_filter_by_items(baskets.small, items)),
        "item_a",
        "item_b",
    )
    pairs = _with_min_support(materialize(pairs, "small-pairs"), items).filter(
        "n + least(n_large_a, n_large_b) >= need"
    )
    probe_order_expr = (
        "if(n_large_a <= n_large_b, array(item_a, item_b), array(item_b, item_a))"
    )
    pairs = materialize(
        pairs.selectExpr(
            f"{probe_order_expr}[0] AS item",
            f"{probe_order_expr}[1] AS other",
            "need",
            "n",
        ),
        "possible-ties",
    )
    large_cooccurrences = find_cooccurrences(
        baskets.large, pairs.filter("n < need")
    ).withColumn("n", F.lit(1))
    edges = summarize(
        pairs.unionByName(large_cooccurrences), ["item", "other", "need"], n="sum(n)"
    ).filter("n >= need")
    return edges.selectExpr(
        "least(item, other) AS low", "greatest(item, other) AS high"
    )


def _find_large_basket_edges(
    baskets: Baskets, items: DataFrame, min_support: int
) -> DataFrame:
    """Connect equivalent items to their group leader, and generate pairs only among the leaders."""
    with_leaders = _with_group_leaders(
        items.filter("n_large >= need"), ["basket_set", "need"]
    )
    leader_baskets = materialize_baskets(
        _filter_by_items(baskets.large, with_leaders.filter("item = leader"))
    )
    leader_edges = _with_min_support(
        find_frequent_pairs(leader_baskets, min_support), items
    ).filter("n >= need")
    return leader_edges.select("item_a", "item_b").union(
        with_leaders.filter("leader < item").select("leader", "item")
    )


def _with_min_support(pairs: DataFrame, items: DataFrame) -> DataFrame:
    for side in "ab":
        item_stats = items.selectExpr(
            *(f"{name} AS {name}_{side}" for name in ("item", "need", "n_large"))
        )
        pairs = balanced_join(pairs, item_stats, [f"item_{side}"], "inner")
    return pairs.selectExpr("*", "greatest(need_a, need_b) AS need")


def _find_top_k_candidates(
    baskets: Baskets, min_support: int, k: int, order_by: list[Column]
) -> DataFrame:
    """Return the frequent pairs that co-occur in a small basket or rank in the top ``k`` on large baskets alone.

    The schema matches ``find_frequent_pairs``, but the two items may be in either order.
    """
    items = baskets.item_counts.filter(f"n >= {min_support:d}").join(
        _fingerprint_large_basket_sets(baskets.large), "item", "left"
    )
    items = items.selectExpr(
        "item", "n AS popularity", "basket_set", "coalesce(basket_set.n, 0) AS n_large"
    )
    items = materialize(items, "item-sets")
    small_cooccurrences = _explode_small_basket_pairs(
        _filter_by_items(baskets.small, items)
    ).selectExpr("*", "1L AS n")
    large_candidates = _find_top_k_in_large_baskets(
        baskets, items, min_support, k, order_by
    )
    pairs = small_cooccurrences.union(
        large_candidates.selectExpr("least(item, other)", "greatest(item, other)", "0L")
    )
    pairs = materialize(
        summarize(pairs, ["item_a", "item_b"], n="sum(n)"), "small-pairs"
    )
    for side in "ab":
        item_stats = items.selectExpr(
            f"item AS item_{side}", f"struct(n_large, item, popularity) AS {side}"
        )
        pairs = balanced_join(pairs, item_stats, [f"item_{side}"], "inner")
    # Probe the large baskets of whichever item has fewer of them.
    pairs = pairs.selectExpr("least(a, b) AS few", "greatest(a, b) AS many", "n")
    pair_exprs = [
        "few.item",
        "many.item AS other",
        "few.popularity AS n_a",
        "many.popularity AS n_b",
    ]
    pairs = materialize(
        pairs.filter(f"n + few.n_large >= {min_support:d}").selectExpr(
            *pair_exprs, "n"
        ),
        "contenders",
    )
    large_cooccurrences = find_cooccurrences(baskets.large, pairs).withColumn(
        "n", F.lit(1)
    )
    pair_counts = summarize(
        pairs.unionByName(large_cooccurrences),
        ["item", "other", "n_a", "n_b"],
        n="sum(n)",
    )
    return pair_counts.filter(f"n >= {min_support:d}").selectExpr(
        "item AS item_a", "other AS item_b", "n", "n_a", "n_b"
    )


def _find_top_k_in_large_baskets(
    baskets: Baskets, items: DataFrame, min_support: int, k: int, order_by: list[Column]
) -> DataFrame:
    """Return (item, other) candidates covering each item's top ``k``, counting only large-basket co-occurrences.

    Items in the same group then differ only in popularity, so only each group's top ``k + 1`` can qualify. The extra
    candidate is needed because one of them may be the item itself.
    """
    with_leaders = _with_group_leaders(
        items.filter(f"n_large >= {min_support:d}"), ["basket_set"]
    )
    leaders = with_leaders.filter("item = leader")
    leader_pairs = find_frequent_pairs(
        materialize_baskets(_filter_by_items(baskets.large, leaders)), min_support
    )
    leader_pairs = leader_pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (leader, other_leader)", "n"
    )
    leader_pairs = leader_pairs.union(leaders.select("leader", "item", "n_large"))
    members = with_leaders.selectExpr(
        "leader AS other_leader", "item AS other", "popularity"
    )
    top_members = top_k(
        members, ["other_leader"], [F.desc("popularity"), "other"], k + 1, "rank"
    ).drop("rank")
    candidates = balanced_join(
        leader_pairs, materialize(top_members, "foremost"), ["other_leader"], "inner"
    )
    top_candidates = materialize(
        top_k(candidates, ["leader"], order_by, k + 1, "rank").select(
            "leader", "other"
        ),
        "best-offers",
    )
    return (
        balanced_join(
            with_leaders.select("item", "leader"), top_candidates, ["leader"], "inner"
        )
        .filter("item != other")
        .drop("leader")
    )


def _count_cooccurring_items_with_large_baskets(baskets: Baskets) -> DataFrame:
    """Sum three disjoint counts of co-occurring items: from the largest basket, other large baskets, and small ones.

    Items that occur in the same large baskets are grouped, and the first two counts are computed once per group leader.
    """
    fingerprints = materialize(
        _fingerprint_large_basket_sets(baskets.large), "basket-sets"
    )
    with_leaders = _with_group_leaders(fingerprints, ["basket_set"]).selectExpr(
        "*", "basket_set.largest.basket AS largest"
    )
    leaders = with_leaders.filter("item = leader").select(
        "item", "leader", "largest", "n_alike"
    )
    leader_baskets = materialize(
        balanced_join(baskets.large, leaders, ["item"], "inner"), "leader-holdings"
    )
    largest_basket_lookup = leader_baskets.selectExpr(
        "basket AS largest", "leader AS other"
    )

    other_leaders = leader_baskets.selectExpr("basket", "leader AS other", "n_alike")
    remaining_baskets = leader_baskets.filter("basket != largest").select(
        "basket", "leader", "largest"
    )
    leader_pairs = (
        balanced_join(
            remaining_baskets, other_leaders, ["basket"], "inner", many_to_many=True
        )
        .drop("basket")
        .distinct()
    )
    pairs_outside_largest = materialize(
        leader_pairs.join(largest_basket_lookup, ["largest", "other"], "left_anti"),
        "beyond-largest",
    )
    partial_counts = (
        leader_baskets.filter("basket = largest")
        .select("leader", "size")
        .union(pairs_outside_largest.select("leader", "n_alike"))
    )
    leader_counts = materialize(
        summarize(partial_counts, ["leader"], n="sum(size) - 1"), "large-partners"
    )

    pairs = _explode_small_basket_pairs(baskets.small).distinct()
    pairs = pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, other)"
    )
    pairs = balanced_join(
        pairs, with_leaders.select("item", "leader", "largest"), ["item"], "left"
    )
    pairs = balanced_join(
        pairs,
        with_leaders.selectExpr("item AS other", "leader AS other_leader"),
        ["other"],
        "left",
    )
    pairs = pairs.selectExpr("item", "leader", "largest", "other_leader AS other")
    pairs = materialize(count_by_key(pairs, *pairs.columns), "small-partners")
    pairs = balanced_join(
        pairs,
        largest_basket_lookup.selectExpr("*", "true AS is_in_largest"),
        ["largest", "other"],
        "left",
    )
    pairs = balanced_join(
        pairs,
        pairs_outside_largest.select("leader", "other", "n_alike"),
        ["leader", "other"],
        "left",
    )

    small_only_counts = pairs.filter(
        "is_in_largest IS NULL AND n_alike IS NULL"
    ).select("item", "n")
    large_counts = balanced_join(
        with_leaders, leader_counts, ["leader"], "inner"
    ).select("item", "n")
    zero_counts = baskets.item_counts.selectExpr("item", "0L AS n")
    return summarize(
        zero_counts.union(small_only_counts).union(large_counts),
        ["item"],
        n_partners="sum(n)",
    )


def _count_pairs_with_prefix_filter(
    cooccurrences: DataFrame, large_baskets: DataFrame, min_support: int
) -> DataFrame:
    """Return (item_a, item_b, n) counts from small-basket co-occurrences and the item rows of large baskets.

    Uses the prefix filter from set-similarity joins (Chaudhuri et al., 2006). Each item's ``min_support - 1``
    largest baskets form its suffix. A frequent pair's smallest shared basket is always in both prefixes, so
    suffixes are never exploded into pairs, only probed for the candidates generated from the prefixes.
    """
    suffixes = top_k(
        large_baskets, ["item"], [F.desc("size"), "basket"], min_support - 1, "rank"
    ).drop("size")
    flagged_baskets = large_baskets.join(
        suffixes, ["basket", "item"], "left"
    ).selectExpr("* EXCEPT (rank)", "rank IS NOT NULL AS aside")
    flagged_baskets = materialize(flagged_baskets, "large-baskets")
    cooccurrences = cooccurrences.union(
        _explode_pairs_in_blocks(flagged_baskets.filter("NOT aside"))
    )
    candidates = materialize(
        count_by_key(cooccurrences, "item_a", "item_b"), "candidate-pairs"
    )
    return summarize(
        candidates.union(_find_suffix_cooccurrences(candidates, flagged_baskets)),
        ["item_a", "item_b"],
        n="sum(n)",
    )


def _explode_pairs_in_blocks(large_baskets: DataFrame) -> DataFrame:
    """Generate pairs from prefix-filtered large baskets, salting the self-join to spread each basket across tasks."""
    spark = large_baskets.sparkSession
    n_blocks_expr = f"(size div {settings.get_large_basket_items(spark)} + 1)"
    salted = large_baskets.selectExpr(
        "basket", "item AS item_a", f"pmod(xxhash64(item), {n_blocks_expr}) AS block"
    )
    replicated = large_baskets.selectExpr(
        "basket",
        "item AS item_b",
        f"explode(sequence(0L, {n_blocks_expr} - 1)) AS block",
    )
    repartitioned = salted.repartition(
        settings.get_shuffle_partitions(spark), "basket", "block"
    ).hint("shuffle_hash")
    return (
        repartitioned.join(replicated, ["basket", "block"])
        .filter("item_a < item_b")
        .select("item_a", "item_b")
    )


def _find_suffix_cooccurrences(
    candidates: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Return (item_a, item_b, 1) for each basket that contains a candidate pair and is in either item's suffix."""
    directed_pairs = candidates.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, other)"
    )
    probes = balanced_join(
        directed_pairs,
        large_baskets.filter("aside").select("item", "basket"),
        ["item"],
        "inner",
    )
    matches = balanced_join(
        probes,
        large_baskets.selectExpr("basket", "item AS other", "aside"),
        ["basket", "other"],
        "inner",
    )
    return matches.filter("NOT aside OR item < other").selectExpr(
        "least(item, other)", "greatest(item, other)", "1L"
    )


def _merge_duplicate_baskets(baskets: Baskets, items: DataFrame) -> DataFrame:
    """Return (basket, item, copies) rows filtered to ``items``.

    After filtering, small baskets with fewer than three items are dropped and identical ones are deduplicated.
    """
    item_arrays = _collect_basket_items(_filter_by_items(baskets.small, items)).filter(
        "size(items) > 2"
    )
    deduplicated = summarize(
        item_arrays, ["items"], basket="min(basket)", copies="count(*)"
    )
    basket_items = deduplicated.selectExpr("basket", "explode(items) AS item", "copies")
    if baskets.large is None:
        return basket_items
    return basket_items.union(
        _filter_by_items(baskets.large, items).selectExpr("basket", "item", "1L")
    )


def _generate_candidate_extensions(
    itemsets: DataFrame, frequent_pairs: DataFrame
) -> DataFrame:
    """Return (items, item) candidates where the item is frequent with both the itemset's last item and its prefix."""
    with_last_item = itemsets.selectExpr("items", "element_at(items, -1) AS last")
    candidates = balanced_join(
        with_last_item, frequent_pairs, ["last"], "inner", many_to_many=True
    )
    with_siblings = candidates.selectExpr(
        "items",
        "item",
        "array_append(slice(items, 1, size(items) - 1), item) AS sibling",
    )
    extensions = with_siblings.join(
        itemsets.selectExpr("items AS sibling"), "sibling", "left_semi"
    ).drop("sibling")
    return materialize(extensions, "set-extensions")


def _extend_itemsets(
    occurrences: DataFrame, extensions: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Extend each (basket, items, copies) occurrence by each candidate item that its basket contains."""
    probes = balanced_join(
        occurrences, extensions, ["items"], "inner", many_to_many=True
    )
    matches = probes.join(basket_items, ["basket", "item"], "left_semi")
    return matches.selectExpr("basket", "array_append(items, item) AS items", "copies")
