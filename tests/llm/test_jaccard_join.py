"""Tests for the Jaccard join, its R-tree and its union-find against brute-force reference implementations."""

from fractions import Fraction
from itertools import pairwise
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import clustering
from tallyhouse.llm.count_tree import CountTree
from tallyhouse.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    join_similar,
)
from tallyhouse.llm.union_find import union_find
from tallyhouse.llm.words import tokenize_whitespace
from tests.building import table
from tests.comparing import components_of, normalize_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    find_similarity_components,
    word_shingles,
)


@pytest.fixture(scope="module")
def texts():
    """Generate near-threshold variants of many lengths, an edit chain, a loose cluster and boilerplate-heavy texts."""
    rng = Random(1)
    originals = [generate_text(rng, int(1.16**exponent)) for exponent in range(45)]
    variants = [
        apply_random_edits(rng, text, rng.randint(0, len(text) // 130))
        for text in originals
        for _ in range(3)
    ]
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    cluster_base = generate_text(rng, 150)
    boilerplate = generate_text(rng, 100)
    cluster = [
        apply_random_edits(rng, cluster_base, rng.randint(1, 5)) for _ in range(400)
    ]
    return (
        variants
        + chain
        + cluster
        + [f"{boilerplate} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)]
    )


def expected_rows(rows, width, threshold):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [word_shingles(text, width) for _, text in rows]
    roots = find_similarity_components(shingle_sets, threshold)
    return normalize_rows(
        (rows[index][0], len(shingle_sets[index]), rows[root][0], index == root)
        for index, root in roots.items()
    )


def collect_components(docs, *args):
    return collect_sorted_rows(
        find_near_duplicates(docs, *args).select(
            "doc_id", "n_shingles", "component_id", "kept"
        )
    )


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (2, "0.5")])
def test_components_match_brute_force(spark, texts, width, threshold):
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert collect_components(
        create_documents_df(spark, rows), width, float(threshold)
    ) == expected_rows(rows, width, threshold)


def test_components_match_brute_force_with_large_scale_plans(
    spark, large_scale, monkeypatch, texts
):
    monkeypatch.setattr(clustering, "_BLOCK_NODES", (16, 16))
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert collect_components(
        create_documents_df(spark, rows), 5, 0.8
    ) == expected_rows(rows, 5, "0.8")


def test_threshold_is_inclusive_at_every_set_size(spark):
    def make_text(pair_id, n_words):
        return " ".join(f"{pair_id}w{n}" for n in range(n_words))

    specs = [(k, n_words) for k in range(1, 40) for n_words in (20 * k, 17 * k - k % 2)]
    actual = collect_components(
        create_documents_df(spark, enumerate(make_text(*spec) for spec in specs)),
        1,
        0.85,
    )
    assert [doc_id for doc_id, *_, kept in actual if not kept] == list(range(3, 78, 4))


@pytest.fixture
def texts_compared(monkeypatch):
    """Record the number of texts passed to ``clustering._compare`` in each round."""
    original_compare = clustering._compare
    row_counts = []

    def count_and_compare(tiles, *args):
        row_counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(clustering, "_compare", count_and_compare)
    return row_counts


def test_comparisons_scale_linearly_for_large_near_duplicate_cluster(
    spark, texts_compared
):
    docs = spark.range(10_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(Random(2), 60)} ', id) AS text"
    )
    assert collect_sorted_rows(drop_near_duplicates(docs).select("doc_id")) == [(0,)]
    assert sum(texts_compared) < 8 * 10_000


def test_long_unrelated_documents_are_never_compared(spark, texts_compared):
    words_expr = "transform(sequence(1, 3000 + 10 * id), n -> concat(id, 'w', n))"
    docs = spark.range(150).selectExpr(
        "id AS doc_id", f"concat_ws(' ', {words_expr}) AS text"
    )
    assert drop_near_duplicates(docs).count() == 150
    assert sum(texts_compared) == 0


def test_keeps_one_row_per_component_with_all_columns(spark):
    expected_df = create_documents_df(
        spark, [row for row in dict.fromkeys(EDGE_CASE_ROWS) if row != (None, "one")]
    )
    deduped_df = drop_near_duplicates(create_documents_df(spark, EDGE_CASE_ROWS))
    assert (deduped_df.columns, collect_sorted_rows(deduped_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_count_tree_finds_all_similar_sets_with_few_false_positives(texts):
    shingle_sets = tokenize_whitespace(pa.array(texts[:200])).shingle_sets(4)
    tree = CountTree(shingle_sets, Fraction("0.85"))
    full_mask = np.ones(len(shingle_sets), bool)
    candidate_pairs = {
        (a, b)
        for a in range(len(shingle_sets))
        for b in tree.candidates(a, full_mask).tolist()
    }
    reference_sets = list(enumerate(word_shingles(text, 4) for text in texts[:200]))
    similar_pairs = {
        (a, b)
        for a, x in reference_sets
        for b, y in reference_sets
        if 100 * len(x & y) >= 85 * len(x | y)
    }
    assert similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < 2 * len(similar_pairs)


def test_union_find_merges_components_across_tasks(spark):
    chain = Random(3).sample(range(1000), 200)
    edges = [
        *pairwise(chain[:150]),
        *pairwise(chain[150:]),
        *((5000, leaf) for leaf in range(2000, 2050)),
    ] * 2
    roots_df = union_find(
        table(spark, "low bigint, high bigint", map(sorted, edges)).repartition(6),
        links_per_task=50,
    )
    expected = components_of({node for edge in edges for node in edge}, edges)
    assert collect_sorted_rows(roots_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_corpus(spark):
    assert collect_components(create_documents_df(spark, [])) == []


def test_join_returns_each_similar_class_pair_once(spark):
    rng = Random(12)
    cluster_base = generate_text(rng, 80)
    texts = [
        apply_random_edits(rng, cluster_base, rng.randint(0, 2)) for _ in range(400)
    ]
    for length in (3, 12, 30, 70, 200):
        base = generate_text(rng, length)
        texts += [
            base,
            base.upper(),
            *(apply_random_edits(rng, base, n_edits) for n_edits in (1, 1, 2, 4)),
        ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    shingle_sets = [
        (doc_id, frozenset(word_shingles(text, 5))) for doc_id, text in rows
    ]
    class_ids = {}
    for doc_id, shingle_set in sorted(
        shingle_sets, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        class_ids.setdefault(shingle_set, doc_id)
    expected_pairs = [
        (*sorted([class_ids[a], class_ids[b]]), len(a & b) / len(a | b))
        for a, b in combinations(class_ids, 2)
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]

    members_df, pairs_df = join_similar(create_documents_df(spark, rows))
    assert len(expected_pairs) > 1000
    assert collect_sorted_rows(
        pairs_df.select("left_id", "right_id", "similarity")
    ) == normalize_rows(expected_pairs)
    expected_members = [
        (doc_id, len(shingle_set), class_ids[shingle_set] if shingle_set else doc_id)
        for doc_id, shingle_set in shingle_sets
    ]
    assert collect_sorted_rows(
        members_df.select("doc_id", "n_shingles", "class_id")
    ) == normalize_rows(expected_members)


def test_join_handles_empty_corpus(spark):
    assert [
        collect_sorted_rows(df) for df in join_similar(create_documents_df(spark, []))
    ] == [[], []]
