"""Tests that keyword extraction stays exact and limits shuffling when only part of the vocabulary can be broadcast."""

import random
from collections import Counter, defaultdict
from math import log

import pytest

from tallyhouse import settings
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.ordering import prune_top_k_candidates
from tallyhouse.operators.sizing import find_broadcast_cutoff, fits_broadcast
from tallyhouse.plans import search
from tallyhouse.settings import session_settings
from tests.building import table


@pytest.fixture(scope="module")
def documents():
    """Generate synthetic documents with Zipf-distributed words: a few common and many rare."""
    rng = random.Random(0)
    words, weights = zip(*((f"w{rank}", 1 / rank) for rank in range(1, 2000)))
    return [
        (doc_id, " ".join(rng.choices(words, weights, k=rng.randint(1, 400))))
        for doc_id in range(120)
    ]


def brute_force_top_keywords(documents, k=5):
    term_counts = [
        (doc_id, word, n)
        for doc_id, text in documents
        for word, n in Counter(text.split()).items()
    ]
    doc_freq = Counter(word for _, word, _ in term_counts)
    n_documents = len({doc_id for doc_id, _, _ in term_counts})
    scored_terms = defaultdict(list)
    for doc_id, word, n in term_counts:
        scored_terms[doc_id].append(
            (-round(n * log(n_documents / doc_freq[word]), 9), word, n, doc_freq[word])
        )
    return Counter(
        (doc, rank, *row[1:])
        for doc in scored_terms
        for rank, row in enumerate(sorted(scored_terms[doc])[:k], 1)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 5_000, 50_000, 5_000_000])
def test_keywords_match_brute_force_tf_idf(spark, documents, broadcast_bytes):
    rows = [
        *documents,
        *documents[:3],
        (None, "w1 w2 w900"),
        (None, "g f e d c b a"),
        (500, ""),
    ]
    conf = {
        settings.BROADCAST_BYTES: str(broadcast_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "150",
    }
    with session_settings(spark, conf):
        actual = (
            search.extract_keywords(table(spark, "documents", rows))
            .drop("score")
            .collect()
        )
    assert Counter(map(tuple, actual)) == brute_force_top_keywords(rows)


def test_candidates_are_pruned_before_join_when_vocabulary_exceeds_broadcast_limit(
    spark, documents, monkeypatch
):
    fact_row_counts = []

    def join_spy(facts, dimension, *args):
        assert not fits_broadcast(dimension)
        fact_row_counts.append(facts.count())
        return balanced_join(facts, dimension, *args)

    monkeypatch.setattr(search, "balanced_join", join_spy)
    with session_settings(spark, {settings.BROADCAST_BYTES: "50000"}):
        search.extract_keywords(table(spark, "documents", documents))
    assert (
        0
        < sum(fact_row_counts)
        < sum(len(set(text.split())) for _, text in documents) / 4
    )


def test_prunes_only_rows_that_cannot_reach_top_k(spark):
    expected = [
        ("a", 5, 5),
        (None, 1, 1),
        ("a", 4, 9),
        ("a", 0, 4),
        ("b", -3, -3),
        (None, 2, 2),
        ("a", 4, 4),
    ]
    candidates_df = table(
        spark,
        "name string, least int, most int",
        [("a", 3, 3), *expected, (None, 0, 0)],
    ).coalesce(1)
    assert (
        prune_top_k_candidates(candidates_df, "name", "least", "most", 2).collect()
        == expected
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "cutoff"), [(0, 100), (100, 3), (200, 1), (1000, 0)]
)
def test_rows_above_cutoff_fit_broadcast(spark, broadcast_bytes, cutoff):
    df = table(spark, "n bigint", [(1,), (3,), (3,), (10,), (100,)])
    with session_settings(spark, {settings.BROADCAST_BYTES: str(broadcast_bytes)}):
        assert find_broadcast_cutoff(df, "n") == cutoff
        assert fits_broadcast(df.filter(f"n > {cutoff}"))
