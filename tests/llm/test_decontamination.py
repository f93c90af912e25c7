"""Tests for benchmark decontamination: detection of injected items, false positives and Hamming search recall."""

from collections import Counter
from math import fsum, log1p
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from tallyhouse.llm.simhash import HammingIndex, RollingSimHash
from tests.building import table
from tests.comparing import normalize_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    shingles,
)


def create_benchmark_df(spark, items):
    return table(spark, "item_id bigint, text string", items)


def matches(docs, items, **options):
    return collect_sorted_rows(
        find_contamination(docs, items, **options).drop("doc_key")
    )


def brute_force_matches(texts, items, threshold):
    """Compute the expected output of ``matches`` by scoring every window of every text against every item."""
    items = [item.split() for item in items]
    item_frequency = Counter(shingle for item in items for shingle in shingles(item, 5))
    results = []
    for item_id, item in enumerate(items):
        width = min(len(item), 5)
        weights = {
            shingle: log1p(len(items) / item_frequency[shingle])
            for shingle in shingles(item, 5)
        }
        for doc_id, words in enumerate(map(str.split, texts)):
            windows = (
                shingles(words[start : start + len(item)], width)
                for start in range(len(words))
            )
            matched_weights = (
                fsum(weights.get(shingle, 0) for shingle in window)
                for window in windows
            )
            scores = [
                round(weight / fsum(weights.values()), 12) for weight in matched_weights
            ]
            if (best_score := max(scores, default=0)) >= threshold:
                best_starts = (
                    start for start, score in enumerate(scores) if score == best_score
                )
                first_word = next(
                    start
                    for start in best_starts
                    if tuple(words[start : start + width]) in weights
                )
                results.append(
                    (doc_id, item_id, first_word, pytest.approx(best_score, abs=1e-11))
                )
    return sorted(results)


@pytest.mark.parametrize("width", [1, 14, 255, 300])
def test_simhash_fingerprints_match_bitwise_majority(width):
    hashes = mix64(np.arange(2000) // 3)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    expected = [
        np.packbits(2 * bits[start : start + width].sum(axis=0) > width)
        for start in range(2001 - width)
    ]
    assert (
        RollingSimHash(hashes, width).fingerprints(width).tobytes()
        == np.array(expected).tobytes()
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 8])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = Random(radius)
    indexed_hashes = mix64(np.arange(300))
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2)))
        for _ in range(3000)
    ]
    query_hashes = np.tile(indexed_hashes, 10) ^ np.array(flip_masks, np.uint64)
    actual = {
        pair
        for indices in HammingIndex(indexed_hashes, radius).search(query_hashes)
        for pair in zip(*indices)
    }
    assert actual == set(
        zip(
            *np.nonzero(
                np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
            )
        )
    )


@pytest.mark.parametrize("block_words", [1500, 10**6])
def test_finds_items_of_any_length_at_any_offset(spark, block_words):
    rng = Random(6)
    items = [f"item{n} {generate_text(rng, n)}" for n in (*range(1, 70), 400)]
    rows, expected = [], []
    for n, item in enumerate(items):
        offset = 24_990 if n % 10 == 0 else rng.choice([0, 30])
        reformatted = item.upper().replace(" ", rng.choice([" ", ",\n", " ", " — "]))
        rows += [
            (
                n,
                f"{generate_text(rng, offset)} “{reformatted}” {generate_text(rng, n % 3)}",
            ),
            (1000 + n, generate_text(rng, 300)),
        ]
        expected.append((n, n, offset, 1.0))
    assert (
        matches(
            create_documents_df(spark, rows),
            create_benchmark_df(spark, enumerate(items)),
            block_words=block_words,
        )
        == expected
    )


def test_matches_edited_item_but_not_reversed_or_halved_items(spark):
    words = [f"w{n}" for n in range(54)]
    texts = [[*words[:20], "other", *words[21:]], words[::-1], words[:27], words[27:]]
    docs = table(
        spark, "doc_id bigint, text string", enumerate(map(" ".join, texts))
    ).coalesce(1)
    assert matches(docs, create_benchmark_df(spark, [(7, " ".join(words))])) == [
        (0, 7, 0, 0.9)
    ]


def test_document_shorter_than_item_can_match(spark):
    words = [f"w{n}" for n in range(41)]
    docs = create_documents_df(spark, [(n, " ".join(words[:n])) for n in (33, 34, 40)])
    items = create_benchmark_df(spark, [(7, " ".join(words))])
    flagged = [(n, True, 1, 7, pytest.approx((n - 4) / 37)) for n in (34, 40)]
    assert collect_sorted_rows(flag_contamination(docs, items)) == [
        (33, False, 0, None, 0),
        *flagged,
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items).select("doc_id")) == [
        (33,)
    ]


@pytest.mark.parametrize(
    ("vocabulary", "similarity"), [(3000, 0.8), (3, 0.8), (4, 0.5), (3, 1.0)]
)
def test_matches_brute_force_on_truncated_and_edited_copies(
    spark, vocabulary, similarity
):
    rng = Random(vocabulary)
    items = [
        generate_text(rng, n, vocabulary)
        for n in (2, 4, 5, 6, 9, 12, 14, 19, 24, 29, 41, 54)
    ]
    items.append(f"{items[-2]} {generate_text(rng, 6, vocabulary)}")
    # Generate synthetic copies that are truncated, edited, rotated, repeated or split across two documents.
    texts = []
    for words in map(str.split, items):
        n, half = len(words), len(words) // 2
        variants = [
            variant
            for n_trimmed in (1, n // 8, n // 6, n // 4)
            for variant in (words[n_trimmed:], words[: n - n_trimmed])
        ]
        variants += [
            words[half:] + words[:half],
            words[:half] * 3,
            words[:-1] + words,
            words[:half],
            words[half:],
        ]
        copies = [
            *map(" ".join, variants),
            *(apply_random_edits(rng, " ".join(words), 1) for _ in range(3)),
        ]
        texts += copies + [
            f"{generate_text(rng, 12, vocabulary)} {copy} {generate_text(rng, 12, vocabulary)}"
            for copy in copies
        ]
    docs = table(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(1)
    actual = matches(
        docs, create_benchmark_df(spark, enumerate(items)), similarity=similarity
    )
    assert sorted(actual) == brute_force_matches(texts, items, similarity)


def test_downweights_prefix_shared_by_all_items(spark):
    prefix = " ".join(f"w{n}" for n in range(44))
    docs = create_documents_df(spark, [(1, f"{prefix} a b c d")])
    items = [(n, f"{prefix} q{n} r s t") for n in range(30)]
    assert matches(docs, create_benchmark_df(spark, items[:1])) == [
        (1, 0, 0, pytest.approx(40 / 44))
    ]
    assert matches(docs, create_benchmark_df(spark, items)) == []


def test_edge_case_documents_and_items(spark, either_scale):
    leaked_text = "the same id with another text"
    items = create_benchmark_df(
        spark,
        [
            (1, None),
            (2, " ?! "),
            (4, leaked_text),
            (4, leaked_text),
            (3, leaked_text.upper()),
            (None, "nameless item"),
        ],
    )
    contaminated_rows = [
        (9004, leaked_text),
        (None, leaked_text),
        (8, "A nameless item."),
    ]
    clean_rows = [row for row in EDGE_CASE_ROWS if row not in contaminated_rows]
    docs = create_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    flagged = [
        (9004, True, 2, 3, 1.0),
        (9004, True, 2, 3, 1.0),
        (None, True, 2, 3, 1.0),
        (8, True, 1, None, 1.0),
    ]
    unflagged = [(doc_id, False, 0, None, 0) for doc_id, _ in clean_rows]
    assert collect_sorted_rows(flag_contamination(docs, items)) == normalize_rows(
        flagged + unflagged
    )
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        create_documents_df(spark, clean_rows)
    )


def test_empty_corpus_or_benchmark(spark):
    assert (
        collect_sorted_rows(
            flag_contamination(
                create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
            )
        )
        == []
    )
    assert drop_contaminated(
        create_documents_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
