"""Tests for fuzzy line deduplication against a brute-force reference, and for MinHash LSH recall."""

from random import Random

import numpy as np

from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.minhash import MinHasher
from tests.comparing import normalize_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    shingles,
    find_similarity_components,
)


def expected_rows(rows):
    distinct_rows = sorted(
        dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0)
    )
    lines = [
        (row, line) for row in distinct_rows for line in (row[1] or "").split("\n")
    ]
    roots = find_similarity_components(
        [shingles(line.strip().lower(), 8) for _, line in lines], "0.8"
    )
    for row in rows:
        line_indices = [
            index for index, (source_row, _) in enumerate(lines) if source_row == row
        ]
        deduped_lines = [
            lines[index][1] for index in line_indices if roots[index] == index
        ]
        yield row[0], "\n".join(deduped_lines), len(line_indices) if row[1] else 0, len(
            line_indices
        ) - len(deduped_lines)


def test_keeps_one_line_per_component(spark, either_scale):
    rng = Random(4)
    base_lines = [generate_text(rng, rng.randint(1, 50)) for _ in range(40)]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines) + " end", rng.randint(0, 2))
        for _ in range(300)
    ]
    lines += [
        *["Home", " HOME \r", "", "  "] * 60,
        *(f"{base_lines[0]} {base_lines[1]} page {n}" for n in range(200)),
    ]
    rng.shuffle(lines)
    rows = [*((n, "\n".join(lines[n::100])) for n in range(100)), *EDGE_CASE_ROWS]
    assert collect_sorted_rows(
        dedup_lines(create_documents_df(spark, rows))
    ) == normalize_rows(expected_rows(rows))


def test_lsh_bands_have_high_recall_just_above_threshold():
    rng = Random(5)
    hasher = MinHasher(shingle_chars=8, n_bands=14, band_rows=5)
    lines = [generate_text(rng, rng.randint(3, 60)) for _ in range(3000)]
    pairs = [
        (line, line + "".join(rng.choices("qrstvw", k=len(shingles(line, 8)) // 4)))
        for line in lines
    ]
    left_bands, right_bands = (hasher.bands(side) for side in zip(*pairs))
    assert np.mean((left_bands == right_bands).any(axis=1)) > 0.99
    assert np.mean((left_bands == np.roll(right_bands, 1, axis=0)).any(axis=1)) < 0.001


def test_empty_corpus(spark):
    assert collect_sorted_rows(dedup_lines(create_documents_df(spark, []))) == []
