"""Tests that counting quotient filters are lossless and exact deduplication matches a reference group-by."""

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallyhouse.llm.quotient_filter import CountingQuotientFilter
from tests.comparing import assert_matches_sql, normalize_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, lowercase_ascii

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "École"),
    (2, "école"),
    (3, "ÉCOLE"),
    *((n, f"Copy {min(n, 20)}") for n in range(10, 400)),
]


def group_duplicates(rows) -> dict:
    groups = defaultdict(list)
    for doc_id, text in normalize_rows(rows):
        groups[lowercase_ascii(text)].append((doc_id, text))
    return groups


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 3, 8, 40, 61]))
def test_merging_filters_of_any_size_preserves_exact_counts(data, bits):
    multiset_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.integers(1, 3) | st.integers(1, 10**12),
        min_size=1,
    )
    multisets = data.draw(st.lists(multiset_strategy, min_size=1, max_size=4))
    serialized = [
        CountingQuotientFilter.of(
            *np.array(sorted(multiset.items())).T, bits
        ).to_bytes()
        for multiset in multisets
    ]
    merged = CountingQuotientFilter.merge(
        [CountingQuotientFilter.from_bytes(payload) for payload in serialized]
    )
    assert list(zip(*merged.items())) == sorted(
        sum(map(Counter, multisets), Counter()).items()
    )


@pytest.mark.parametrize("fingerprint_bits", [3, 48])
def test_fingerprint_collisions_do_not_affect_groups(
    spark, either_scale, fingerprint_bits
):
    expected = [
        (
            doc_id,
            rows[-1][0],
            len(rows),
            row_number == len(rows),
            sha256(text.encode()).hexdigest(),
        )
        for text, rows in group_duplicates(ROWS).items()
        for row_number, (doc_id, _) in enumerate(rows, 1)
    ]
    actual_df = find_exact_duplicates(
        create_documents_df(spark, ROWS), fingerprint_bits
    )
    assert collect_sorted_rows(actual_df.drop("doc_key")) == normalize_rows(expected)


def test_keeps_one_row_per_group_with_all_columns(spark, either_scale):
    expected_df = create_documents_df(
        spark, [rows[-1] for rows in group_duplicates(ROWS).values()]
    )
    deduped_df = drop_exact_duplicates(create_documents_df(spark, ROWS))
    assert (deduped_df.columns, collect_sorted_rows(deduped_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_query_matches_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    assert_matches_sql(
        queries.exact_dedup(spark, data_dir), data_dir, queries_sql.EXACT_DEDUP
    )


def test_empty_corpus(spark):
    assert (
        collect_sorted_rows(find_exact_duplicates(create_documents_df(spark, []))) == []
    )
