"""Exact deduplication: find duplicate fingerprints with counting quotient filters, then verify by comparing bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import is_run_start, coalesce_batches
from tallyhouse.llm.documents import ascii_lower, select_keyed_texts, exclude_documents
from tallyhouse.llm.groups import with_group_aggregates
from tallyhouse.llm.quotient_filter import CountingQuotientFilter
from tallyhouse.operators.joins import balanced_join
from tallyhouse.scratch import materialize, materialize_with_metrics

_FINGERPRINTS_PER_FILTER = 500_000


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    The row with the largest ``doc_id`` in each group is kept. Null IDs sort lowest, and exactly one row is kept on a
    tie. Null and empty texts form one group.

    Args:
        fingerprint_bits: Fingerprint width, from 2 to 62. Fewer bits mean more text comparisons but the same result.

    Returns:
        One row per input row: doc_id, keep_id (the ID of the kept row), group_size, kept, text_sha256 (of the
        lowercased text) and doc_key.
    """
    if not 2 <= fingerprint_bits <= 62:
        raise ValueError("fingerprints have from 2 to 62 bits")
    lowercased = select_keyed_texts(docs).selectExpr(
        "doc_key", f"CAST({ascii_lower('text')} AS binary) AS bytes"
    )
    hashed = lowercased.selectExpr(
        "*",
        f"shiftrightunsigned(xxhash64(bytes), {64 - fingerprint_bits}) AS fingerprint",
    )
    dup_counts = materialize(
        find_duplicate_fingerprints(hashed.select("fingerprint"), fingerprint_bits),
        "repeated",
    )

    # Only texts with a duplicate fingerprint are materialized and compared.
    joined = balanced_join(hashed, dup_counts, ["fingerprint"], "left").selectExpr(
        "doc_key",
        "monotonically_increasing_id() AS row_no",
        "fingerprint",
        "sha2(bytes, 256) AS text_sha256",
        "if(n > 1, bytes, NULL) AS bytes",
    )
    joined, metrics = materialize_with_metrics(
        joined, "routed", n_suspects="count(bytes)"
    )
    verified = with_group_aggregates(
        joined.filter("bytes IS NOT NULL"),
        ["fingerprint", "bytes"],
        metrics["n_suspects"],
        keeper="max(struct(doc_key, row_no))",
        group_size="count(*)",
    )
    singletons = joined.filter("bytes IS NULL").selectExpr(
        "*", "struct(doc_key, row_no) AS keeper", "1L AS group_size"
    )
    return singletons.unionByName(verified).selectExpr(
        "doc_key.doc_id",
        "keeper.doc_key.doc_id AS keep_id",
        "group_size",
        "row_no = keeper.row_no AS kept",
        "text_sha256",
        "doc_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using ``find_exact_duplicates``, preserving all columns."""
    duplicates = find_exact_duplicates(docs).filter("group_size > 1")
    return exclude_documents(
        docs, duplicates.selectExpr("doc_key", "kept AS spare_one")
    )


def find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return (fingerprint, n) for the fingerprints that occur more than once.

    Each partition builds a filter per fingerprint range, and each range's filters are merged in a single task. The
    number of ranges scales with the table so that every filter fits in task memory.
    """
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    range_bits = min(
        max(fingerprints.count() // _FINGERPRINTS_PER_FILTER, parallelism).bit_length(),
        bits - 1,
    )
    filter_bits = bits - range_bits

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _FINGERPRINTS_PER_FILTER):
            values, counts = np.unique(
                table["fingerprint"].to_numpy(), return_counts=True
            )
            range_ids, values = np.divmod(values, 1 << filter_bits)
            range_starts = np.flatnonzero(is_run_start(range_ids))
            filters = [
                CountingQuotientFilter.of(
                    values[start:stop], counts[start:stop], filter_bits
                ).to_bytes()
                for start, stop in pairwise([*range_starts, len(values)])
            ]
            yield pa.record_batch(
                {"range_no": range_ids[range_starts], "packed": filters}
            )

    def merge_filters(partial_filters: pa.Table) -> pa.Table:
        filters = [
            CountingQuotientFilter.from_bytes(packed)
            for packed in partial_filters["packed"].to_pylist()
        ]
        values, counts = CountingQuotientFilter.merge(filters).items()
        values |= partial_filters["range_no"][0].as_py() << filter_bits
        return pa.table({"fingerprint": values[counts > 1], "n": counts[counts > 1]})

    partial_filters = fingerprints.mapInArrow(
        build_filters, "range_no long, packed binary"
    )
    return partial_filters.groupBy("range_no").applyInArrow(
        merge_filters, "fingerprint long, n long"
    )
