"""An exact Jaccard self-join on word shingles, using a count-vector R-tree to generate candidate pairs.

A tree over the whole corpus would not fit in one task, so documents are first blocked without losing any similar pair.
Each set's shingles are hashed into more buckets than the number of shingles by which it can differ from a similar set.
Two similar sets therefore have some identical buckets, and the hash of a bucket's contents, its *signature*, serves as
the blocking key. Each set has extra buckets, so it can skip its most frequent signatures. This prevents boilerplate
from grouping unrelated documents. A ``CountTree`` then prunes each candidate group, and remaining pairs are verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from tallyhouse.llm.clustering import (
    SimilarityConfig,
    as_threshold,
    find_duplicate_nodes,
    cluster_candidate_groups,
    find_similar_pairs,
    with_canonical_nodes,
    with_component_roots,
)
from tallyhouse.llm.count_tree import CountTree
from tallyhouse.llm.documents import (
    DOC_KEY_TYPE,
    select_keyed_texts,
    map_texts,
    exclude_documents,
)
from tallyhouse.llm.groups import with_group_aggregates
from tallyhouse.llm.words import tokenize_whitespace
from tallyhouse.operators.joins import balanced_join
from tallyhouse.scratch import materialize, materialize_with_metrics

# Sets in a size class share a bucketing scheme. Each class's upper bound is at least this multiple of the previous one.
_SIZE_CLASS_RATIO = Fraction(3, 2)

# A few percent of a set's buckets are empty and so collide with unrelated sets. Extra buckets allow skipping them.
_REQUIRED_PER_EXTRA_GROUP = 5
_MIN_EXTRA_GROUPS = 8

_SIGNATURES_TYPE = "struct<n_spare: long, signatures: array<long>>"

_CANONICAL_DOC_EXPR = (
    "min(struct(doc_key.doc_id IS NULL, doc_key.doc_id, doc_key.text_hash, node))"
)


class SimilarityJoin(NamedTuple):
    """Self-join result. Documents with identical shingle sets form a class, represented by the smallest ID.

    The key columns distinguish different texts with the same ID.

    Attributes:
        members: One row per input row: doc_id, n_shingles, class_id, doc_key and class_key.
        pairs: One row per pair of similar classes: left_id, right_id (the larger), similarity, left_key and right_key.
    """

    members: DataFrame
    pairs: DataFrame


class _Candidates(NamedTuple):
    """Document nodes, nodes with identical shingle sets (``twins``), and candidate groups (``neighbourhoods``)."""

    nodes: DataFrame
    n_nodes: int
    twins: DataFrame
    neighbourhoods: DataFrame
    texts: DataFrame
    comparison: SimilarityConfig


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``similarity``.

    Texts are ASCII-lowercased and split on ASCII whitespace, and shingles are compared by 64-bit hash. A text shorter
    than a shingle is treated as a single shingle. A text with no words matches nothing.

    Returns:
        One row per input row: doc_id, n_shingles, component_id (the smallest ID in the row's connected component),
        component_size, kept and doc_key. ``kept`` marks exactly one row per component, one with the smallest ID.
        Null IDs sort last.
    """
    candidates = _generate_candidates(docs, shingle_words, similarity)
    roots = cluster_candidate_groups(
        candidates.neighbourhoods, candidates.texts, candidates.comparison
    )
    clustered = with_component_roots(candidates.nodes, candidates.twins, roots)
    return with_group_aggregates(
        clustered,
        ["root"],
        candidates.n_nodes,
        keeper=_CANONICAL_DOC_EXPR,
        component_size="count(*)",
    ).selectExpr(
        "doc_key.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "component_size",
        "node = keeper.node AS kept",
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate documents using ``find_near_duplicates``, preserving all columns."""
    duplicates = find_near_duplicates(docs, shingle_words, similarity).filter(
        "component_size > 1"
    )
    return exclude_documents(
        docs, duplicates.selectExpr("doc_key", "kept AS spare_one")
    )


def join_similar(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> SimilarityJoin:
    """Return the similar pairs underlying ``find_near_duplicates``, each with its exact similarity.

    Identical sets are collapsed into classes, but every similar pair of distinct sets is returned. Output is therefore
    quadratic in the size of a near-duplicate cluster; use ``find_near_duplicates`` if only components are needed.
    A text with no words forms its own class and is in no pair. A null ID represents a class only if it has no other ID.
    """
    candidates = _generate_candidates(docs, shingle_words, similarity)
    classes = with_group_aggregates(
        with_canonical_nodes(candidates.nodes, candidates.twins),
        ["original"],
        candidates.n_nodes,
        keeper=_CANONICAL_DOC_EXPR,
    )
    class_key = "named_struct('doc_id', keeper.doc_id, 'text_hash', keeper.text_hash) AS class_key"
    classes = materialize(
        classes.selectExpr("node", "n_shingles", "doc_key", class_key), "classes"
    )
    pairs = find_similar_pairs(
        candidates.neighbourhoods, candidates.texts, candidates.comparison
    )
    for side in ("low", "high"):
        pairs = balanced_join(
            pairs,
            classes.select("node", "class_key").toDF(side, f"{side}_key"),
            [side],
            "inner",
        )
    key_exprs = (
        "least(low_key, high_key) AS left_key",
        "greatest(low_key, high_key) AS right_key",
    )
    ordered_pairs = pairs.selectExpr("similarity", *key_exprs)
    return SimilarityJoin(
        classes.selectExpr(
            "doc_key.doc_id",
            "n_shingles",
            "class_key.doc_id AS class_id",
            "doc_key",
            "class_key",
        ),
        ordered_pairs.selectExpr(
            "left_key.doc_id AS left_id", "right_key.doc_id AS right_id", "*"
        ),
    )


def _generate_candidates(
    docs: DataFrame, shingle_words: int, similarity: float
) -> _Candidates:
    threshold = as_threshold(similarity)
    profiles = _build_set_profiles(docs, shingle_words, threshold).selectExpr(
        "*", "monotonically_increasing_id() AS node"
    )
    profiles, metrics = materialize_with_metrics(
        profiles,
        "set-profiles",
        n="count(*)",
        n_signatures="sum(size(own.signatures) + size(below.signatures))",
    )
    duplicates = find_duplicate_nodes(profiles.filter("n_shingles > 0"), metrics["n"])
    canonical_profiles = balanced_join(profiles, duplicates, ["node"], "left").filter(
        "original IS NULL"
    )
    members = materialize(
        _build_candidate_groups(canonical_profiles, metrics["n_signatures"] or 0),
        "members",
    )

    candidate_keys = profiles.join(
        members.select("node").hint("merge"), "node", "left_semi"
    ).select("doc_key", "node")
    texts = balanced_join(
        select_keyed_texts(docs),
        materialize(candidate_keys, "wanted"),
        ["doc_key"],
        "inner",
    )
    config = SimilarityConfig(
        lambda batch: tokenize_whitespace(
            pa.array(batch, pa.large_string())
        ).shingle_sets(shingle_words),
        lambda shingle_sets, _: CountTree(shingle_sets, threshold).candidates,
        threshold,
    )
    nodes = profiles.select("node", "doc_key", "n_shingles")
    texts = texts.select("node", "text")
    return _Candidates(
        nodes, metrics["n"], duplicates, members, texts.dropDuplicates(["node"]), config
    )


def _build_set_profiles(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute the size, digest and signatures of each document's shingle set.

    A pair is matched in the size class of its smaller set. Each set therefore gets signatures for its ``own`` class,
    and also for the class ``below`` if a similar set could be that small.
    """
    class_bounds = [0, 1]
    while class_bounds[-1] < 2**31:
        class_bounds.append(
            math.ceil(class_bounds[-1] * max(_SIZE_CLASS_RATIO, 1 / threshold))
        )
    class_bounds = np.array(class_bounds)

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = tokenize_whitespace(batch["text"]).shingle_sets(
                shingle_words
            )
            shingles = np.concatenate(shingle_sets)
            sizes = np.array([len(s) for s in shingle_sets])
            size_classes = np.searchsorted(class_bounds, sizes)
            prev_bounds = class_bounds[np.maximum(size_classes - 1, 0)]
            prev_bounds[
                threshold.denominator * prev_bounds < threshold.numerator * sizes
            ] = 0
            columns = {
                "doc_key": batch["doc_key"],
                "n_shingles": sizes,
                "digest": [xxhash.xxh3_128_digest(s) for s in shingle_sets],
                "own": _compute_signatures(
                    shingles, sizes, class_bounds[size_classes], threshold
                ),
                "below": _compute_signatures(shingles, sizes, prev_bounds, threshold),
            }
            yield pa.record_batch(columns)

    schema = f"doc_key {DOC_KEY_TYPE}, n_shingles long, digest binary, own {_SIGNATURES_TYPE}, below {_SIGNATURES_TYPE}"
    return map_texts(select_keyed_texts(docs), compute_profiles, schema)


def _compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> pa.StructArray:
    """Compute each set's signatures for the size class whose upper bound is in ``bounds``. A bound of 0 yields none."""

    def max_differences(smaller_size: np.ndarray) -> np.ndarray:
        return (
            smaller_size
            * (threshold.denominator - threshold.numerator)
            // threshold.numerator
        )

    n_required = max_differences(bounds) + 1
    n_buckets = np.where(
        bounds > 0,
        n_required + n_required // _REQUIRED_PER_EXTRA_GROUP + _MIN_EXTRA_GROUPS,
        0,
    )
    n_skippable = n_buckets - 1 - max_differences(np.minimum(sizes, bounds))
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    is_included = np.repeat(bounds > 0, sizes)
    shingles = shingles[is_included]
    set_indices = set_indices[is_included]
    buckets = ((shingles >> 33).astype(np.int64) * n_buckets[set_indices]) >> 31
    signatures = mix64(concat_ranges(bounds << 32, n_buckets))
    np.add.at(
        signatures, lengths_to_offsets(n_buckets)[set_indices] + buckets, shingles
    )
    return pa.StructArray.from_arrays(
        [n_skippable, list_array(signatures, n_buckets)], ["n_spare", "signatures"]
    )


def _build_candidate_groups(profiles: DataFrame, n_signatures: int) -> DataFrame:
    """Return distinct (anchor, node) rows for shared signatures, skipping each set's ``n_spare`` most frequent.

    All sets rank signatures in the same global order, so two similar sets both keep their rarest shared signature.
    """
    exploded = profiles.selectExpr(
        "node", "posexplode(array(own, below)) AS (side, grouping)"
    )
    postings = exploded.selectExpr(
        "node", "side", "grouping.n_spare", "explode(grouping.signatures) AS signature"
    )
    with_counts = with_group_aggregates(
        postings, ["signature"], n_signatures, n_holders="count(*)", anchor="min(node)"
    )
    frequency_rank = "row_number() OVER (PARTITION BY node, side ORDER BY n_holders DESC, anchor DESC, signature)"
    ranked = (
        with_counts.filter("n_holders > 1")
        .repartition("node")
        .selectExpr("*", f"{frequency_rank} AS place")
    )
    return ranked.filter("place > n_spare").select("anchor", "node").distinct()
