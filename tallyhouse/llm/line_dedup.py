"""Exact and near-duplicate line removal across a corpus, using MinHash LSH with exact Jaccard verification."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import rows_as_lists, split_batches
from tallyhouse.llm.clustering import (
    SimilarityConfig,
    as_threshold,
    find_duplicate_nodes,
    cluster_candidate_groups,
    with_component_roots,
)
from tallyhouse.llm.documents import DOC_KEY_TYPE, select_keyed_texts, map_texts
from tallyhouse.llm.groups import with_group_aggregates
from tallyhouse.llm.minhash import MinHasher
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.scratch import materialize, materialize_with_metrics

_LINES = r"split(text, '\n', -1)"
_LINES_PER_BATCH = 10_000


def dedup_lines(
    docs: DataFrame,
    shingle_chars: int = 8,
    similarity: float = 0.8,
    n_bands: int = 14,
    band_rows: int = 5,
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping one line per connected component of similar lines.

    Texts are split on LF, and lines are lowercased and stripped for comparison. Blank lines are always kept. Two lines
    are connected if they share an LSH band and their character shingles have a Jaccard similarity of at least
    ``similarity``. The default bands give 99.6% recall at 0.8, nearly 100% above it, and find all exact duplicates.

    The retained line is the first occurrence in the document with the smallest id, with null ids sorted last. Rows with
    the same id and text are treated as one document, and each gets that document's result.

    Returns:
        One row per input row: doc_id, text (retained lines joined by LF; empty for null text), n_lines and n_removed.
    """
    hasher = MinHasher(shingle_chars, n_bands, band_rows)
    config = SimilarityConfig(
        lambda raw_lines: hasher.sets([*map(_normalize_line, raw_lines)]),
        _build_band_index,
        as_threshold(similarity),
    )
    texts = select_keyed_texts(docs)
    lines = _compute_line_signatures(texts, hasher).selectExpr(
        "*", "monotonically_increasing_id() AS node"
    )
    lines, metrics = materialize_with_metrics(lines, "line-signatures", n="count(*)")
    duplicates = find_duplicate_nodes(lines, metrics["n"])

    distinct_lines = balanced_join(lines, duplicates, ["node"], "left").filter(
        "original IS NULL"
    )
    postings = distinct_lines.selectExpr("node", "explode(bands) AS band")
    buckets = with_group_aggregates(
        postings,
        ["band"],
        n_bands * metrics["n"],
        anchor="min(node)",
        n_holders="count(*)",
    )
    line_aggs = {"anchors": "collect_set(anchor)", "bands": "collect_set(band)"}
    candidates = materialize(
        summarize(
            buckets.filter("n_holders > 1").repartition("node"), ["node"], **line_aggs
        ),
        "shared",
    )
    members = candidates.selectExpr("explode(anchors) AS anchor", "node")
    payloads = _fetch_line_texts(texts, lines, candidates.select("node")).join(
        candidates.drop("anchors").hint("merge"), "node"
    )
    roots = cluster_candidate_groups(members, payloads, config)

    position_expr = (
        "struct(doc_key.doc_id IS NULL AS is_nameless, doc_key, line_no) AS place"
    )
    clustered = with_component_roots(
        lines.selectExpr("node", position_expr), duplicates, roots
    ).drop("node")
    lines_to_remove = with_group_aggregates(
        clustered, ["root"], metrics["n"], first="min(place)"
    ).filter("place != first")
    removals = summarize(
        lines_to_remove.select("place.*"), ["doc_key"], removed="collect_set(line_no)"
    )
    texts_with_removals = balanced_join(
        texts, materialize(removals, "removals"), ["doc_key"], "left"
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    return texts_with_removals.selectExpr("*", f"{_LINES} AS lines").selectExpr(
        "doc_key.doc_id",
        rf"if(removed IS NULL, text, array_join({retained_lines_expr}, '\n')) AS text",
        "if(text = '', 0L, size(lines)) AS n_lines",
        "coalesce(array_size(removed), 0L) AS n_removed",
    )


def _normalize_line(line: str) -> str:
    return line.strip().lower()


def _compute_line_signatures(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return (doc_key, line_no, digest, bands) for each non-blank line."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            records = [
                (row_idx, line_no, line)
                for row_idx, text in enumerate(batch["text"].to_pylist())
                for line_no, line in enumerate(map(_normalize_line, text.split("\n")))
                if line
            ]
            for start in range(0, len(records), _LINES_PER_BATCH):
                row_indices, line_nos, lines = zip(
                    *records[start : start + _LINES_PER_BATCH]
                )
                columns = {
                    "doc_key": batch["doc_key"].take(np.array(row_indices)),
                    "line_no": np.array(line_nos, np.int32),
                    "digest": [xxhash.xxh3_128_digest(line.encode()) for line in lines],
                    "bands": rows_as_lists(hasher.bands(lines)),
                }
                yield pa.record_batch(columns)

    return map_texts(
        texts,
        hash_batches,
        f"doc_key {DOC_KEY_TYPE}, line_no int, digest binary, bands array<long>",
    )


def _fetch_line_texts(
    texts: DataFrame, lines: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return (node, text) for the given nodes by looking up each line in its source document."""
    selected_lines = lines.select("node", "doc_key", "line_no").join(
        nodes.hint("merge"), "node"
    )
    lines_by_doc = materialize(
        summarize(
            selected_lines, ["doc_key"], wanted="collect_list(struct(node, line_no))"
        ),
        "wanted",
    )
    split_docs = balanced_join(texts, lines_by_doc, ["doc_key"], "inner").selectExpr(
        "wanted", f"{_LINES} AS lines"
    )
    line_texts_expr = "transform(wanted, line -> struct(line.node AS node, lines[line.line_no] AS text))"
    return split_docs.selectExpr(f"inline({line_texts_expr})").dropDuplicates(["node"])


def _build_band_index(
    sets: list[np.ndarray], tile: list[dict]
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Index a tile by LSH band and return a function that finds the lines sharing a band with a probe line."""
    band_index = defaultdict(list)
    for row_idx, row in enumerate(tile):
        for band in row["bands"]:
            band_index[band].append(row_idx)
    band_index = {
        band: np.array(row_indices) for band, row_indices in band_index.items()
    }

    def find_candidates(probe: int, eligible_mask: np.ndarray) -> np.ndarray:
        shares_band = np.zeros(len(sets), bool)
        shares_band[
            np.concatenate([band_index[band] for band in tile[probe]["bands"]])
        ] = True
        return np.flatnonzero(shares_band & eligible_mask)

    return find_candidates
