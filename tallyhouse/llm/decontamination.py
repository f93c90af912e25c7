"""Benchmark decontamination: find candidate positions by each item's rarest shingles, then verify with all shingles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    is_run_start,
    list_array,
    concat_ranges,
    rolling_hashes,
    split_batches,
)
from tallyhouse.llm.documents import (
    DOC_KEY_TYPE,
    TEXT,
    select_keyed_texts,
    map_texts,
    exclude_documents,
)
from tallyhouse.llm.groups import with_group_aggregates
from tallyhouse.llm.words import tokenize_alphanumeric
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.scratch import materialize, materialize_with_metrics

# Each item's weights are scaled to integers with roughly this total, so cumulative sums accumulate no rounding error.
_TOTAL_WEIGHT = 2**60


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_words: int = 500_000,
) -> DataFrame:
    """Find and materialize every match between a document and an item of ``benchmark`` (item_id, text).

    A document matches an item if the shingles in some item-length window cover at least ``similarity`` of the item's
    weight. Shingles are IDF-weighted across items, so a shared question stem contributes little. Matching ignores
    case, punctuation and whitespace. An item shorter than a shingle is treated as a single shingle, and an item or
    document with no words matches nothing.

    The search is exact, including for truncated and edited copies. Windows are clipped at the end of the document, so
    a document can match an item longer than itself.

    Args:
        block_words: Approximate number of benchmark words sent to the executors at once. A larger benchmark requires
            one pass over the documents per block. The documents are never shuffled.

    Returns:
        doc_id, item_id, first_word (zero-based start of the best window), similarity and doc_key. Ties go to the
        earliest window that starts with one of the item's shingles.
    """
    items, metrics = materialize_with_metrics(
        _hash_benchmark_items(benchmark, shingle_words),
        "items",
        n="count(*)",
        n_words="coalesce(sum(size(words)), 0)",
    )
    items = _with_idf_weights(items, metrics["n"], metrics["n_words"])
    n_blocks = metrics["n_words"] // block_words + 1

    def search_block(block_idx: int) -> DataFrame:
        block = items.filter(
            f"pmod(xxhash64(item_no), {n_blocks}) = {block_idx}"
        ).toArrow()

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = _ItemIndex(block, shingle_words, similarity)
            for batch in split_batches(batches):
                if batch_matches := list(index.matches(batch["text"])):
                    row_indices, item_indices, first_words, scores = map(
                        np.array, zip(*batch_matches)
                    )
                    keys = {
                        "doc_key": batch["doc_key"].take(row_indices),
                        "item_id": index.item_ids.take(item_indices),
                    }
                    yield pa.record_batch(
                        keys | {"first_word": first_words, "similarity": scores}
                    )

        schema = (
            f"doc_key {DOC_KEY_TYPE}, item_id long, first_word long, similarity double"
        )
        return materialize(
            map_texts(select_keyed_texts(docs), search_batches, schema), "contamination"
        )

    matches = reduce(DataFrame.union, map(search_block, range(n_blocks)))
    return matches.select(
        "doc_key.doc_id", "item_id", "first_word", "similarity", "doc_key"
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each row's doc_id, contaminated, n_items (match count), and the item_id and similarity of its best match.

    Uncontaminated documents get a null item_id and a similarity of 0. Ties go to the smallest item ID.
    """
    matches = find_contamination(docs, benchmark).distinct()
    summary = summarize(
        matches,
        ["doc_key"],
        n_items="count(*)",
        best="min(struct(-similarity AS distance, item_id))",
    )
    doc_keys = select_keyed_texts(docs).select("doc_key")
    return balanced_join(
        doc_keys, materialize(summary, "contaminated"), ["doc_key"], "left"
    ).selectExpr(
        "doc_key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(-best.distance, 0) AS similarity",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns."""
    return exclude_documents(
        docs,
        find_contamination(docs, benchmark).selectExpr("doc_key", "false AS spare_one"),
    )


def _hash_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_alphanumeric(batch["text"])
            shingle_sets = words.shingle_sets(shingle_words)
            columns = {
                "item_id": batch["item_id"],
                "words": list_array(words.hashes(), np.diff(words.offsets)),
                "shingles": list_array(
                    np.concatenate(shingle_sets), [len(s) for s in shingle_sets]
                ),
            }
            yield pa.record_batch(columns)

    items = benchmark.selectExpr("bigint(item_id) AS item_id", f"{TEXT} AS text")
    hashed = map_texts(
        items, hash_words, "item_id long, words array<long>, shingles array<long>"
    )
    return hashed.filter("size(words) > 0").selectExpr(
        "*", "monotonically_increasing_id() AS item_no"
    )


def _with_idf_weights(items: DataFrame, n_items: int, n_words: int) -> DataFrame:
    """Replace ``shingles`` with ``weighted``, which pairs each shingle with its IDF weight across all items."""
    postings = items.selectExpr("item_no", "explode(shingles) AS shingle")
    with_counts = with_group_aggregates(
        postings, ["shingle"], n_words, n_holders="count(*)"
    )
    idf_expr = f"collect_list(struct(shingle, log1p({n_items} / n_holders) AS weight))"
    return items.drop("shingles").join(
        summarize(with_counts, ["item_no"], weighted=idf_expr).hint("merge"), "item_no"
    )


class _ItemIndex:
    """Inverted index from anchor shingles to the benchmark items in one block, grouped by shingle width."""

    def __init__(self, items: pa.Table, shingle_words: int, threshold: float) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        self._items = [
            _BenchmarkItem(
                len(words),
                *map(np.asarray, weighted.values.flatten()),
                shingle_words,
                threshold,
            )
            for words, weighted in zip(items["words"], items["weighted"])
        ]
        postings = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            anchors = item.anchors()
            postings[item.width].append((anchors, np.full(len(anchors), item_idx)))
        self._by_width = {}
        for width, chunks in postings.items():
            anchors, item_indices = map(np.concatenate, zip(*chunks))
            order = np.argsort(anchors)
            self._by_width[width] = anchors[order], item_indices[order]

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, first_word, similarity) for each best window that meets the threshold."""
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        for width in self._by_width:
            shingles = rolling_hashes(hashes, width).view(np.int64)
            for item_idx, chunks in self._proposals(shingles, width).items():
                hits = np.sort(np.concatenate(chunks))
                for text_idx, first_word, score in self._items[item_idx].best_windows(
                    shingles, words.offsets, hits
                ):
                    yield text_idx, item_idx, first_word, score

    def _proposals(
        self, shingles: np.ndarray, width: int
    ) -> dict[int, list[np.ndarray]]:
        """Map each candidate item to the positions of its anchors in ``shingles``, one array per matched anchor."""
        anchors, item_indices = self._by_width[width]
        positions, anchor_indices = _find_in_sorted(shingles, anchors)
        order = np.argsort(anchor_indices)
        positions = positions[order]
        anchor_indices = anchor_indices[order]
        run_starts = np.flatnonzero(is_run_start(anchor_indices))
        posting_starts = anchor_indices[run_starts]
        candidates = defaultdict(list)
        posting_stops = np.searchsorted(anchors, anchors[posting_starts], "right")
        for start, stop, hits in zip(
            posting_starts, posting_stops, np.split(positions, run_starts[1:])
        ):
            for item_idx in item_indices[start:stop].tolist():
                candidates[item_idx].append(hits)
        return candidates


class _BenchmarkItem:
    """The weighted shingles of one benchmark item, each ``width`` words long."""

    def __init__(
        self,
        n_words: int,
        shingles: np.ndarray,
        weights: np.ndarray,
        shingle_words: int,
        threshold: float,
    ) -> None:
        self.width = min(shingle_words, n_words)
        # Distance between the start positions of a window's first and last shingles.
        self._reach = n_words - self.width
        self._threshold = threshold
        order = np.argsort(shingles)
        self._shingles = shingles[order]
        weights = weights[order]
        self._weights = (weights / weights.sum() * _TOTAL_WEIGHT).astype(np.int64)

    def anchors(self) -> np.ndarray:
        """Return the highest-weight shingles. The rest sum to less than the threshold, so every match contains one."""
        order = np.argsort(self._weights, kind="stable")
        cumulative_fractions = self._shares(np.cumsum(self._weights[order]))
        return self._shingles[order[cumulative_fractions >= self._threshold]]

    def best_windows(
        self, shingles: np.ndarray, offsets: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Return (text index, first_word, similarity) per matching text, given the sorted anchor positions ``hits``."""
        starts = np.maximum(hits - self._reach, 0)
        stops = np.minimum(hits + self._reach + 1, len(shingles))
        starts[1:] = np.maximum(starts[1:], stops[:-1])
        candidates = concat_ranges(starts, stops - starts)
        candidates = candidates[
            candidates + self.width
            <= offsets[np.searchsorted(offsets, candidates, "right")]
        ]
        match_indices, shingle_ids = _find_in_sorted(
            shingles[candidates], self._shingles
        )
        positions = candidates[match_indices]
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        scores = self._window_scores(positions, shingle_ids, offsets[text_ids])
        order = np.lexsort((positions, -scores, text_ids))
        best = order[is_run_start(text_ids) & (scores[order] >= self._threshold)]
        return zip(
            text_ids[best].tolist(),
            (positions - offsets[text_ids])[best].tolist(),
            scores[best].tolist(),
        )

    def _window_scores(
        self, positions: np.ndarray, shingle_ids: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Score the window starting at each position. ``shingle_ids`` indexes the item's shingle at each one."""
        # A shingle contributes to the windows in its text that cover it and contain no earlier occurrence of it.
        first_window = np.searchsorted(
            positions, np.maximum(positions - self._reach, text_starts)
        )
        order = np.argsort(shingle_ids, kind="stable")
        repeats = np.flatnonzero(~is_run_start(shingle_ids[order]))
        np.maximum.at(first_window, order[repeats], order[repeats - 1] + 1)
        deltas = np.zeros(len(positions) + 1, np.int64)
        np.add.at(deltas, first_window, self._weights[shingle_ids])
        deltas[1:] -= self._weights[shingle_ids]
        return self._shares(np.cumsum(deltas[:-1]))

    def _shares(self, weights: np.ndarray) -> np.ndarray:
        # Round so that weight-scaling error cannot affect a score that is exactly at the threshold.
        return np.round(weights / self._weights.sum(), 12)


def _find_in_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` present in ``sorted_values``, and the first index of each in that array."""
    insertion_points = np.searchsorted(sorted_values, values)
    match_indices = np.flatnonzero(
        sorted_values.take(insertion_points, mode="clip") == values
    )
    return match_indices, insertion_points[match_indices]
