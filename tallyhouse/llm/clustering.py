"""Find similar pairs in candidate groups, or their connected components without materializing a group's pairs.

*Nodes* are documents or lines, each with an integer ID. Nodes that share a blocking key, such as a signature band, are
candidates. The smallest node with a key is that key's *anchor*, and the nodes of all keys with the same anchor form one
*candidate group*. Near-duplicates share many keys but few anchors, so each text is shuffled a few times rather than
once per key.

A task compares one *tile* at a time: an entire small group, or two blocks of a large one. When computing components, it
skips pairs already known to be connected and emits only the edges that merge two components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse import settings
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    split_batches,
)
from tallyhouse.llm.documents import map_texts
from tallyhouse.llm.groups import with_group_aggregates
from tallyhouse.llm.union_find import union_find
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.scratch import materialize, materialize_with_metrics

# The target block size is the average number of nodes per partition, subject to these limits.
_BLOCK_NODES = 128, 1024
_BLOCK_BYTES = 1024**2

# Scouts are sampled nodes replicated to every block of a large group. They grow each block by about an eighth.
_NODES_PER_SCOUT = 8

_TILE = ["anchor", "probe_block", "target_block"]

_PAIR = np.dtype([("low", np.int64), ("high", np.int64), ("similarity", np.float64)])
_PAIRS_PER_BATCH = 100_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Defines how the nodes in a tile are compared.

    Attributes:
        sets_of: Maps each text in a list to its set of shingle hashes.
        index: Builds a candidate lookup from a tile's sets and rows. The lookup takes a probe node's index and a mask
            of eligible nodes, and returns the indices of those that may be similar to the probe.
        threshold: Minimum Jaccard similarity for an edge.
    """

    sets_of: Callable[[list[str]], list[np.ndarray]]
    index: Callable[
        [list[np.ndarray], list[dict]], Callable[[int, np.ndarray], np.ndarray]
    ]
    threshold: Fraction

    def links(self, tile: list[dict]) -> Iterator[tuple[int, int]]:
        """Yield a minimal set of edges between the components connected by a tile's similar (probe, target) pairs."""
        components = np.array([row["component"] for row in tile])
        if (components == components[0]).all():
            return
        find_matches = self._matcher(tile)
        for probe, is_target in _iter_probes(tile):
            matches, _ = find_matches(
                probe, is_target & (components != components[probe])
            )
            for other in set(components[matches].tolist()):
                yield int(components[probe]), other
                components[components == other] = components[probe]

    def pairs(self, tile: list[dict]) -> Iterator[tuple[int, int, float]]:
        """Yield (smaller node ID, larger node ID, similarity) for every similar (probe, target) pair in a tile."""
        if len(tile) < 2:
            return
        nodes = np.array([row["node"] for row in tile])
        find_matches = self._matcher(tile)
        for probe, is_target in _iter_probes(tile):
            matches, similarities = find_matches(probe, is_target)
            endpoints = nodes[probe], nodes[matches]
            yield from zip(np.minimum(*endpoints), np.maximum(*endpoints), similarities)

    def _matcher(
        self, tile: list[dict]
    ) -> Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Build a function that maps a probe index and a target mask to the indices and similarities of the matches."""
        sets = self.sets_of([row["text"] for row in tile])
        find_candidates = self.index(sets, tile)
        count_overlaps = _OverlapCounter(sets)
        empty_result = np.zeros(0, np.int64), np.zeros(0)

        def find_matches(
            probe: int, target_mask: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            if not target_mask.any() or not len(
                candidates := find_candidates(probe, target_mask)
            ):
                return empty_result
            intersection_sizes, union_sizes = count_overlaps(probe, candidates)
            is_similar = (
                self.threshold.denominator * intersection_sizes
                >= self.threshold.numerator * union_sizes
            )
            return (
                candidates[is_similar],
                (intersection_sizes / union_sizes)[is_similar],
            )

        return find_matches


def _iter_probes(tile: list[dict]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's index and a target mask excluding it and earlier probes, so no pair is compared twice."""
    is_target = np.array([row["is_target"] for row in tile])
    for probe in (i for i, row in enumerate(tile) if row["is_probe"]):
        is_target[probe] = False
        yield probe, is_target


class _OverlapCounter:
    """Computes exact intersection and union sizes between one of a tile's sets and several others."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(shingle_set) for shingle_set in sets])
        self._offsets = lengths_to_offsets(self._sizes)
        shingles, self._numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self._is_held = np.zeros(len(shingles), bool)

    def __call__(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probe_shingles = self._numbers[self._offsets[probe] : self._offsets[probe + 1]]
        sizes = self._sizes[candidates]
        self._is_held[probe_shingles] = True
        intersection_sizes = segment_sums(
            self._is_held[
                self._numbers[concat_ranges(self._offsets[candidates], sizes)]
            ],
            lengths_to_offsets(sizes),
        )
        self._is_held[probe_shingles] = False
        return intersection_sizes, len(probe_shingles) + sizes - intersection_sizes


def as_threshold(similarity: float) -> Fraction:
    """Convert a similarity to an exact fraction, so that pairs exactly at the threshold count as matches."""
    if not 0 < similarity <= 1:
        raise ValueError("a similarity threshold is above 0 and at most 1")
    return Fraction(similarity).limit_denominator(10**6)


def find_duplicate_nodes(nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Materialize (node, original), mapping each exact duplicate to the smallest node with the same ``digest``."""
    grouped = with_group_aggregates(
        nodes.select("digest", "node"), ["digest"], n_nodes, original="min(node)"
    )
    return materialize(grouped.filter("node > original").drop("digest"), "twins")


def with_canonical_nodes(nodes: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``original``: the canonical node for an exact duplicate, otherwise the node itself."""
    joined = balanced_join(nodes, duplicates, ["node"], "left")
    return joined.selectExpr(
        "* EXCEPT (original)", "coalesce(original, node) AS original"
    )


def with_component_roots(
    nodes: DataFrame, duplicates: DataFrame, roots: DataFrame
) -> DataFrame:
    """Add ``root``, the smallest node in each node's component. Exact duplicates get their canonical node's root."""
    canonical = with_canonical_nodes(nodes, duplicates)
    joined = balanced_join(
        canonical, roots.withColumnRenamed("node", "original"), ["original"], "left"
    )
    return joined.selectExpr(
        "* EXCEPT (original, root)", "coalesce(root, original) AS root"
    )


def cluster_candidate_groups(
    members: DataFrame, payloads: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, root) for every node connected to a smaller node by verified edges.

    Large groups take two passes. The first compares each block internally and against a few sampled nodes, which
    connects a large cluster of near-duplicates in linear time. The second compares only the nodes outside the largest
    component against all other nodes. No edge that would merge two components is missed.

    Args:
        members: Distinct (anchor, node) rows.
        payloads: (node, text) for those nodes, plus any other columns that ``config.index`` needs.
    """
    candidates, large_groups, n_large_groups = _prepare_candidate_groups(
        members, payloads
    )
    roots = union_find(
        _compare(
            _build_first_pass_tiles(candidates, large_groups), payloads.columns, config
        )
    )
    if not n_large_groups:
        return roots
    second_pass_edges = _compare(
        _build_second_pass_tiles(candidates, large_groups, roots),
        payloads.columns,
        config,
    )
    return union_find(second_pass_edges.union(roots.select("root", "node")))


def find_similar_pairs(
    members: DataFrame, payloads: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Materialize one (low, high, similarity) row per verified pair. Arguments match ``cluster_candidate_groups``.

    All pairs of blocks in a large group are compared, so the work is quadratic but distributed across many tasks.
    """

    def compare_tiles(tiles: Iterator[list[dict]]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for tile in tiles for pair in config.pairs(tile))
        while len(batch := np.fromiter(islice(pairs, _PAIRS_PER_BATCH), _PAIR)):
            yield pa.record_batch({name: batch[name].copy() for name in _PAIR.names})

    candidates, large_groups, _ = _prepare_candidate_groups(members, payloads)
    with_block_counts = balanced_join(
        candidates, large_groups, ["anchor"], "left"
    ).fillna({"n_blocks": 1})
    tiles = _replicate_to_tiles(
        with_block_counts,
        block="pmod(xxhash64(node), n_blocks)",
        met="sequence(0, n_blocks - 1)",
    )
    pairs = _map_tiles(
        tiles, payloads.columns, compare_tiles, "low long, high long, similarity double"
    )
    return materialize(pairs.distinct(), "pairs")


def _prepare_candidate_groups(
    members: DataFrame, payloads: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the members with their payloads, (anchor, n_blocks, first_node) per large group, and that row count."""
    candidates = members.join(payloads.hint("merge"), "node").selectExpr(
        "*", "octet_length(text) AS n_bytes"
    )
    candidates, metrics = materialize_with_metrics(
        candidates, "neighbourhoods", n="count(*)"
    )
    block_size = np.clip(
        metrics["n"] // settings.get_shuffle_partitions(candidates.sparkSession),
        *_BLOCK_NODES,
    )
    n_blocks = f"least(ceil(greatest(count(*) / {block_size}, sum(n_bytes) / {_BLOCK_BYTES})), ceil(count(*) / 2))"
    large_groups = summarize(
        candidates, ["anchor"], n_blocks=n_blocks, first_node="min(node)"
    ).filter("n_blocks > 1")
    large_groups, metrics = materialize_with_metrics(
        large_groups, "large-neighbourhoods", n="count(*)"
    )
    return candidates, large_groups, metrics["n"]


def _build_first_pass_tiles(
    candidates: DataFrame, large_groups: DataFrame
) -> DataFrame:
    is_sampled = f"node = first_node OR pmod(xxhash64(anchor, node), {_NODES_PER_SCOUT} * n_blocks) = 0"
    blocks = f"if({is_sampled}, sequence(0, n_blocks - 1), array(coalesce(pmod(xxhash64(node), n_blocks), 0)))"
    tiles = balanced_join(candidates, large_groups, ["anchor"], "left").selectExpr(
        "*", f"explode({blocks}) AS probe_block"
    )
    return tiles.selectExpr(
        "*",
        "0 AS target_block",
        "node AS component",
        "true AS is_probe",
        "true AS is_target",
    )


def _build_second_pass_tiles(
    candidates: DataFrame, large_groups: DataFrame, roots: DataFrame
) -> DataFrame:
    """Put nodes outside a group's largest component in its first blocks; pair each with itself and all later blocks."""
    members = balanced_join(
        balanced_join(candidates, large_groups, ["anchor"], "inner"),
        roots,
        ["node"],
        "left",
    )
    members = members.selectExpr("*", "coalesce(root, node) AS component")
    layouts = summarize(
        summarize(members, ["anchor", "n_blocks", "component"], n="count(*)"),
        ["anchor", "n_blocks"],
        largest="max(struct(n, component)).component",
        n_outer="ceil(n_blocks * (sum(n) - max(n)) / sum(n))",
        n_inner="ceil(n_blocks * max(n) / sum(n))",
    )
    layouts = materialize(layouts.filter("n_outer > 0").drop("n_blocks"), "layouts")
    block = "if(component = largest, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer))"
    paired_blocks = (
        "sequence(0, if(component = largest, n_outer, n_outer + n_inner) - 1)"
    )
    return _replicate_to_tiles(
        balanced_join(members, layouts, ["anchor"], "inner"), block, paired_blocks
    )


def _replicate_to_tiles(nodes: DataFrame, block: str, met: str) -> DataFrame:
    """Replicate each node to the tiles pairing its ``block`` with each block in ``met``. Both are SQL expressions."""
    return nodes.selectExpr(
        "*", f"{block} AS block", f"explode({met}) AS met"
    ).selectExpr(
        "*",
        "least(block, met) AS probe_block",
        "greatest(block, met) AS target_block",
        "block <= met AS is_probe",
        "block >= met AS is_target",
    )


def _compare(
    tiles: DataFrame, payload_columns: Sequence[str], config: SimilarityConfig
) -> DataFrame:
    def compare_tiles(
        partition_tiles: Iterator[list[dict]],
    ) -> Iterator[pa.RecordBatch]:
        edges = (edge for tile in partition_tiles for edge in config.links(tile))
        endpoints = np.fromiter(edges, np.dtype((np.int64, 2)))
        yield pa.record_batch(
            {"low": endpoints.min(axis=1), "high": endpoints.max(axis=1)}
        )

    return _map_tiles(
        tiles, ["component", *payload_columns], compare_tiles, "low long, high long"
    )


def _map_tiles(
    tiles: DataFrame,
    columns: Sequence[str],
    func: Callable[[Iterator[list[dict]]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by tile and apply ``func`` to an iterator over each partition's tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        return func(list(tile) for _, tile in groupby(rows, itemgetter(*_TILE)))

    # Comparison costs far more than the shuffle, so set the partition count to stop AQE coalescing small partitions.
    n_partitions = settings.get_shuffle_partitions(tiles.sparkSession)
    partitioned = tiles.select(*_TILE, "is_probe", "is_target", *columns).repartition(
        n_partitions, *_TILE
    )
    return map_texts(
        partitioned.sortWithinPartitions(*_TILE), process_partition, schema
    )
