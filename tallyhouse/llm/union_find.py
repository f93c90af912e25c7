"""Distributed union-find: each task contracts its local edges, then Spark merges the resulting forests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import coalesce_batches
from tallyhouse.operators.components import find_connected_components
from tallyhouse.scratch import materialize_with_metrics


def union_find(edges: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Return (node, root) for each non-root node in ``edges`` (low, high). A component's root is its smallest node."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, links_per_task):
            nodes, endpoints = np.unique(
                [table["low"].to_numpy(), table["high"].to_numpy()], return_inverse=True
            )
            roots = nodes[_find_roots(len(nodes), endpoints.reshape(2, -1))]
            yield pa.record_batch(
                {"low": roots[roots < nodes], "high": nodes[roots < nodes]}
            )

    edges, metrics = materialize_with_metrics(edges, "links", n="count(*)")
    forests = edges.coalesce(metrics["n"] // links_per_task + 1).mapInArrow(
        contract_edges, "low long, high long"
    )
    return find_connected_components(forests.distinct())


def _find_roots(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Find each node's root by repeatedly linking each edge's larger root to the smaller and compressing paths."""
    parents = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parents
