"""Connected components for graphs with many small components and a few very large ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.operators.graphs import connected_components
from tillroll.scratch import materialize

EDGE_SCHEMA = "source bigint, target bigint"


def find_components(edges_df: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Return (`node`, `component`) for each node in a (`source`, `target`) edge list.

    Each task first contracts its partition's edges into stars centered on the smallest locally
    reachable node, so the distributed algorithm needs fewer iterations. See `connected_components`.
    """
    edges_df = materialize(edges_df.select("source", "target"))
    coalesced_df = edges_df.coalesce(edges_df.count() // links_per_task + 1)
    return connected_components(coalesced_df.mapInArrow(_contract_edges, EDGE_SCHEMA))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["source"], batch["target"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(
        np.concatenate(edge_arrays, axis=1).ravel(), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        edges = roots[edges]
    yield pa.record_batch({"source": nodes, "target": nodes[roots]})
