"""Executor-side functions that find connected components within one bounded partition of a graph's edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map edges (a, b) to (node, component), labelling each component with its minimum node."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    nodes = pc.unique(endpoints).sort()
    a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    parent = np.arange(len(nodes))
    while (unmerged := parent[a] != parent[b]).any():
        a, b = parent[a[unmerged]], parent[b[unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    yield pa.record_batch([nodes, nodes.take(parent)], names=["node", "component"])


def thin_partition(
    edges_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sparsify edges in chunks of about ``edges_at_once``, linking each node to its component's minimum node."""
    batches = iter(batches)
    for first_batch in batches:
        buffer, edge_count = [first_batch], len(first_batch)
        while edge_count < edges_at_once and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            edge_count += len(batch)
        yield from (
            labels.rename_columns(["a", "b"]) for labels in label_partition(buffer)
        )
