"""Summaries that reduce a size-bounded chunk of edges while preserving connectivity."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def summarize(
    summary: Callable[[pa.Table], pa.Table], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``summary`` to one partition."""
    if non_empty := [batch for batch in batches if batch.num_rows]:
        yield from summary(pa.Table.from_batches(non_empty)).to_batches()


def summarize_chunks(
    summary: Callable[[pa.Table], pa.Table],
    rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``summary`` to a partition of any size, in chunks of at most ``rows`` rows."""
    chunk, capacity = [], rows
    for batch in batches:
        while batch.num_rows >= capacity:
            yield from summarize(summary, [*chunk, batch[:capacity]])
            chunk = []
            batch = batch[capacity:]
            capacity = rows
        chunk.append(batch)
        capacity -= batch.num_rows
    yield from summarize(summary, chunk)


def stars(edges: pa.Table) -> pa.Table:
    """Return an edge from each vertex to the smallest vertex in its component, which may be itself."""
    ids, src, dst = _index_endpoints(edges)
    return pa.table(
        [ids, ids.take(label_components(len(ids), src, dst))], schema=edges.schema
    )


def heaviest_forest(edges: pa.Table) -> pa.Table:
    """Return the maximum spanning forest by ``weight``, breaking ties by ``src`` and then ``dst``.

    Endpoints are read from ``src_tree`` and ``dst_tree``.
    """
    edges = edges.sort_by(
        [("weight", "descending"), ("src", "ascending"), ("dst", "ascending")]
    )
    ids, src, dst = _index_endpoints(edges.select(["src_tree", "dst_tree"]))
    return edges.filter(spanning_forest_mask(len(ids), src, dst))


def spanning_forest_mask(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return a mask of the edges that do not form a cycle with earlier edges.

    Uses Boruvka's algorithm: in each round, every tree selects its first outgoing edge.
    """
    edge_idx = np.arange(len(src))
    in_forest = np.zeros(len(src), bool)
    while (is_crossing := src != dst).any():
        edge_idx = edge_idx[is_crossing]
        src = src[is_crossing]
        dst = dst[is_crossing]
        first_edge = np.full(num_vertices, len(edge_idx))
        for endpoint in (src, dst):
            np.minimum.at(first_edge, endpoint, np.arange(len(edge_idx)))
        selected = first_edge[first_edge < len(edge_idx)]
        in_forest[edge_idx[selected]] = True
        labels = label_components(num_vertices, src[selected], dst[selected])
        src, dst = labels[src], labels[dst]
    return in_forest


def _index_endpoints(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct ids of a two-column table, and both columns encoded as indices into them."""
    endpoints = pa.concat_arrays(edges.column(0).chunks + edges.column(1).chunks)
    arrays = endpoints.flatten() if pa.types.is_struct(endpoints.type) else [endpoints]
    fields = [array.to_numpy(zero_copy_only=False) for array in arrays]
    order = np.lexsort(fields[::-1])
    is_new = np.append(
        True,
        np.any([field[order][1:] != field[order][:-1] for field in fields], axis=0),
    )
    indices = np.empty(len(order), np.int64)
    indices[order] = np.cumsum(is_new) - 1
    return (
        endpoints.take(order[is_new]),
        indices[: edges.num_rows],
        indices[edges.num_rows :],
    )


def label_components(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest index in its connected component, using hooking and pointer jumping."""
    labels = np.arange(num_vertices)
    while (is_crossing := src != dst).any():
        src, dst = src[is_crossing], dst[is_crossing]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        src, dst = labels[src], labels[dst]
    return labels
