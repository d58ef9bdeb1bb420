"""Cluster merge history of a size-bounded subgraph as its edges are reinserted one at a time."""

from collections.abc import Iterator

import numpy as np

from cograph.kernels.batches import Columns, Subgraph
from cograph.kernels.forests import spanning_forest_mask

_NEVER_MERGED = np.iinfo(np.int64).max


def merge_history(piece: Subgraph) -> Iterator[Columns]:
    """Yield ``step, merged, volume, other_volume, enclosed`` for each row with a positive ``step``.

    Each input row represents ``edges`` edges between ``src`` and ``dst``, whose degree sums so far are
    ``src_volume`` and ``dst_volume``. A step either merges two clusters of the given volumes, making all edges
    between them internal (``enclosed``), or adds an edge within one cluster.
    """
    ids, endpoints = np.unique(
        np.stack([piece["src"], piece["dst"]]), return_inverse=True
    )
    base_volume = np.zeros(len(ids), np.int64)
    base_volume[endpoints] = piece["src_volume"], piece["dst_volume"]
    rows = np.argsort(piece["step"])[np.count_nonzero(piece["step"] == 0) :]
    parent, merged_at = _build_merge_tree(len(ids), *endpoints[:, rows])

    # The merge tree is shallow, so find the cluster root for all steps in one vectorized traversal.
    time = np.arange(len(rows))
    root = endpoints[0, rows]
    while (is_absorbed := merged_at[root] <= time).any():
        root = np.where(is_absorbed, parent[root], root)
    own_volume = base_volume + 2 * np.bincount(root, minlength=len(ids))
    final_volume = own_volume.copy()
    ancestor = np.arange(len(ids))
    while (has_parent := merged_at[ancestor] < _NEVER_MERGED).any():
        ancestor = parent[ancestor[has_parent]]
        own_volume = own_volume[has_parent]
        np.add.at(final_volume, ancestor, own_volume)
    absorbed = np.flatnonzero(merged_at < _NEVER_MERGED)
    merged, other_volume, volume, enclosed = np.zeros((4, len(rows)), np.int64)
    merged[merged_at[absorbed]], other_volume[merged_at[absorbed]] = (
        1,
        final_volume[absorbed],
    )
    order = np.argsort(root, kind="stable")
    prefix_sum = np.cumsum(other_volume[order] + 2) - (other_volume[order] + 2)
    volume[order] = (
        base_volume[root[order]]
        + prefix_sum
        - prefix_sum[np.searchsorted(root[order], root[order])]
    )

    # Move the earlier-merged endpoint up the tree. The row's edges become internal at the step where the two meet.
    (a, b), edge_counts = endpoints, piece["edges"]
    while (is_pending := (a != b) & (edge_counts > 0)).any():
        a = a[is_pending]
        b = b[is_pending]
        edge_counts = edge_counts[is_pending]
        a, b = np.where(merged_at[a] < merged_at[b], (a, b), (b, a))
        np.add.at(enclosed, merged_at[a], edge_counts * (parent[a] == b))
        a = parent[a]
    yield piece["step"][rows], merged, volume, other_volume, enclosed


def _build_merge_tree(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vertex's union-find parent and the index of the edge that merged it.

    Only spanning forest edges are processed sequentially.
    """
    parent = list(range(num_vertices))
    size = [1] * num_vertices
    merged_at = np.full(num_vertices, _NEVER_MERGED)
    forest = np.flatnonzero(spanning_forest_mask(num_vertices, src, dst))
    for time, a, b in zip(forest.tolist(), src[forest].tolist(), dst[forest].tolist()):
        while parent[a] != a or parent[b] != b:
            a, b = parent[a], parent[b]
        a, b = (a, b) if size[a] >= size[b] else (b, a)
        parent[b], merged_at[b], size[a] = a, time, size[a] + size[b]
    return np.array(parent), merged_at
