"""K-core and biconnected block decomposition of a size-bounded component."""

from collections.abc import Iterator

import numpy as np

from cograph.kernels.adjacency import Adjacency
from cograph.kernels.batches import Columns, Subgraph
from cograph.kernels.forests import label_components


def cores(piece: Subgraph) -> Iterator[Columns]:
    """Compute core numbers by repeatedly peeling the minimum-degree vertices. Yields ``id, core``."""
    graph = Adjacency(piece["src"], piece["dst"])
    degree = graph.degree.copy()
    core = np.zeros(graph.size, np.int64)
    while (remaining := core == 0).any():
        k = degree[remaining].min()
        peeled = np.flatnonzero(remaining & (degree <= k))
        while len(peeled):
            core[peeled] = k
            neighbors = graph.head[graph.arcs_from(peeled)]
            np.subtract.at(degree, neighbors, 1)
            peeled = np.unique(
                neighbors[(core[neighbors] == 0) & (degree[neighbors] <= k)]
            )
    yield graph.ids, core


def subtrees(piece: Subgraph) -> Iterator[Columns]:
    """Compute the subtree size and preorder interval of each vertex in a tree.

    Yields ``cluster_id, id, below, first, stop, parent, up_first, up_stop``.
    """
    graph = Adjacency(piece["src"], piece["dst"])
    parent, _, preorder, sizes = _build_bfs_tree(graph)
    parent_cols = graph.ids[parent], preorder[parent], (preorder + sizes)[parent]
    yield np.full(
        graph.size, piece["cluster_id"]
    ), graph.ids, sizes, preorder, preorder + sizes, *parent_cols


def blocks(piece: Subgraph) -> Iterator[Columns]:
    """Find biconnected blocks using a BFS tree (Tarjan and Vishkin, 1985).

    Yields ``id, top, child, below, size, is_bridge``.
    """
    graph = Adjacency(piece["src"], piece["dst"])
    parent, levels, preorder, sizes = _build_bfs_tree(graph)
    low, high = (
        ufunc.reduceat(preorder[graph.head], graph.start)
        for ufunc in (np.minimum, np.maximum)
    )
    for level in reversed(levels):
        np.minimum.at(low, parent[level], low[level])
        np.maximum.at(high, parent[level], high[level])

    # Each vertex represents the tree edge to its parent. Tree edges on a common cycle belong to the same block.
    is_cross = (
        (parent[graph.tail] != graph.head)
        & (parent[graph.head] != graph.tail)
        & (graph.tail < graph.head)
    )
    bypassing = np.flatnonzero(
        (low < preorder[parent]) | (high >= (preorder + sizes)[parent])
    )
    aux_edges = np.append(graph.tail[is_cross], bypassing), np.append(
        graph.head[is_cross], parent[bypassing]
    )
    block = label_components(graph.size, *aux_edges)
    topmost = np.flatnonzero(block != block[parent])
    block_ids, first_idx = np.unique(block[topmost], return_index=True)
    child = topmost[first_idx]
    num_descendants = np.bincount(block[topmost], sizes[topmost])[block_ids].astype(
        np.int64
    )
    block_idx = np.searchsorted(block_ids, block[1:])
    is_bridge = np.bincount(block)[block[1:]] == 1
    endpoints = graph.ids[parent[child[block_idx]]], graph.ids[child[block_idx]]
    yield graph.ids[1:], *endpoints, num_descendants[block_idx], np.full(
        len(block_idx), graph.size
    ), is_bridge


def _build_bfs_tree(
    graph: Adjacency,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the parents, levels, preorder indices and subtree sizes of a BFS tree rooted at the smallest vertex."""
    parent = np.append(0, np.full(graph.size - 1, -1))
    levels = []
    level = np.zeros(1, np.int64)
    while len(arc := (arc := graph.arcs_from(level))[parent[graph.head[arc]] < 0]):
        parent[graph.head[arc]] = graph.tail[arc]
        levels.append(
            level := graph.head[arc[parent[graph.head[arc]] == graph.tail[arc]]]
        )

    # Each subtree spans the interval ``[preorder, preorder + sizes)``. Siblings are contiguous within their level.
    sizes = np.ones(graph.size, np.int64)
    preorder = np.zeros(graph.size, np.int64)
    for level in reversed(levels):
        np.add.at(sizes, parent[level], sizes[level])
    for level in levels:
        offsets = np.cumsum(sizes[level]) - sizes[level]
        parent_preorder = preorder[parent[level]]
        preorder[level] = (
            parent_preorder
            + 1
            + offsets
            - offsets[np.searchsorted(parent_preorder, parent_preorder)]
        )
    return parent, levels, preorder, sizes
