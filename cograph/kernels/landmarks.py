"""Landmark selection for each vertex of a size-bounded component."""

from collections.abc import Iterator

import numpy as np

from cograph.kernels.adjacency import Adjacency
from cograph.kernels.batches import Columns, Subgraph


def landmarks(k: int, piece: Subgraph) -> Iterator[Columns]:
    """Yield ``id, landmark, hops``. Edges must carry their endpoints' ``src_priority`` and ``dst_priority``."""
    graph = Adjacency(piece["src"], piece["dst"])
    by_rank = np.argsort(
        -graph.per_vertex(piece["src_priority"], piece["dst_priority"]), kind="stable"
    )
    # Entries are encoded as ``vertex * size + landmark rank``, so they sort by vertex, then highest priority first.
    top_k = frontier = np.arange(graph.size) * graph.size + np.argsort(by_rank)
    hops = 0
    while len(frontier):
        vertex, rank = np.divmod(frontier, graph.size)
        yield graph.ids[vertex], graph.ids[by_rank[rank]], np.full(len(frontier), hops)
        candidates = graph.head[graph.arcs_from(vertex)] * graph.size + np.repeat(
            rank, graph.degree[vertex]
        )
        merged = np.sort(np.concatenate([top_k, candidates]))
        merged = merged[np.diff(merged, prepend=-1) > 0]
        merged = merged[
            np.arange(len(merged))
            - np.searchsorted(merged, merged - merged % graph.size)
            < k
        ]
        top_k, frontier, hops = (
            merged,
            np.setdiff1d(merged, top_k, assume_unique=True),
            hops + 1,
        )
