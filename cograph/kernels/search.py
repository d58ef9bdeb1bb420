"""Shortest paths from a slice of the roots in one bounded-size component (Brandes, 2001).

Each ``piece`` is a subgraph with the component's edges in ``src`` and ``dst`` and, optionally, the selected root ids
in ``root``. Its ``slice`` (index) and ``slices`` (count) determine which subset of the roots it processes.
"""

from collections.abc import Iterator

import numpy as np

from cograph.kernels.adjacency import Adjacency
from cograph.kernels.batches import Columns, Subgraph

# Roots are processed in batches that visit about this many arcs, which keeps the BFS state in cache.
_ARCS_PER_GROUP = 400_000

PATH_COUNT_OVERFLOW_MESSAGE = "a count of shortest paths exceeds the range of a double, so credit cannot be divided"


class _MultiSourceBfs:
    """Breadth-first search from several roots. The state for root index r and vertex v is in cell ``r * size + v``.

    A vertex may represent several ``copies``. In that case, ``paths`` counts the shortest paths that end at a single
    copy, and ``passing`` counts those that go through any copy.
    """

    def __init__(
        self, graph: Adjacency, roots: np.ndarray, copies: np.ndarray | None = None
    ):
        self.graph, self.roots = graph, roots
        num_cells = len(roots) * graph.size
        self.depth = np.zeros(num_cells, np.int64)
        self.paths = np.zeros(num_cells)
        self.passing = self.paths if copies is None else np.zeros(num_cells)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        unvisited = np.ones(num_cells, bool)
        incoming_arc = np.empty(num_cells, np.int64)
        parent_offset = graph.tail - graph.head
        frontier = np.arange(len(roots)) * graph.size + roots
        self.paths[frontier] = self.passing[frontier] = 1.0
        while num_cells := num_cells - len(frontier):
            unvisited[frontier] = False
            vertex = frontier % graph.size
            arc = graph.arcs_from(vertex)
            child = np.repeat(frontier - vertex, graph.degree[vertex]) + graph.head[arc]
            unvisited_idx = np.flatnonzero(unvisited[child])
            arc = arc[unvisited_idx]
            child = child[unvisited_idx]
            parent = child + parent_offset[arc]
            np.add.at(self.paths, child, self.passing[parent])
            self.levels.append((parent, child, arc))
            incoming_arc[child] = arc
            frontier = child[incoming_arc[child] == arc]
            self.depth[frontier] = len(self.levels)
            if copies is not None:
                self.passing[frontier] = (
                    self.paths[frontier] * copies[frontier % graph.size]
                )

    def credits(self, weight: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Propagate each cell's ``weight`` to its parents in place, deepest level first, yielding each arc's credit."""
        if np.isinf(self.paths.max()):
            raise OverflowError(PATH_COUNT_OVERFLOW_MESSAGE)
        for parent, child, arc in reversed(self.levels):
            credit = weight[child] * (self.passing[parent] / self.paths[child])
            np.add.at(weight, parent, credit)
            yield parent, child, arc, credit

    def weights(self) -> np.ndarray:
        """Return each cell's fraction of the root's shortest paths ending at or crossing it, summed over targets."""
        weight = np.ones(len(self.paths))
        for _ in self.credits(weight):
            pass
        return weight

    def root_id(self, cells: np.ndarray) -> np.ndarray:
        return self.graph.ids[self.roots[cells // self.graph.size]]

    def vertex_id(self, cells: np.ndarray) -> np.ndarray:
        return self.graph.ids[cells % self.graph.size]


def _iter_bfs_batches(graph: Adjacency, piece: Subgraph) -> Iterator[_MultiSourceBfs]:
    roots = (
        graph.numbers(np.unique(piece["root"]))
        if "root" in piece
        else np.arange(graph.size)
    )
    roots = roots[piece["slice"] :: piece["slices"]]
    batch_size = max(1, _ARCS_PER_GROUP // len(graph.head))
    copies = (
        graph.per_vertex(piece["src_copies"], piece["dst_copies"])
        if "src_copies" in piece
        else None
    )
    for start in range(0, len(roots), batch_size):
        yield _MultiSourceBfs(graph, roots[start : start + batch_size], copies)


def _graph(piece: Subgraph) -> Adjacency:
    return Adjacency(piece["src"], piece["dst"])


def reached(piece: Subgraph) -> Iterator[Columns]:
    """Yield ``root, id, depth, paths``: each vertex's distance and shortest-path count from each root."""
    for bfs in _iter_bfs_batches(_graph(piece), piece):
        cells = np.arange(len(bfs.paths))
        yield bfs.root_id(cells), bfs.vertex_id(cells), bfs.depth, bfs.paths


def vertex_weights(piece: Subgraph) -> Iterator[Columns]:
    """Yield ``root, id, weight`` for each root and vertex."""
    for bfs in _iter_bfs_batches(_graph(piece), piece):
        cells = np.arange(len(bfs.paths))
        yield bfs.root_id(cells), bfs.vertex_id(cells), bfs.weights()


def steps(piece: Subgraph) -> Iterator[Columns]:
    """Yield ``root, parent, child, depth, paths`` for each arc of each root's shortest-path DAG."""
    for bfs in _iter_bfs_batches(_graph(piece), piece):
        for parent, child, _ in bfs.levels:
            endpoints = bfs.vertex_id(parent), bfs.vertex_id(child)
            yield bfs.root_id(child), *endpoints, bfs.depth[child], bfs.paths[parent]


def step_credits(piece: Subgraph) -> Iterator[Columns]:
    """Yield ``root, parent, child, credit`` for each arc of each root's shortest-path DAG."""
    for bfs in _iter_bfs_batches(_graph(piece), piece):
        for parent, child, _, credit in bfs.credits(np.ones(len(bfs.paths))):
            yield bfs.root_id(child), bfs.vertex_id(parent), bfs.vertex_id(
                child
            ), credit


def depth_counts(piece: Subgraph) -> Iterator[Columns]:
    """Yield ``root, depth, reached``: the number of vertices at each depth, starting at depth 1."""
    graph = _graph(piece)
    for bfs in _iter_bfs_batches(graph, piece):
        num_depths = len(bfs.levels) + 1
        counts = np.bincount(
            np.repeat(np.arange(len(bfs.roots)) * num_depths, graph.size) + bfs.depth
        )
        counts[::num_depths] = 0
        nonzero_idx = np.flatnonzero(counts)
        yield graph.ids[
            bfs.roots[nonzero_idx // num_depths]
        ], nonzero_idx % num_depths, counts[nonzero_idx]


def vertex_loads(piece: Subgraph) -> Iterator[Columns]:
    """Yield ``id, load``: the vertex's Brandes dependency (shortest paths through it), summed over the roots."""
    graph = _graph(piece)
    load = np.zeros(graph.size)
    for bfs in _iter_bfs_batches(graph, piece):
        dependency = np.where(bfs.depth > 0, bfs.weights() - 1.0, 0.0)
        load += dependency.reshape(-1, graph.size).sum(axis=0)
    yield graph.ids, load


def edge_loads(piece: Subgraph) -> Iterator[Columns]:
    """Yield ``cluster_id, src, dst, load``: the edge's betweenness credit, summed over the roots.

    If the edges have ``src_mass`` and ``dst_mass`` columns, each vertex counts as that many roots and targets.
    """
    graph = _graph(piece)
    mass = (
        graph.per_vertex(piece["src_mass"], piece["dst_mass"])
        if "src_mass" in piece
        else np.ones(graph.size)
    )
    load = np.zeros(len(graph.head))
    for bfs in _iter_bfs_batches(graph, piece):
        for _, _, arc, credit in bfs.credits(np.outer(mass[bfs.roots], mass).ravel()):
            np.add.at(load, arc, credit)
    yield np.full(len(piece["src"]), piece["cluster_id"]), piece["src"], piece[
        "dst"
    ], np.bincount(graph.edge, load)


def scaled_edge_loads(piece: Subgraph) -> Iterator[Columns]:
    """Yield ``cluster_id, src, dst, load, squares``, with credit scaled linearly from 0 to 1 along each path."""
    graph = _graph(piece)
    load, sum_squares = np.zeros((2, len(piece["src"])))
    for bfs in _iter_bfs_batches(graph, piece):
        for _, child, arc, credit in bfs.credits(
            (bfs.depth > 1) / np.maximum(bfs.depth - 1, 1)
        ):
            scaled_credit = credit * (bfs.depth[child] - 1)
            np.add.at(load, graph.edge[arc], scaled_credit)
            np.add.at(sum_squares, graph.edge[arc], scaled_credit * scaled_credit)
    yield np.full(len(load), piece["cluster_id"]), piece["src"], piece[
        "dst"
    ], load, sum_squares


def routes(piece: Subgraph) -> Iterator[Columns]:
    """Yield ``root, origin, hops, paths, route`` for each ``origin`` and its root.

    ``route`` is the lexicographically smallest shortest path from origin to root. All origins must be in the component.
    """
    graph = _graph(piece)
    query_roots = graph.numbers(piece["root"])
    query_origins = graph.numbers(piece["origin"])
    for bfs in _iter_bfs_batches(graph, piece):
        min_parent = np.full(len(bfs.paths), len(bfs.paths))
        for parent, child, _ in bfs.levels:
            np.minimum.at(min_parent, child, parent)
        in_batch = np.isin(query_roots, bfs.roots)
        origins = (
            np.searchsorted(bfs.roots, query_roots[in_batch]) * graph.size
            + query_origins[in_batch]
        )
        route_strings = np.empty(len(origins), object)
        for index, origin in enumerate(origins):
            route = [origin]
            for _ in range(bfs.depth[origin]):
                route.append(min_parent[route[-1]])
            route_strings[index] = ",".join(
                map(str, bfs.vertex_id(np.array(route)).tolist())
            )
        yield bfs.root_id(origins), bfs.vertex_id(origins), bfs.depth[
            origins
        ], bfs.paths[origins], route_strings
