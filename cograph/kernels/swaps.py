"""Random degree-preserving edge swaps within bounded-size subgraphs."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from cograph.kernels.batches import Columns, Subgraph
from cograph.kernels.forests import label_components

# A vectorized step costs about as much as this many scalar swaps, and needs one bit per vertex pair in each subgraph.
_MIN_VECTORIZED_SUBGRAPHS = 32
_MAX_VECTORIZED_VERTICES = 4096


def rewire_components(sweeps: int, pieces: list[Subgraph]) -> Columns:
    """Return ``cluster_id, src, dst`` after applying :func:`swap_ends` to disjoint components.

    Vertex ids are offset by each component's ``shift``. Rewiring may disconnect a component, so ``cluster_id`` is
    recomputed as the smallest vertex id reachable from each edge.
    """
    shifted = (
        piece | {col: piece[col] + np.int64(piece["shift"]) for col in ("src", "dst")}
        for piece in pieces
    )
    oversized, vectorizable = [], []
    for piece in sorted(shifted, key=lambda subgraph: -len(subgraph["src"])):
        endpoints = np.append(piece["src"], piece["dst"])
        fits = (
            len(endpoints) <= _MAX_VECTORIZED_VERTICES
            or len(np.unique(endpoints)) <= _MAX_VECTORIZED_VERTICES
        )
        (vectorizable if fits else oversized).append(piece)
    rewired = [
        next(swap_ends(sweeps, True, piece))[1:]
        for piece in oversized + vectorizable[:_MIN_VECTORIZED_SUBGRAPHS]
    ]
    if len(vectorizable) > _MIN_VECTORIZED_SUBGRAPHS:
        rewired.append(
            _swap_edges_vectorized(sweeps, vectorizable[_MIN_VECTORIZED_SUBGRAPHS:])
        )
    src, dst = map(np.concatenate, zip(*rewired))
    ids, indices = np.unique(np.append(src, dst), return_inverse=True)
    return (
        ids[label_components(len(ids), *np.split(indices, 2))[indices[: len(src)]]],
        src,
        dst,
    )


def swap_ends(sweeps: int, either_end: bool, piece: Subgraph) -> Iterator[Columns]:
    """Yield ``cluster_id, src, dst`` after ``sweeps`` attempts per edge to swap its ``dst`` with a random edge's.

    With ``either_end``, the other edge's ``src`` may be swapped instead. A swap is rejected if it would create a
    self-loop or a duplicate edge, which keeps all graphs with this degree sequence equally likely.
    """
    edges = sorted(zip(piece["src"].tolist(), piece["dst"].tolist()))
    rng = np.random.PCG64(piece["lot"] % 2**64)
    edge_set = {(a, b) if a < b else (b, a) for a, b in edges}
    for _ in range(sweeps):
        for i, draw in enumerate(rng.random_raw(len(edges)).tolist()):
            j = (draw >> 1) % len(edges)
            (a, b), (c, d) = edges[i], edges[j][:: -1 if either_end and draw & 1 else 1]
            new_edges = (a, d) if a < d else (d, a), (c, b) if c < b else (b, c)
            if a != d and c != b and edge_set.isdisjoint(new_edges):
                edge_set -= {(a, b) if a < b else (b, a), (c, d) if c < d else (d, c)}
                edge_set.update(new_edges)
                edges[i], edges[j] = (a, d), (c, b)
    yield np.full(len(edges), piece["cluster_id"]), *np.array(edges).T


def _swap_edges_vectorized(sweeps: int, pieces: list[Subgraph]) -> Columns:
    """Return ``src, dst`` after exactly the same swaps as :func:`swap_ends`, for disjoint subgraphs, largest first.

    Swaps within a subgraph depend on each other, but the n-th edge of every subgraph can be processed in a single
    vectorized step. Edges are ordered by step and then by subgraph.
    """
    sizes = np.array([len(piece["src"]) for piece in pieces])
    edge_subgraph = np.repeat(np.arange(len(pieces)), sizes)
    src, dst = (
        np.concatenate([piece[col] for piece in pieces]) for col in ("src", "dst")
    )
    step = _positions_within_runs(sizes)
    offsets = np.append(0, np.cumsum(np.bincount(step)))
    position = offsets[step] + edge_subgraph
    interleaved = np.empty((len(src), 2), np.int64)
    interleaved[position] = np.stack([src, dst], axis=1)[
        np.lexsort((dst, src, edge_subgraph))
    ]
    ids, endpoints = np.unique(interleaved.ravel(), return_inverse=True)
    vertex_subgraph = np.empty(len(ids), np.int64)
    vertex_subgraph[endpoints[2 * position]] = vertex_subgraph[
        endpoints[2 * position + 1]
    ] = edge_subgraph
    adjacency = _AdjacencyBitset(vertex_subgraph, endpoints[::2], endpoints[1::2])

    rngs = [np.random.PCG64(piece["lot"] % 2**64) for piece in pieces]
    num_choices = sizes[edge_subgraph].astype(np.uint64)
    partners = np.empty(len(src), np.int64)
    for _ in range(sweeps):
        draws = np.concatenate(
            [rng.random_raw(size) for rng, size in zip(rngs, sizes.tolist())]
        )
        partners[position] = 2 * (
            offsets[((draws >> 1) % num_choices).view(np.int64)] + edge_subgraph
        ) + (draws & 1).view(np.int64)
        for start, stop in pairwise(offsets.tolist()):
            partner = partners[start:stop]
            current = endpoints[2 * start : 2 * stop]
            # For edges a-b and c-d the rows are a, d, c, b, a, so adjacent rows alternate between new and old edges.
            cycle = np.array(
                [
                    current[::2],
                    endpoints[partner ^ 1],
                    endpoints[partner],
                    current[1::2],
                    current[::2],
                ]
            )
            swapped = adjacency.exchange(cycle[:-1], cycle[1:])
            partner_start, (_, d, c, b, _) = partner[swapped] & ~1, cycle[:, swapped]
            (
                current[2 * swapped + 1],
                endpoints[partner_start],
                endpoints[partner_start + 1],
            ) = (d, c, b)
    return ids[endpoints[2 * position]], ids[endpoints[2 * position + 1]]


class _AdjacencyBitset:
    """One bit per vertex pair within a subgraph. Bits are set for edges, and for self-loops so that none is created."""

    def __init__(self, vertex_subgraph: np.ndarray, src: np.ndarray, dst: np.ndarray):
        sizes = np.bincount(vertex_subgraph)
        vertices = np.arange(len(vertex_subgraph))
        self._column = np.empty_like(vertex_subgraph)
        self._column[np.argsort(vertex_subgraph, kind="stable")] = (
            _positions_within_runs(sizes)
        )
        # Subgraphs never share a byte, so they can all be updated in one vectorized write.
        num_bytes = sizes * (sizes + 1) // 16 + 1
        self._row = (
            8 * (np.cumsum(num_bytes) - num_bytes)[vertex_subgraph]
            + self._column * (self._column + 1) // 2
        )
        self._bits = np.zeros(num_bytes.sum(), np.uint8)
        np.bitwise_or.at(
            self._bits,
            *self._locate(np.append(src, vertices), np.append(dst, vertices)),
        )

    def exchange(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Toggle the four vertex pairs in each column whose first and third are unset; return those column indices."""
        byte_idx, mask = self._locate(src, dst)
        conflicts = self._bits[byte_idx[::2]] & mask[::2]
        accepted = np.flatnonzero((conflicts[0] | conflicts[1]) == 0)
        for indices, masks in zip(byte_idx[:, accepted], mask[:, accepted]):
            self._bits[indices] ^= masks
        return accepted

    def _locate(
        self, src: np.ndarray, dst: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bit = self._row[np.maximum(src, dst)] + self._column[np.minimum(src, dst)]
        return bit >> 3, np.uint8(1) << (bit & 7).astype(np.uint8)


def _positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within consecutive runs of the given ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
