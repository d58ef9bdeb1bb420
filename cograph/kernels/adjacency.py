"""Compressed sparse row (CSR) adjacency arrays for a size-bounded component."""

import numpy as np


class Adjacency:
    """CSR adjacency with vertices indexed in ascending id order and two arcs per edge, sorted by tail and head."""

    def __init__(self, src: np.ndarray, dst: np.ndarray):
        self.ids, tails = np.unique(np.concatenate([src, dst]), return_inverse=True)
        self.size, self._ends = len(self.ids), tails
        heads = np.roll(tails, len(src))
        order = np.argsort(tails * self.size + heads)
        self.tail = tails[order]
        self.head = heads[order]
        self.edge = order % len(src)
        self.degree = np.bincount(tails)
        self.stop = np.cumsum(self.degree)
        self.start = self.stop - self.degree

    def numbers(self, ids: np.ndarray) -> np.ndarray:
        """Return the vertex indices of the given ids."""
        return np.searchsorted(self.ids, ids)

    def per_vertex(self, src_values: np.ndarray, dst_values: np.ndarray) -> np.ndarray:
        """Build a per-vertex array from the values at both endpoints of each edge."""
        values = np.empty(self.size, src_values.dtype)
        values[self._ends] = np.concatenate([src_values, dst_values])
        return values

    def arcs_from(self, vertices: np.ndarray) -> np.ndarray:
        """Return the indices of the outgoing arcs of each vertex, concatenated in input order."""
        degree = self.degree[vertices]
        arcs = np.repeat(self.stop[vertices] - np.cumsum(degree), degree)
        arcs += np.arange(len(arcs))
        return arcs
