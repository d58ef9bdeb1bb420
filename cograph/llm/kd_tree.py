"""A KD-tree for maximum inner product search over the integer vectors of one shard."""

import heapq
from dataclasses import dataclass

import numpy as np

# The two smallest longs are sentinels: one for a missing score, and one that out-of-range low scores are clamped to.
NO_SCORE = np.iinfo(np.int64).min
BELOW_RANGE_SCORE = NO_SCORE + 1

LONG_OVERFLOW_MESSAGE = "a component or a returned score is beyond the range of a long"

_QUERIES_PER_CHUNK = 256


@dataclass(frozen=True)
class Regions:
    """A spatial partitioning by the median splits of a sample, as ``axis, value, tiebreaker`` rows in heap order."""

    splits: np.ndarray

    @classmethod
    def of(
        cls, points: np.ndarray, tiebreakers: np.ndarray, min_points: int
    ) -> "Regions":
        """Repeatedly bisect all regions along their widest axis while each half has at least ``min_points``."""
        regions, splits = [np.arange(len(points))], []
        while len(regions[0]) >= 2 * min_points:
            halves = []
            for region in regions:
                axis = np.argmax(np.ptp(points[region].astype(np.float64), axis=0))
                halves += np.split(
                    region[np.lexsort((tiebreakers[region], points[region, axis]))],
                    [len(region) // 2],
                )
                splits.append(
                    (axis, points[halves[-1][0], axis], tiebreakers[halves[-1][0]])
                )
            regions = halves
        return cls(np.array(splits, np.int64))

    def __len__(self) -> int:
        return len(self.splits) + 1

    def find(self, points: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
        """Return the region index of each point."""
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.splits).bit_length()):
            axis, value, tiebreaker = self.splits[node].T
            coords = points[np.arange(len(points)), axis]
            node = (
                2 * node
                + 1
                + ((coords > value) | (coords == value) & (tiebreakers >= tiebreaker))
            )
        return node - len(self.splits)


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree in heap order. Node ``n`` has a tight bounding box from ``low[n]`` to ``high[n]``.

    Points are stored in leaf order and every split is at the median, so a node's range follows from its parent's.
    """

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "KdTree":
        """Build a tree by splitting each node along its widest axis until leaves have at most ``leaf_size`` points.

        ``points`` must be non-empty and ``leaf_size`` must be at least 2.
        """
        num_inner_nodes = (1 << ((len(points) - 1) // leaf_size).bit_length()) - 1
        low, high = np.empty((2, 2 * num_inner_nodes + 1, points.shape[1]), np.int64)
        order = np.arange(len(points))
        ranges = [(0, len(points))]
        for node in range(len(low)):
            start, stop = ranges[node]
            node_points = points[order[start:stop]]
            middle = (start + stop) // 2
            low[node], high[node] = node_points.min(axis=0), node_points.max(axis=0)
            if node < num_inner_nodes:
                split_axis = np.argmax(high[node] - low[node])
                order[start:stop] = order[start:stop][
                    np.argpartition(node_points[:, split_axis], middle - start)
                ]
                ranges += [(start, middle), (middle, stop)]
        return cls(ids[order], points[order], low, high)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` points for each query, excluding the query's own id.

        ``floors`` holds each query's minimum score. Unused slots have ``NO_SCORE``. Nearby queries share a traversal.
        """
        top_ids, scores = np.empty((2, len(queries), k), np.int64)
        order = KdTree.of(np.arange(len(queries)), queries, _QUERIES_PER_CHUNK).ids
        # Doubles multiply fastest and are exact up to 2**53; beyond that, fall back to Python integers.
        score_bound = _max_abs(queries) * _max_abs(self.points) * queries.shape[1]
        exact_queries = queries.astype(np.float64 if score_bound < 1 << 53 else object)
        for start in range(0, len(order), _QUERIES_PER_CHUNK):
            chunk = order[start : start + _QUERIES_PER_CHUNK]
            top_ids[chunk], scores[chunk] = self._best_first(
                ids[chunk], exact_queries[chunk], floors[chunk], k
            )
        return top_ids, scores

    def _best_first(
        self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Run a best-first search, pruning at each node the queries whose k-th score exceeds its upper bound."""
        top_ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), NO_SCORE)
        positive = np.maximum(queries, 0)
        negative = np.minimum(queries, 0)
        heap = []

        def push_node(node: int, start: int, stop: int, active: np.ndarray) -> None:
            high = self.high[node].astype(queries.dtype)
            low = self.low[node].astype(queries.dtype)
            bounds = np.maximum(
                positive[active] @ high + negative[active] @ low, BELOW_RANGE_SCORE
            )
            heapq.heappush(heap, (-bounds.max(), node, start, stop, active, bounds))

        push_node(0, 0, len(self.points), np.arange(len(queries)))
        while heap:
            _, node, start, stop, active, bounds = heapq.heappop(heap)
            active = active[bounds >= floors[active]]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.low):
                push_node(2 * node + 1, start, (start + stop) // 2, active)
                push_node(2 * node + 2, (start + stop) // 2, stop, active)
                continue
            cand_scores = np.maximum(
                queries[active] @ self.points[start:stop].astype(queries.dtype).T,
                BELOW_RANGE_SCORE,
            )
            eligible = (cand_scores >= floors[active, None]) & (
                self.ids[start:stop] != ids[active, None]
            )
            has_match = eligible.any(axis=1)
            active, cand_scores = active[has_match], _to_int64(
                np.where(eligible[has_match], cand_scores[has_match], NO_SCORE)
            )
            cand_ids = np.hstack(
                [
                    top_ids[active],
                    np.broadcast_to(self.ids[start:stop], cand_scores.shape),
                ]
            )
            cand_scores = np.hstack([scores[active], cand_scores])
            top_k = np.lexsort((cand_ids, ~cand_scores))[:, :k]
            top_ids[active], scores[active] = np.take_along_axis(
                cand_ids, top_k, 1
            ), np.take_along_axis(cand_scores, top_k, 1)
            floors[active] = np.maximum(floors[active], scores[active, -1])
        return top_ids, scores


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _to_int64(scores: np.ndarray) -> np.ndarray:
    if scores.max(initial=0) > np.iinfo(np.int64).max:
        raise OverflowError(LONG_OVERFLOW_MESSAGE)
    return scores.astype(np.int64)
