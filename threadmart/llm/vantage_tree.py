"""A vantage-point tree (Yianilos, 1993) over one shard of vectors, with batched nearest-neighbour search.

For unit vectors, Euclidean distance is a metric that decreases as cosine similarity increases. Each node
splits its points at their median distance from a vantage point. By the triangle inequality, a query's
distance to that sphere is a lower bound on its distance to any point on the other side.
"""

from dataclasses import dataclass

import numpy as np

from threadmart.llm.arrays import slice_by_budget

# Rounding in matrix products depends on position, so they only select candidates, which are then rescored exactly.
_COSINE_TOLERANCE = 1e-9
_DISTANCE_TOLERANCE = 1e-6
_MAX_BLOCK_VALUES = 1 << 20
_DIAMETER = 2.0
_RINGS = (0, 0.3, 1)


@dataclass(frozen=True)
class _Node:
    """An internal node. Distances from ``vantage`` range from ``nearest`` to ``farthest`` and split at ``radius``."""

    vantage: np.ndarray
    nearest: float
    radius: float
    farthest: float
    inside: "_Node | np.ndarray"
    outside: "_Node | np.ndarray"


class _Vectors:
    """Finite, non-zero vectors, scaled by powers of two to avoid overflow and underflow while preserving cosines."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(_dot_products(self.values, self.values))

    def units(self, rows: np.ndarray) -> np.ndarray:
        return self.values[rows] / self.norms[rows, None]


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing sequentially so equal vectors score identically at any position."""
    return np.cumsum(left * right, axis=1)[:, -1]


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class VantageTree:
    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_points: int = 128
    ) -> None:
        self.ids, self.points = ids, _Vectors(vectors)
        self._leaf_points = leaf_points
        self._random = np.random.default_rng(0)
        self.root = self._grow(np.argsort(ids, kind="stable"))

    def _grow(self, rows: np.ndarray) -> _Node | np.ndarray:
        """Build a subtree, balanced even with duplicates, on the sampled point with the highest distance variance."""
        if len(rows) <= self._leaf_points:
            return rows
        candidates = self.points.units(self._random.choice(rows, 8))
        distances = _cosine_to_distance(candidates @ self.points.units(rows).T)
        best = distances.var(axis=1).argmax()
        mid = len(rows) // 2
        order = np.argsort(distances[best], kind="stable")
        inside = self._grow(rows[order[:mid]])
        outside = self._grow(rows[order[mid:]])
        return _Node(
            candidates[best], *distances[best, order[[0, mid, -1]]], inside, outside
        )


class NearestNeighborSearch:
    """Find the ``count`` nearest neighbours of each query, excluding its own id and breaking ties by smaller id.

    A subtree is pruned if it cannot contain a point ``relaxation`` times closer than the current k-th neighbour. At 1
    the search is exact; otherwise each distance is at most ``relaxation`` times the true one.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        count: int,
        relaxation: float,
    ) -> None:
        self._tree = tree
        self._ids = ids
        self._queries = _Vectors(vectors)
        self._relaxation = relaxation
        self.neighbours = np.zeros((len(ids), count), np.int64)
        self.scores = np.full((len(ids), count), -np.inf)
        self.comparisons = 0
        # Batched queries cannot each visit their nearest subtree first. Traverse the tree in expanding distance bands
        # instead, so that nearby leaves shrink the search radius before distant ones are considered.
        self._outer = np.full(len(ids), -1.0)
        for radius_fraction in _RINGS:
            self._inner, self._outer = self._outer, np.maximum(
                self._outer, radius_fraction * self._radii(slice(None))
            )
            self._visit(tree.root, np.arange(len(ids)), np.zeros(len(ids)))

    def _radii(self, queries: np.ndarray | slice) -> np.ndarray:
        return (
            np.minimum(
                _cosine_to_distance(self.scores[queries, -1]) / self._relaxation,
                _DIAMETER,
            )
            + _DISTANCE_TOLERANCE
        )

    def _visit(
        self, node: _Node | np.ndarray, queries: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        """Search a subtree, given ``lower_bounds`` on the distance from each query to its points."""
        in_range = lower_bounds <= np.minimum(
            self._outer[queries], self._radii(queries)
        )
        queries = queries[in_range]
        lower_bounds = lower_bounds[in_range]
        if not isinstance(node, _Node):
            self._scan(node, queries[lower_bounds > self._inner[queries]])
        elif len(queries):
            # Avoid a matrix product, whose rounding could assign a leaf to two distance bands or to none.
            distances = _cosine_to_distance(
                (self._queries.units(queries) * node.vantage).sum(axis=1)
            )
            lower_bounds = np.maximum.reduce(
                [lower_bounds, node.nearest - distances, distances - node.farthest]
            )
            self._visit(
                node.inside, queries, np.maximum(lower_bounds, distances - node.radius)
            )
            self._visit(
                node.outside, queries, np.maximum(lower_bounds, node.radius - distances)
            )

    def _scan(self, leaf: np.ndarray, queries: np.ndarray) -> None:
        points = self._tree.points
        ids = self._tree.ids
        k = self.scores.shape[1]
        self.comparisons += len(leaf) * len(queries)
        cosines = self._queries.units(queries) @ points.units(leaf).T
        cosines[self._ids[queries, None] == ids[leaf]] = -np.inf
        threshold = np.maximum(self.scores[queries, -1], -1)
        if len(leaf) > k:
            threshold = np.maximum(threshold, np.partition(cosines, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(cosines >= threshold[:, None] - _COSINE_TOLERANCE)
        for block in slice_by_budget(
            np.full(len(rows), points.values.shape[1]), _MAX_BLOCK_VALUES
        ):
            query_idx = queries[rows[block]]
            point_idx = leaf[columns[block]]
            dots = _dot_products(
                self._queries.values[query_idx], points.values[point_idx]
            )
            self._keep_best(
                query_idx,
                ids[point_idx],
                dots / (self._queries.norms[query_idx] * points.norms[point_idx]),
            )

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_queries = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.append(query_idx, np.repeat(unique_queries, k))
        ids = np.append(ids, self.neighbours[unique_queries])
        scores = np.append(scores, self.scores[unique_queries])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], unique_queries)[:, None] + np.arange(k)
        ]
        self.neighbours[unique_queries], self.scores[unique_queries] = (
            ids[top_k],
            scores[top_k],
        )
