"""A vantage-point tree for maximum inner product search (MIPS) over one shard of vectors.

Inner products do not satisfy the triangle inequality. Augmenting each vector with a coordinate
that raises its norm to the maximum reduces MIPS to Euclidean nearest-neighbor search
(Bachrach et al., 2014). The tree indexes the augmented points; scores use the original vectors.
"""

from dataclasses import dataclass

import numpy as np

NO_ID = np.iinfo(np.int64).max

# Floating-point tolerances for cosines and derived distances, so rounding cannot affect pruning.
_COSINE_SLACK = 1e-12
_DISTANCE_SLACK = 1e-5


@dataclass(frozen=True)
class _Fork:
    """An internal node: `inside` points are <= `radius` from `vantage`, `outside` points >=."""

    vantage: np.ndarray
    radius: float
    inside: "_Fork | np.ndarray"
    outside: "_Fork | np.ndarray"


class VantageTree:
    """A balanced tree over non-zero, finite `vectors`, with up to `leaf_size` per leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> None:
        id_order = np.argsort(ids)
        self.ids = ids[id_order]
        self.vectors = vectors[id_order]
        norms = _lengths(self.vectors)
        self.scale = norms.max()
        extra_coordinate = np.sqrt(1 - (norms / self.scale) ** 2)
        self.points = np.column_stack([self.vectors / self.scale, extra_coordinate])
        self.root = self._grow(np.arange(ids.size), leaf_size)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` ids and scores, excluding its own id; pad with `NO_ID`.

        A branch is pruned when `relaxation` times its triangle-inequality lower bound exceeds
        the current k-th best distance. The search is exact when `relaxation` is 1.
        """
        search = _BatchSearch(self, query_ids, queries, k, relaxation)
        query_indices = np.arange(query_ids.size)
        search.go_home(self.root, query_indices)
        search.explore(self.root, query_indices)
        return search.ids, search.scores

    def _grow(self, rows: np.ndarray, leaf_size: int) -> _Fork | np.ndarray:
        if rows.size <= leaf_size:
            return rows
        points = self.points[rows]
        # A vantage point far from the centroid gives a wider spread of distances.
        vantage = points[np.argmin(points @ points.mean(axis=0))].copy()
        distances = _cosines_to_distances(points @ vantage)
        nearer, farther = np.array_split(np.argsort(distances, kind="stable"), 2)
        radius = (distances[nearer[-1]] + distances[farther[0]]) / 2
        children = (self._grow(rows[half], leaf_size) for half in (nearer, farther))
        return _Fork(vantage, radius, *children)


class _BatchSearch:
    """Tree traversal for a batch of queries, using one matrix product per node."""

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self.ids = np.full((query_ids.size, k), NO_ID)
        self.scores = np.full((query_ids.size, k), -np.inf)
        self._tree = tree
        self._own_ids = query_ids
        self._k = k
        self._relaxation = relaxation
        self._components = np.ascontiguousarray(queries.T)
        self._homes = np.empty(query_ids.size, np.int64)
        self._lengths = _lengths(queries)
        self._points = np.pad(queries / self._lengths[:, None], ((0, 0), (0, 1)))

    def go_home(self, node: _Fork | np.ndarray, query_indices: np.ndarray) -> None:
        """Descend to the leaf containing each query and scan it to get an initial bound."""
        if not query_indices.size:
            return
        if not isinstance(node, _Fork):
            self._homes[query_indices] = node[0]
            self._scan(node, query_indices)
            return
        is_inside = (
            _cosines_to_distances(self._points[query_indices] @ node.vantage)
            < node.radius
        )
        self.go_home(node.inside, query_indices[is_inside])
        self.go_home(node.outside, query_indices[~is_inside])

    def explore(self, node: _Fork | np.ndarray, query_indices: np.ndarray) -> None:
        """Scan the remaining leaves that each query's bound does not prune."""
        if not query_indices.size:
            return
        if not isinstance(node, _Fork):
            self._scan(node, query_indices[self._homes[query_indices] != node[0]])
            return
        margin = (
            _cosines_to_distances(self._points[query_indices] @ node.vantage)
            - node.radius
        )
        for child, lower_bound in ((node.inside, margin), (node.outside, -margin)):
            search_radius = _cosines_to_distances(self._kth_cosines(query_indices))
            should_visit = (
                self._relaxation * (lower_bound - _DISTANCE_SLACK) <= search_radius
            )
            self.explore(child, query_indices[should_visit])

    def _kth_cosines(self, query_indices: np.ndarray) -> np.ndarray:
        return (
            self.scores[query_indices, -1]
            / self._lengths[query_indices]
            / self._tree.scale
        )

    def _scan(self, rows: np.ndarray, query_indices: np.ndarray) -> None:
        tree = self._tree
        cosines = self._points[query_indices] @ tree.points[rows].T
        threshold = self._kth_cosines(query_indices)
        if rows.size > self._k and np.isinf(threshold).any():
            # Keep the top k + 1, since one of them may be the query's own row.
            threshold = np.maximum(threshold, np.sort(cosines, axis=1)[:, -self._k - 1])
        pair_queries, pair_rows = np.nonzero(
            cosines >= threshold[:, None] - _COSINE_SLACK
        )
        not_self = (
            self._own_ids[query_indices[pair_queries]] != tree.ids[rows[pair_rows]]
        )
        pair_queries = query_indices[pair_queries[not_self]]
        pair_rows = pair_rows[not_self]
        # Sum in component order so identical vectors get identical scores regardless of position.
        scores = np.zeros(pair_queries.size)
        for query_coords, leaf_coords in zip(
            self._components, tree.vectors[rows].T, strict=True
        ):
            scores += query_coords[pair_queries] * leaf_coords[pair_rows]
        self._admit(pair_queries, tree.ids[rows[pair_rows]], scores)

    def _admit(
        self, pair_queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        query_indices = np.unique(pair_queries)
        pair_queries = np.concatenate([np.repeat(query_indices, self._k), pair_queries])
        ids = np.concatenate([self.ids[query_indices].ravel(), ids])
        scores = np.concatenate([self.scores[query_indices].ravel(), scores])
        order = np.lexsort((ids, -scores, pair_queries))
        top_k = order[
            np.searchsorted(pair_queries[order], query_indices)[:, None]
            + np.arange(self._k)
        ]
        self.ids[query_indices], self.scores[query_indices] = ids[top_k], scores[top_k]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Return Euclidean norms, scaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
