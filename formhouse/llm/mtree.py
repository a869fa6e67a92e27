"""An M-tree over integer vectors for best-first maximum inner product search.

The inner product is not a metric, so vectors are augmented with a coordinate that equalises their
norms; the largest inner product then corresponds to the smallest Euclidean distance. Distances
are used only for pruning; results are ranked by exact integer inner products.
See Ciaccia, Patella and Zezula, "M-tree" (1997), and Bachrach
et al., "Speeding Up the Xbox Recommender System Using a Euclidean Transformation" (2014).
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

PAGE_SIZE = 128

# Sentinel that is lower than any possible score.
NO_SCORE_THRESHOLD = 2 - 2**63

# Rounding error in a near-zero distance can reach about 1e-8 of the vector norm.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _Page:
    """A tree node: entries, their distances to the parent routing entry, and their covering radii.

    A leaf has no ``children``, and its radii are 0.
    """

    entries: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: tuple["_Page", ...] = ()


class RootPage:
    """The top-level routing vectors for all shards, and the maximum squared norm of any vector."""

    def __init__(self, routers: np.ndarray, max_squared_norm: float) -> None:
        self._square = max_squared_norm
        self._points = _augment_vectors(routers, max_squared_norm)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each stored vector's nearest router and the distance to it."""
        points = _augment_vectors(vectors, self._square)
        nearest = (points @ self._points.T).argmax(axis=1)
        return nearest, np.linalg.norm(points - self._points[nearest], axis=1)

    def nearest(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return each query's nearest non-empty router. Empty routers have a radius of ``-inf``."""
        return np.where(radii >= 0, queries @ self._points[:, :-1].T, -np.inf).argmax(
            axis=1
        )

    def promising(
        self, queries: np.ndarray, min_scores: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Check, per query and router, whether a vector within the radius could reach the minimum score."""
        sq_norm_sums = _squared_norms(queries)[:, None] + self._square
        search_radii = _euclidean_distances(
            sq_norm_sums, min_scores[:, None]
        ) + _ROUNDING_TOLERANCE * np.sqrt(sq_norm_sums)
        return (
            _euclidean_distances(sq_norm_sums, queries @ self._points[:, :-1].T) - radii
            <= search_radii
        )


class MTree:
    """The bulk-loaded subtree of one shard. ``comparisons`` counts inner products across searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_size: int = PAGE_SIZE
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._page_size = page_size
        self._square = _squared_norms(vectors).max()
        self._points = _augment_vectors(vectors, self._square)
        self._random = np.random.default_rng(0)
        self._root = self._load(np.arange(len(ids)), np.zeros(len(ids)))
        self.comparisons = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
        min_scores: np.ndarray | int = NO_SCORE_THRESHOLD,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` scores and their ids, breaking ties by smaller id.

        If fewer than ``k`` vectors reach a query's minimum score, the remaining slots hold a score
        below that minimum. All queries share one priority queue of pages, nearest first, and a page
        is scanned only for the queries whose results it could improve.
        """
        sq_norm_sums = _squared_norms(queries) + self._square
        tolerance = _ROUNDING_TOLERANCE * np.sqrt(sq_norm_sums)
        # Below 2**53, floating-point products are exact and much faster than integer ones.
        query_matrix = (
            queries.astype(np.float64) if sq_norm_sums.max() < 2**53 else queries
        )
        scores = np.full((k, len(queries)), min_scores - 1).T.copy()
        ids = np.zeros((len(queries), k), np.int64)
        search_radii = _euclidean_distances(sq_norm_sums, scores[:, -1]) + tolerance

        tiebreaker = count()
        zeros = np.zeros(len(queries))
        queue = [
            (0.0, next(tiebreaker), self._root, np.arange(len(queries)), zeros, zeros)
        ]
        while queue:
            _, _, page, query_idx, lower_bounds, parent_distances = heapq.heappop(queue)
            is_active = lower_bounds <= search_radii[query_idx]
            query_idx = query_idx[is_active]
            parent_distances = parent_distances[is_active]
            # Prune entries with the triangle inequality, using only precomputed distances.
            entry_bounds = (
                np.abs(parent_distances[:, None] - page.parent_distances) - page.radii
            )
            is_candidate = entry_bounds <= search_radii[query_idx, None]
            query_idx = query_idx[is_candidate.any(axis=1)]
            slots = np.flatnonzero(is_candidate.any(axis=0))
            entries = page.entries[slots]
            products = (
                query_matrix[query_idx]
                @ self._vectors[entries].astype(query_matrix.dtype).T
            )
            self.comparisons += products.size

            if page.children:
                for slot, distances in zip(
                    slots, _euclidean_distances(sq_norm_sums[query_idx], products.T)
                ):
                    lower_bounds = distances - page.radii[slot]
                    if (in_range := lower_bounds <= search_radii[query_idx]).any():
                        state = (
                            query_idx[in_range],
                            lower_bounds[in_range],
                            distances[in_range],
                        )
                        priority = state[1].min(), next(tiebreaker)
                        heapq.heappush(queue, (*priority, page.children[slot], *state))
                continue

            leaf_scores = products.astype(np.int64)
            if excluded_ids is not None:
                leaf_scores[excluded_ids[query_idx, None] == self._ids[entries]] = (
                    NO_SCORE_THRESHOLD - 1
                )
            can_improve = (leaf_scores >= scores[query_idx, -1:]).any(axis=1)
            query_idx = query_idx[can_improve]
            leaf_scores = leaf_scores[can_improve]
            all_scores = np.hstack([scores[query_idx], leaf_scores])
            all_ids = np.hstack(
                [ids[query_idx], np.broadcast_to(self._ids[entries], leaf_scores.shape)]
            )
            top_k = np.lexsort((all_ids, -all_scores))[:, :k]
            scores[query_idx] = np.take_along_axis(all_scores, top_k, axis=1)
            ids[query_idx] = np.take_along_axis(all_ids, top_k, axis=1)
            search_radii[query_idx] = (
                _euclidean_distances(sq_norm_sums[query_idx], scores[query_idx, -1])
                + tolerance[query_idx]
            )
        return scores, ids

    def _load(self, members: np.ndarray, parent_distances: np.ndarray) -> _Page:
        """Bulk-load a subtree: cluster members around sampled routers and recurse into each cluster."""
        if len(members) <= self._page_size:
            return _Page(members, parent_distances, np.zeros(len(members)))
        fan_out = min(self._page_size, -(-2 * len(members) // self._page_size))
        routers = self._random.choice(len(members), fan_out, replace=False)
        points = self._points[members]
        nearest = (points @ points[routers].T).argmax(axis=1)
        # Split a skewed cluster: duplicate vectors all map to one router and would recurse forever.
        largest_cluster = np.flatnonzero(nearest == np.bincount(nearest).argmax())
        if len(largest_cluster) > 0.9 * len(members):
            nearest[largest_cluster] = np.arange(len(largest_cluster)) % fan_out
        used_routers = np.unique(nearest)
        children = []
        radii = []
        for router in used_routers:
            in_cluster = nearest == router
            distances = np.linalg.norm(
                points[in_cluster] - points[routers[router]], axis=1
            )
            children.append(self._load(members[in_cluster], distances))
            radii.append(distances.max())
        routers = routers[used_routers]
        return _Page(
            members[routers],
            parent_distances[routers],
            np.array(radii),
            tuple(children),
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors.astype(np.float64)).sum(axis=1)


def _augment_vectors(vectors: np.ndarray, max_squared_norm: float) -> np.ndarray:
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(max_squared_norm - _squared_norms(vectors), 0))]
    )


def _euclidean_distances(sq_norm_sums: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances from pairwise sums of squared norms and inner products."""
    return np.sqrt(np.maximum(sq_norm_sums - 2.0 * products, 0))
