"""A vantage-point tree (Yianilos, 1993) for maximum inner product search over one shard of vectors.

The inner product is not a metric, so vectors are scaled into the unit ball and lifted onto the unit
sphere with an extra coordinate. On the sphere, the nearest neighbour of a normalised query has the
largest inner product (Bachrach et al., 2014), and the triangle inequality holds.

The tree is stored implicitly in the order of the vectors. Each node is a contiguous range: the
vantage point, then the inner subtree (within the node's radius), then the outer subtree.
"""

from dataclasses import dataclass

import numpy as np

# Floating-point tolerances for distances on the sphere and for relative inner products.
_DISTANCE_TOLERANCE = 1e-6
_DOT_PRODUCT_TOLERANCE = 1e-12

# Norms are treated as equal if no lifted coordinate exceeds this (within about 0.1% of the maximum).
_LEVEL_HEIGHT = 0.05


@dataclass(frozen=True)
class VantagePointTree:
    """Ids and vectors in tree order, with the radius of each vantage point."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    leaf_size: int

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantagePointTree":
        """Build a tree from non-zero float64 vectors."""
        points = _lift_to_unit_sphere(vectors)[0]
        order = np.arange(len(ids))
        radii = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            start, end = stack.pop()
            if end - start > leaf_size:
                descendants = order[start + 1 : end]
                middle = _split_index(start, end)
                distances = _chord_distance(points[descendants] @ points[order[start]])
                inner, outer = np.split(
                    np.argsort(distances, kind="stable"), [middle - start - 1]
                )
                # Use each subtree's farthest point as its vantage point, to spread them out.
                order[start + 1 : end] = descendants[
                    np.concatenate([inner[::-1], outer[::-1]])
                ]
                radii[start] = distances[outer[0]]
                stack += [(start + 1, middle), (middle, end)]
        return cls(ids[order], vectors[order], radii, leaf_size)


class BatchKnnSearch:
    """Top-``k`` search for a batch of queries that traverse the tree together.

    A subtree is pruned if its distance lower bound, times ``relaxation``, exceeds the distance of
    the query's current k-th result. A relaxation of 1 gives an exact search.

    The search is always exact if the vectors differ in norm. Low-norm vectors cluster at the pole,
    roughly equidistant from every query, so a distance ratio cannot discriminate between them.

    ``ids`` and ``scores`` have one row per query, sorted by descending score and then ascending id.
    Unfilled slots have a score of ``-inf``. The vector with the query's own id is excluded.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree, self._k = tree, k
        self._query_ids = query_ids
        self._queries = queries
        points, max_norm = _lift_to_unit_sphere(tree.vectors)
        self._relaxation = relaxation if points[:, -1].max() <= _LEVEL_HEIGHT else 1.0
        norms = np.linalg.norm(queries, axis=1)
        self._points = points[:, :-1]
        self._directions = queries / norms[:, None]
        self._largest_product = norms * max_norm
        self._home = np.full(len(queries), -1)
        self._home_size = max(tree.leaf_size, 8 * k)

        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.n_compared = 0
        # Start with a greedy descent, so that each query has an initial bound for pruning.
        self._descend(np.arange(len(queries)), 0, len(tree.ids))
        self._explore(np.arange(len(queries)), 0, len(tree.ids))

    def _descend(self, rows: np.ndarray, start: int, end: int) -> None:
        if end - start <= self._home_size:
            self._home[rows] = start if end > start else -1
            self._compare(rows, start, end)
        elif len(rows):
            inside = self._beyond_radius(rows, start) < 0
            self._descend(rows[inside], start + 1, _split_index(start, end))
            self._descend(rows[~inside], _split_index(start, end), end)

    def _explore(self, rows: np.ndarray, start: int, end: int) -> None:
        rows = rows[self._home[rows] != start]
        if end - start <= self._tree.leaf_size:
            self._compare(rows, start, end)
        elif len(rows):
            self._compare(rows, start, start + 1)
            signed_distance = self._beyond_radius(rows, start)
            middle = _split_index(start, end)
            self._explore(self._in_reach(rows, signed_distance), start + 1, middle)
            self._explore(self._in_reach(rows, -signed_distance), middle, end)

    def _beyond_radius(self, rows: np.ndarray, vantage: int) -> np.ndarray:
        return (
            _chord_distance(self._directions[rows] @ self._points[vantage])
            - self._tree.radii[vantage]
        )

    def _in_reach(self, rows: np.ndarray, lower_bound: np.ndarray) -> np.ndarray:
        kth_distance = _chord_distance(
            self.scores[rows, -1] / self._largest_product[rows]
        )
        return rows[
            (lower_bound - _DISTANCE_TOLERANCE) * self._relaxation <= kth_distance
        ]

    def _compare(self, rows: np.ndarray, start: int, end: int) -> None:
        ids = self._tree.ids[start:end]
        vectors = self._tree.vectors[start:end]
        self.n_compared += len(rows) * len(ids)
        products = self._queries[rows] @ vectors.T
        products[self._query_ids[rows, None] == ids] = -np.inf
        threshold = self.scores[rows, -1]
        if len(ids) > self._k:
            threshold = np.maximum(
                threshold, np.partition(products, -self._k, axis=1)[:, -self._k]
            )
        threshold = threshold - _DOT_PRODUCT_TOLERANCE * self._largest_product[rows]
        hit_rows, hit_cols = np.nonzero(products > threshold[:, None])
        if len(hit_cols):
            # Matmul rounding varies by position. Sum in a fixed order so equal vectors tie exactly.
            hit_rows = rows[hit_rows]
            scores = np.zeros(len(hit_cols))
            for query_coords, vector_coords in zip(self._queries.T, vectors.T):
                scores += query_coords[hit_rows] * vector_coords[hit_cols]
            self._keep_best(hit_rows, ids[hit_cols], scores)

    def _keep_best(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_rows = np.unique(rows)
        rows = np.concatenate([rows, updated_rows.repeat(self._k)])
        ids = np.concatenate([ids, self.ids[updated_rows].ravel()])
        scores = np.concatenate([scores, self.scores[updated_rows].ravel()])
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(self._k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = ids[top_k], scores[top_k]


def _lift_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the vectors lifted onto the unit sphere, and their maximum norm before scaling."""
    norms = np.linalg.norm(vectors, axis=1)
    max_norm = norms.max()
    return (
        np.column_stack([vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]),
        max_norm,
    )


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2
