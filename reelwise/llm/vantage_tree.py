"""A vantage-point tree (Yianilos, SODA 1993) for batched nearest-neighbour search over one shard of vectors.

The metric is Euclidean distance between normalized vectors. It satisfies the triangle inequality
and ranks neighbours in the same order as cosine similarity.
"""

from dataclasses import dataclass

import numpy as np

from reelwise.functions.vectors import normalize_rows

# Prevents rounding error from pruning ties. Near zero distance, the square root amplifies the error to about 1e-8.
_TOLERANCE = 1e-6

# Number of leaves around each query to scan first, to get a tight pruning bound.
_INITIAL_SCAN_LEAVES = 16


@dataclass(frozen=True)
class VantageTree:
    """An array-backed tree. Each node is a slice of rows whose first half is closer to its vantage point.

    A node's `vantage` row index and the `radius` separating its halves are stored at its middle index.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantage: np.ndarray
    radius: np.ndarray
    leaf_rows: int

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int
    ) -> "VantageTree":
        """Build the tree by median splits. Each node's vantage point is its row farthest from the parent's."""
        unit_vectors = normalize_rows(vectors)
        order = np.argsort(ids, kind="stable")
        vantage = np.zeros(len(ids), np.int64)
        radius = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            low, high = stack.pop()
            if high - low > leaf_rows:
                rows = order[low:high].copy()
                middle = (low + high) // 2
                distances = _cosine_to_distance(
                    unit_vectors[rows] @ unit_vectors[rows[-1]]
                )
                sort_idx = np.argsort(distances, kind="stable")
                order[low:high] = rows[sort_idx]
                vantage[middle], radius[middle] = (
                    rows[-1],
                    distances[sort_idx[middle - low]],
                )
                stack += [(low, middle), (middle, high)]
        return cls(
            ids[order], vectors[order], np.argsort(order)[vantage], radius, leaf_rows
        )


class TreeSearch:
    """Finds each query's top `k` neighbours, excluding its own id, as `ids` and `scores` matrices.

    Each query first scans the subtree it falls into. It then prunes any subtree whose triangle-inequality
    lower bound, multiplied by `factor`, exceeds the distance to its current `k`-th nearest neighbour.
    Unfilled results have a score of `-inf`. `comparisons` counts the query-row pairs scanned.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
    ):
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.comparisons = 0
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._factor = factor
        self._lengths, self._query_lengths = (
            np.linalg.norm(matrix, axis=1) for matrix in (tree.vectors, queries)
        )
        self._home = np.full(len(queries), -1)
        for backtrack in (False, True):
            self._visit(0, len(tree.ids), np.arange(len(queries)), backtrack)

    def _visit(
        self, low: int, high: int, query_idx: np.ndarray, backtrack: bool
    ) -> None:
        fits_initial_scan = high - low <= _INITIAL_SCAN_LEAVES * self._tree.leaf_rows
        if fits_initial_scan and backtrack:
            query_idx = query_idx[self._home[query_idx] != low]
        elif fits_initial_scan:
            self._home[query_idx[self._home[query_idx] < 0]] = low
        if not len(query_idx):
            return
        if high - low <= self._tree.leaf_rows:
            self._scan(slice(low, high), query_idx)
            return

        middle = (low + high) // 2
        margin = (
            _cosine_to_distance(
                self._cosines(query_idx, self._tree.vantage[[middle]])[:, 0]
            )
            - self._tree.radius[middle]
        )
        for child, lower_bound, in_child in (
            ((low, middle), margin, margin < 0),
            ((middle, high), -margin, margin >= 0),
        ):
            is_candidate = self._factor * (
                lower_bound - _TOLERANCE
            ) <= _cosine_to_distance(self.scores[query_idx, -1])
            self._visit(
                *child,
                query_idx[is_candidate if backtrack else in_child | fits_initial_scan],
                backtrack
            )

    def _scan(self, rows: slice, query_idx: np.ndarray) -> None:
        self.comparisons += len(query_idx) * (rows.stop - rows.start)
        query_idx = query_idx[
            self._cosines(query_idx, rows).max(axis=1)
            >= self.scores[query_idx, -1] - _TOLERANCE
        ]
        # Matrix multiplication rounds differently per element, so use einsum to give identical vectors equal scores.
        dot_products = np.einsum(
            "qd,rd->qr", self._queries[query_idx], self._tree.vectors[rows]
        )
        scores = dot_products / np.outer(
            self._query_lengths[query_idx], self._lengths[rows]
        )
        ids = np.broadcast_to(self._tree.ids[rows], scores.shape)
        scores[ids == self._query_ids[query_idx, None]] = -np.inf

        ids = np.hstack([self.ids[query_idx], ids])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_idx], self.scores[query_idx] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(scores, top_k, 1)

    def _cosines(self, query_idx: np.ndarray, rows: slice | np.ndarray) -> np.ndarray:
        return (
            self._queries[query_idx]
            @ self._tree.vectors[rows].T
            / np.outer(self._query_lengths[query_idx], self._lengths[rows])
        )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
