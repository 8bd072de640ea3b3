"""Exact maximum inner product search in one shard of integer vectors, using branch and bound on a ball tree.

For a query q, q.c + r|q| is an upper bound on the score of any vector within radius r of centre c (Ram and
Gray, "Maximum inner-product search using cone trees", 2012). Queries traverse the tree as a batch: nodes are
visited best-first by upper bound, and a node is pruned for a query if its bound is below that query's current
k-th best score.
"""

import heapq
import io
from dataclasses import dataclass

import numpy as np

# Relative tolerance added to the floating-point bounds so that rounding errors can't prune a valid branch.
_BOUND_MARGIN = 1e-9


@dataclass(frozen=True)
class BallTree:
    """An array-backed complete binary tree: node i has children 2i + 1 and 2i + 2 and covers rows ``spans[i]``."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "BallTree":
        """Build a tree by median splits along the axis between two distant points. Requires at least one row."""
        num_leaves = 1 << max(0, (len(ids) // leaf_size).bit_length() - 1)
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        centres = []
        radii = []
        for node in range(2 * num_leaves - 1):
            start, stop = spans[node]
            points = vectors[order[start:stop]].astype(float)
            centres.append(points.mean(axis=0))
            distances = np.linalg.norm(points - centres[-1], axis=1)
            radii.append(distances.max())
            if node < num_leaves - 1:
                pivot = points[distances.argmax()]
                axis = points[np.linalg.norm(points - pivot, axis=1).argmax()] - pivot
                order[start:stop] = order[start:stop][np.argsort(points @ axis)]
                spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        return cls(
            ids[order],
            vectors[order],
            np.array(spans),
            np.array(centres),
            np.array(radii),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree in NumPy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of each query's top k matches, excluding its own id.

        ``thresholds`` holds each query's k-th best score from other searches. Lower-scoring rows may be omitted.
        """
        num_dims = min(queries.shape[1], self.vectors.shape[1])
        points = queries[:, :num_dims].astype(float)
        norms = np.linalg.norm(points, axis=1)
        scale = norms * (np.linalg.norm(self.centres[0]) + self.radii[0])
        # Doubles represent every partial sum exactly below 2^53. Fall back to Python integers for larger scores.
        score_dtype = float if scale.max(initial=0) < 2**52 else object
        top_k = _TopK(len(queries), k, score_dtype)
        thresholds = thresholds.astype(float)

        def make_heap_entry(
            node: int, active: np.ndarray
        ) -> tuple[float, int, np.ndarray, np.ndarray]:
            slack = self.radii[node] * norms[active] + _BOUND_MARGIN * scale[active]
            bounds = points[active] @ self.centres[node, :num_dims] + slack
            return -bounds.max(), node, active, bounds

        heap = [make_heap_entry(0, np.arange(len(queries)))]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= thresholds[active]]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.spans):
                heapq.heappush(heap, make_heap_entry(2 * node + 1, active))
                heapq.heappush(heap, make_heap_entry(2 * node + 2, active))
                continue
            rows = slice(*self.spans[node])
            scores = (
                queries[active, :num_dims].astype(score_dtype)
                @ self.vectors[rows, :num_dims].astype(score_dtype).T
            )
            scores[query_ids[active, None] == self.ids[rows]] = -np.inf
            qualifies = scores.max(axis=1).astype(float) >= thresholds[active]
            active = active[qualifies]
            thresholds[active] = np.maximum(
                thresholds[active],
                top_k.offer(active, self.ids[rows], scores[qualifies]),
            )
        is_match = (top_k.scores > -np.inf) & (
            top_k.scores.astype(float) >= thresholds[:, None]
        )
        scores = np.clip(top_k.scores[is_match], -(2**63), 2**63 - 1).astype(np.int64)
        return np.repeat(query_ids, is_match.sum(axis=1)), top_k.ids[is_match], scores


class _TopK:
    """The running top k scores and ids per query, in descending score order. Ties go to the smaller id."""

    def __init__(self, num_queries: int, k: int, dtype: type):
        self.scores = np.full((num_queries, k), -np.inf, dtype)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Merge candidate ``ids`` and ``scores`` into the given queries' top k and return their new k-th scores."""
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        order = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, order, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, order, axis=1)
        return self.scores[query_indices, -1].astype(float)
