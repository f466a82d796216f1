"""A KD-tree for maximum inner product search over one shard of integer vectors."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

# Sentinel score for an unfilled top-k slot, lower than any possible inner product.
NO_SCORE = -np.iinfo(np.int64).max


@dataclass(frozen=True)
class Node:
    """A tree node with the minimum bounding box of its ``rows``. Non-leaves have two children."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    children: tuple["Node", ...]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum possible inner product with a point in the bounding box."""
        upper_bounds = (
            np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low
        )
        return upper_bounds.astype(np.int64)


def build_tree(points: np.ndarray, rows: np.ndarray, leaf_size: int) -> Node:
    """Recursively split ``rows`` at the median of the widest dimension until they fit in a leaf."""
    subset = points[rows]
    low, high = subset.min(axis=0), subset.max(axis=0)
    if len(rows) <= leaf_size:
        return Node(low, high, rows, ())
    middle = len(rows) // 2
    halves = np.split(
        rows[np.argpartition(subset[:, (high - low).argmax()], middle)], [middle]
    )
    return Node(
        low, high, rows, tuple(build_tree(points, half, leaf_size) for half in halves)
    )


def select_exact_dtype(points: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that represents all inner products and bounds exactly."""
    abs_bound = np.abs(points, dtype=float).max(axis=0) @ np.abs(
        queries, dtype=float
    ).max(axis=0)
    if abs_bound >= 2.0**62:
        raise OverflowError("inner products of these vectors do not fit 64 bits")
    return np.float64 if abs_bound < 2.0**52 else np.int64


class TopKResults:
    """The running top ``k`` ids for each query, ordered by descending score, then ascending id.

    ``floors`` holds each query's pruning threshold: the k-th best score seen so far, in this shard
    or another. Points that score below it cannot affect the final result.
    """

    def __init__(self, floors: np.ndarray, k: int) -> None:
        self.floors = floors.copy()
        self.scores = np.full((len(floors), k), NO_SCORE)
        self.ids = np.zeros((len(floors), k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate ``ids`` into the top k, given one row of ``scores`` per query index."""
        can_improve = scores.max(axis=1) >= self.floors[query_idx]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        all_ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        all_scores = np.hstack([self.scores[query_idx], scores])
        top_k_idx = np.lexsort((all_ids, -all_scores))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(all_ids, top_k_idx, axis=1)
        self.scores[query_idx] = np.take_along_axis(all_scores, top_k_idx, axis=1)
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], self.scores[query_idx, -1]
        )


def iter_candidate_leaves(
    root: Node, queries: np.ndarray, floors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each candidate leaf's rows and active query indices, highest upper bound first.

    Queries traverse the tree as a batch, so bounds and scores are matrix products. A branch is
    pruned for a query once its upper bound is below the query's threshold in ``floors``, which the
    caller raises in place during iteration.
    """
    tiebreaker = count()
    frontier = [
        (0, next(tiebreaker), root, np.arange(len(queries)), root.bounds(queries))
    ]
    while frontier:
        _, _, node, query_idx, bounds = heapq.heappop(frontier)
        active = query_idx[bounds >= floors[query_idx]]
        if not len(active):
            continue
        if not node.children:
            yield node.rows, active
        for child in node.children:
            bounds = child.bounds(queries[active])
            heapq.heappush(
                frontier, (-bounds.max(), next(tiebreaker), child, active, bounds)
            )
