"""One shard of a geometric near-neighbour access tree (GNAT; Brin, 1995), built and searched within a task.

The inner product is not a metric, so each indexed vector is lifted onto a sphere by adding a coordinate that is 0
for queries. A higher score then means a smaller distance, and a score range maps to an annulus around the query.
Distances are used only to prune subtrees, with a tolerance. Exact scores are computed in the leaves.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Sentinel below any real score. Its negation still fits in 64 bits.
NO_SCORE = -(2**63 - 1)

# A fraction of the sphere's radius, well above the rounding error of any distance.
_TOLERANCE = 1e-5
_EXACT_DOUBLE_LIMIT = 2.0**52


class VectorSpace(NamedTuple):
    """An index's vector space: vectors have ``width`` dimensions and a squared norm of at most ``squared_radius``."""

    width: int
    squared_radius: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                vectors,
                np.sqrt(np.maximum(self.squared_radius - _squared_norms(vectors), 0)),
            ]
        )

    def distance_at(self, squared_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert scores to distances from queries with the given squared norms."""
        return np.sqrt(
            np.maximum(squared_norms + self.squared_radius - 2.0 * scores, 0)
        )


class Split(NamedTuple):
    """Split points, with the minimum and maximum distance from each point (row) to each subtree (column)."""

    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def reach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper distance bounds from each query to each subtree, intersected over all split points."""
        lower = np.zeros((len(queries), self.nearest.shape[1]))
        upper = np.full_like(lower, np.inf)
        distances = pairwise_distances(self.points, np.pad(queries, ((0, 0), (0, 1))))[
            :, :, None
        ]
        for distance, nearest, farthest in zip(distances, self.nearest, self.farthest):
            np.maximum(
                lower, np.maximum(nearest - distance, distance - farthest), out=lower
            )
            np.minimum(upper, distance + farthest, out=upper)
        return lower, upper


class LabeledVectors(NamedTuple):
    """Integer vectors, each with an id and a label."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray) -> LabeledVectors:
        return LabeledVectors(*(column[indices] for column in self))


class Branch(NamedTuple):
    """An internal node. Its children are stored consecutively from ``first_child``, one per split point."""

    split: Split
    first_child: int


class RangeQueries:
    """Queries for rows scoring from ``low`` to ``high``, each with the annulus that contains those rows."""

    def __init__(
        self,
        space: VectorSpace,
        queries: LabeledVectors,
        low: np.ndarray,
        high: np.ndarray,
    ):
        self.sphere = space
        self.queries = queries
        self.low = low.copy()
        self.high = high
        self._lengths = _squared_norms(queries.vectors)
        self._slack = _TOLERANCE * np.sqrt(space.squared_radius + self._lengths)

    def meet(
        self, indices: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Check whether the selected queries' annuli intersect the given distance ranges."""
        inner, outer = (
            self.sphere.distance_at(self._lengths[indices], bound[indices])
            for bound in (self.high, self.low)
        )
        return (lower <= outer + self._slack[indices]) & (
            upper >= inner - self._slack[indices]
        )


class SearchResult(NamedTuple):
    """The top-k rows for each query, padded with ``NO_SCORE``, and the total number of scores computed."""

    ids: np.ndarray
    scores: np.ndarray
    scored: int


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared = (
        _squared_norms(left)[:, None]
        + _squared_norms(right)
        - 2 * (left @ right.T.astype(float))
    )
    return np.sqrt(np.maximum(squared, 0))


def select_farthest_points(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` points by farthest-first traversal."""
    selected = [0]
    min_distances = np.full(len(candidates), np.inf)
    while len(selected) < min(count, len(candidates)):
        np.minimum(
            min_distances,
            pairwise_distances(candidates[selected[-1:]], candidates)[0],
            out=min_distances,
        )
        selected.append(int(min_distances.argmax()))
    return candidates[selected]


def build_tree(
    space: VectorSpace, rows: LabeledVectors, degree: int, leaf_rows: int
) -> list[Branch | LabeledVectors]:
    """Build a tree by assigning each row to its nearest split point, and return the nodes with the root first."""
    nodes: list[Branch | LabeledVectors] = [rows]
    for node_index, node in enumerate(nodes):
        size = len(node.ids)
        if size <= leaf_rows:
            continue
        lifted = space.lift(node.vectors)
        fanout = min(degree, size, 2 * size // leaf_rows)
        points = select_farthest_points(lifted[:: max(size // (3 * fanout), 1)], fanout)
        distances = pairwise_distances(points, lifted)
        used, assignments = np.unique(distances.argmin(axis=0), return_inverse=True)
        if len(used) == 1:
            # No hyperplane can separate identical vectors, so split them evenly across the children.
            used, assignments = np.arange(fanout), np.arange(size) * fanout // size
        subtrees = [np.flatnonzero(assignments == child) for child in range(len(used))]
        ranges = (
            np.column_stack(
                [agg(distances[used][:, subtree], axis=1) for subtree in subtrees]
            )
            for agg in (np.min, np.max)
        )
        nodes[node_index] = Branch(Split(points[used], *ranges), len(nodes))
        nodes.extend(map(node.take, subtrees))
    return nodes


def search_tree(
    nodes: list[Branch | LabeledVectors],
    range_queries: RangeQueries,
    k: int,
    same_label: bool,
) -> SearchResult:
    """Return the ``k`` highest-scoring rows within each query's score range, breaking ties by smaller id.

    With ``same_label``, search other rows with the query's label; otherwise, search rows with a different label.
    All queries traverse the tree as a batch. Once a query has ``k`` rows, its lower bound rises to their lowest score.
    """
    query_indices = np.arange(len(range_queries.low))
    ids = np.zeros((len(query_indices), k), np.int64)
    scores = np.full((len(query_indices), k), NO_SCORE)
    n_scored = 0
    stack = [
        (
            0,
            query_indices,
            np.zeros(len(query_indices)),
            np.full(len(query_indices), np.inf),
        )
    ]
    while stack:
        node_index, active, lower, upper = stack.pop()
        node = nodes[node_index]
        active = active[range_queries.meet(active, lower, upper)]
        if not len(active):
            continue
        queries = range_queries.queries.take(active)
        if isinstance(node, Branch):
            lower, upper = node.split.reach(queries.vectors)
            for child in np.argsort(-lower.mean(axis=0)):
                stack.append(
                    (node.first_child + child, active, lower[:, child], upper[:, child])
                )
            continue

        products = _inner_products(range_queries.sphere, queries.vectors, node.vectors)
        label_matches = queries.labels[:, None] == node.labels
        eligible = (
            label_matches & (queries.ids[:, None] != node.ids)
            if same_label
            else ~label_matches
        )
        eligible &= (products >= range_queries.low[active, None]) & (
            products <= range_queries.high[active, None]
        )
        query, row = np.nonzero(eligible)
        _merge_top_k(ids, scores, active[query], node.ids[row], products[query, row])
        range_queries.low[active] = np.maximum(
            range_queries.low[active], scores[active, -1]
        )
        n_scored += products.size
    return SearchResult(ids, scores, n_scored)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _inner_products(
    space: VectorSpace, queries: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, using doubles (much faster than integers) if no partial sum can exceed 53 bits."""
    if max(space.squared_radius, _squared_norms(queries).max()) < _EXACT_DOUBLE_LIMIT:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _merge_top_k(
    ids: np.ndarray,
    scores: np.ndarray,
    query_indices: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    """Merge new rows into their queries' sorted top-k results, in place."""
    may_improve = (new_scores > scores[query_indices, -1]) | (
        new_ids < ids[query_indices, -1]
    )
    affected_queries = np.unique(query_indices[may_improve])
    k = ids.shape[1]
    all_queries = np.concatenate(
        [np.repeat(affected_queries, k), query_indices[may_improve]]
    )
    all_ids = np.concatenate([ids[affected_queries].ravel(), new_ids[may_improve]])
    all_scores = np.concatenate(
        [scores[affected_queries].ravel(), new_scores[may_improve]]
    )
    order = np.lexsort((all_ids, -all_scores, all_queries))
    top_k = order[
        np.searchsorted(all_queries[order], affected_queries)[:, None] + np.arange(k)
    ]
    ids[affected_queries], scores[affected_queries] = all_ids[top_k], all_scores[top_k]
