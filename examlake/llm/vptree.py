"""Vantage-point tree for batched k-nearest-neighbour search over one shard of vectors.

The Euclidean distance between unit vectors, `sqrt(2 - 2 cos)`, is a metric that ranks pairs like
cosine similarity. Each node splits its points at their median distance from a vantage point. By the
triangle inequality, a query's distance to that boundary is a lower bound on its distance to every
point on the other side.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from examlake.llm.batches import concat_ranges, run_starts

LEAF_POINTS = 128

# Floating-point tolerances, so that pruning and candidate filtering never drop a tied neighbour.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-12
_PAIR_BATCH_SIZE = 1 << 13
_NO_VANTAGE = -1


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by exact powers of two so squares don't overflow or underflow."""
    vectors = vectors.astype(np.float64, copy=False)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _partition_vectors(
    vectors: np.ndarray, leaf_points: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vector indices in tree order, and each node's vantage point and radius."""
    unit_vectors = vectors / _norms(vectors)[:, None]
    tree_order = np.arange(len(vectors))
    num_nodes = 2 << ((len(vectors) - 1) // leaf_points).bit_length()
    vantages = np.full(num_nodes, _NO_VANTAGE)
    radii = np.zeros(num_nodes)
    stack = [(1, tree_order)]
    while stack:
        node, members = stack.pop()
        if len(members) > leaf_points:
            # The last member is farthest from the parent's vantage point; outer points split best.
            vantages[node], mid = members[-1], len(members) // 2
            distances = _cosine_to_distance(
                unit_vectors[members] @ unit_vectors[members[-1]]
            )
            order = np.argsort(distances, kind="stable")
            radii[node] = distances[order[mid - 1 : mid + 1]].mean()
            members[:] = members[order]
            stack += [(2 * node, members[:mid]), (2 * node + 1, members[mid:])]
    is_internal = vantages != _NO_VANTAGE
    vantages[is_internal] = np.argsort(tree_order)[vantages[is_internal]]
    return tree_order, vantages, radii


def init_top_k(num_queries: int, k: int) -> np.ndarray:
    """Allocate a buffer for each query's top `k` similarities, with the lowest in column 0."""
    return np.full((num_queries, k), -np.inf)


@dataclass
class VantageTree:
    """An array-backed tree that can be stored as one row and searched without being rebuilt.

    Duplicate vectors share one entry in `points`, so they add no comparisons. `id_starts` holds the
    offset of each point's sorted `ids`. Node 1 is the root. Node n assigns the first half of its
    points, those within `radii[n]` of point `vantages[n]`, to node 2n and the rest to node 2n + 1.
    Leaves have no vantage point.
    """

    ids: np.ndarray
    id_starts: np.ndarray
    points: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    def __post_init__(self) -> None:
        self.id_counts = np.diff(self.id_starts, append=len(self.ids))
        self.vectors = _rescale(self.points.reshape(len(self.id_starts), -1))
        self.norms = _norms(self.vectors)
        self.directions = self.vectors / self.norms[:, None]
        self.comparisons = 0

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_points: int = LEAF_POINTS
    ) -> VantageTree:
        """Build a tree with at most `leaf_points` points per leaf. `vectors` must not be empty."""
        as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        _, unique_idx, inverse_idx = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        tree_order, vantages, radii = _partition_vectors(
            _rescale(vectors[unique_idx]), leaf_points
        )
        point_idx = np.argsort(tree_order)[inverse_idx]
        order = np.lexsort((ids, point_idx))
        order = order[run_starts(point_idx[order], ids[order])]
        points = vectors[unique_idx[tree_order]].ravel()
        return cls(ids[order], run_starts(point_idx[order]), points, vantages, radii)

    def skeleton(self) -> VantageTree:
        """Return a copy with only the vantage points, which supports `leaves` but not `search`."""
        is_internal = self.vantages != _NO_VANTAGE
        point_idx = np.append(self.vantages[is_internal], 0)
        vantages = np.where(is_internal, is_internal.cumsum() - 1, _NO_VANTAGE)
        points = self.points.reshape(len(self.id_starts), -1)[point_idx].ravel()
        return VantageTree(
            0 * point_idx, np.arange(len(point_idx)), points, vantages, self.radii
        )

    def leaves(
        self,
        vectors: np.ndarray,
        min_cosines: np.ndarray | None = None,
        relax: float = 1,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each vector to its leaf; return vector indices, ascending, and their leaf nodes.

        Given `min_cosines`, return every leaf that a search with those thresholds would visit.
        """
        vectors = _rescale(vectors)
        unit_vectors = vectors / _norms(vectors)[:, None]
        search_radii = np.zeros(len(vectors))
        if min_cosines is not None:
            search_radii = (
                _cosine_to_distance(min_cosines) / relax + _DISTANCE_TOLERANCE
            )
        assignments = [np.zeros((2, 0), int)]
        stack = [(1, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if (vantage := self.vantages[node]) == _NO_VANTAGE:
                assignments.append([rows, np.full(len(rows), node)])
            elif len(rows):
                # Unlike a matrix product, this routes a vector the same way in every batch.
                cosine = (unit_vectors[rows] * self.directions[vantage]).sum(axis=1)
                margins = _cosine_to_distance(cosine) - self.radii[node]
                stack.append((2 * node, rows[margins <= search_radii[rows]]))
                stack.append((2 * node + 1, rows[-margins < search_radii[rows]]))
        pairs = np.hstack(assignments)
        return tuple(pairs[:, np.argsort(pairs[0], kind="stable")])

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relax: float,
        top_k: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query id, neighbour id and cosine for each query's `k` nearest, excluding itself.

        A subtree is pruned if `relax` times its distance lower bound exceeds the current k-th best
        distance. Each query scans its own leaf first to tighten that threshold.

        To search several trees, share one `top_k` buffer from `init_top_k`. Each tree then prunes
        using the earlier results and returns only neighbours that qualify for the running top k.
        """
        top_k = init_top_k(len(queries), k) if top_k is None else top_k
        state = _SearchState(self, query_ids, _rescale(queries), top_k)
        root = (
            1,
            range(len(self.id_starts)),
            np.arange(len(queries)),
            np.zeros(len(queries)),
        )

        def is_within_radius(rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return relax * (bounds - _DISTANCE_TOLERANCE) <= _cosine_to_distance(
                top_k[rows, 0]
            )

        state.descend(*root, lambda _, bounds: bounds == 0, at_home=True)
        state.descend(*root, is_within_radius, at_home=False)
        return state.nearest()


class _SearchState:
    """Traversal state for one batch of queries against one tree."""

    def __init__(
        self, tree: VantageTree, ids: np.ndarray, queries: np.ndarray, top_k: np.ndarray
    ) -> None:
        self.tree = tree
        self.ids = ids
        self.queries = queries
        self.best, self.k = top_k, top_k.shape[1]
        self.norms = _norms(queries)
        self.directions = queries / self.norms[:, None]
        self.candidates: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def descend(
        self,
        node: int,
        points: range,
        rows: np.ndarray,
        bounds: np.ndarray,
        should_visit: Callable[[np.ndarray, np.ndarray], np.ndarray],
        at_home: bool,
    ) -> None:
        """Traverse a subtree for the queries in `rows`, given lower `bounds` on their distance.

        With `at_home`, each query scans only the leaves it falls in; otherwise only the others.
        """
        visit_mask = should_visit(rows, bounds)
        rows = rows[visit_mask]
        bounds = bounds[visit_mask]
        vantage = self.tree.vantages[node]
        radius = self.tree.radii[node]
        if vantage == _NO_VANTAGE:
            self._scan(
                np.arange(points.start, points.stop), rows[(bounds == 0) == at_home]
            )
        elif len(rows):
            margins = (
                _cosine_to_distance(
                    self.directions[rows] @ self.tree.directions[vantage]
                )
                - radius
            )
            inside = points[: len(points) // 2]
            outside = points[len(points) // 2 :]
            self.descend(
                2 * node,
                inside,
                rows,
                np.maximum(bounds, margins),
                should_visit,
                at_home,
            )
            self.descend(
                2 * node + 1,
                outside,
                rows,
                np.maximum(bounds, -margins),
                should_visit,
                at_home,
            )

    def _scan(self, points: np.ndarray, rows: np.ndarray) -> None:
        tree = self.tree
        tree.comparisons += len(rows) * len(points)
        cosines = self.directions[rows] @ tree.directions[points].T
        first_ids = tree.ids[tree.id_starts[points]]
        cosines[(tree.id_counts[points] == 1) & (first_ids == self.ids[rows, None])] = (
            -np.inf
        )
        has_candidates = cosines.max(axis=1) >= self.best[rows, 0] - _COSINE_TOLERANCE
        rows = rows[has_candidates]
        cosines = cosines[has_candidates]
        merged = np.partition(np.hstack([self.best[rows], cosines]), -self.k, axis=1)
        self.best[rows] = merged[:, -self.k :]
        row_idx, point_idx = np.nonzero(
            cosines >= self.best[rows, :1] - _COSINE_TOLERANCE
        )
        self.candidates.append(
            (rows[row_idx], points[point_idx], cosines[row_idx, point_idx])
        )

    def nearest(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rescore the remaining candidates on the original vectors; return each query's top k."""
        tree = self.tree
        rows, points, approx_scores = map(np.concatenate, zip(*self.candidates))
        keep_mask = approx_scores >= self.best[rows, 0] - _COSINE_TOLERANCE
        rows, points = rows[keep_mask], points[keep_mask]
        # Unlike a matrix product, this gives equal vectors equal scores in every shard.
        scores = np.empty(len(rows))
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            scores[batch] = (
                self.queries[rows[batch]] * tree.vectors[points[batch]]
            ).sum(axis=1)
        scores /= self.norms[rows] * tree.norms[points]

        counts = np.minimum(tree.id_counts[points], self.k + 1)
        neighbour_ids = tree.ids[concat_ranges(tree.id_starts[points], counts)]
        query_ids = np.repeat(self.ids[rows], counts)
        scores = np.repeat(scores, counts)
        order = np.lexsort((neighbour_ids, -scores, query_ids))
        order = order[neighbour_ids[order] != query_ids[order]]
        starts = run_starts(query_ids[order])
        top = order[
            concat_ranges(
                starts, np.minimum(np.diff(starts, append=len(order)), self.k)
            )
        ]
        return query_ids[top], neighbour_ids[top], scores[top]
