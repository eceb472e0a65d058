"""An inverted multi-index for exact inner product search (after Babenko and Lempitsky, 2012).

Vectors are split into two subspaces, each with its own codebook; a pair of codes identifies a cell.
A subvector's score against an anchor is at most its centroid's score, plus its code's radius times
the norm of the anchor's subvector. The sum of the two bounds is an upper bound for the cell, and a
heap yields the cells in descending order of that bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from examlake.llm.batches import concat_ranges

_KMEANS_ITERATIONS = 12
_FIRST_SCAN_ROWS = 256
# Widens the bounds by far more than any floating-point rounding error.
_MARGIN = 1e-9


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(float), 2, axis=-1)


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm with farthest-first initialisation, as pruning depends on the radii."""
    seed_indices = [0]
    distances = np.full(len(points), np.inf)
    while len(seed_indices) < num_centroids:
        distances = np.minimum(
            distances, ((points - points[seed_indices[-1]]) ** 2).sum(axis=1)
        )
        seed_indices.append(distances.argmax())
    centroids = points[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        members = (
            _assign_to_centroids(points, centroids) == np.arange(num_centroids)[:, None]
        )
        used = members.any(axis=1)
        centroids[used] = (
            members[used] @ points / members[used].sum(axis=1, keepdims=True)
        )
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Two equally sized sets of centroids, one for each half of the dimensions."""

    centres: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> Codebooks:
        return cls(
            tuple(_fit_kmeans(sub, num_centroids) for sub in _split_subvectors(sample))
        )

    @property
    def size(self) -> int:
        return len(self.centres[0])

    @property
    def width(self) -> int:
        return sum(centroids.shape[1] for centroids in self.centres)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's code and its distance to that centroid, per subspace."""
        subspaces = list(zip(_split_subvectors(vectors), self.centres))
        codes = [_assign_to_centroids(sub, centroids) for sub, centroids in subspaces]
        residuals = (
            sub - centroids[idx] for (sub, centroids), idx in zip(subspaces, codes)
        )
        return np.array(codes), np.array([np.linalg.norm(r, axis=1) for r in residuals])

    def radii(self, codes: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return each code's maximum distance plus a rounding margin, per subspace."""
        radii = np.zeros((2, self.size))
        np.maximum.at(radii, (np.arange(2)[:, None], codes), distances)
        norms = np.array(
            [np.linalg.norm(centroids, axis=1) for centroids in self.centres]
        )
        return radii + _MARGIN * (radii + norms)

    def bounds(
        self, anchor: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds within each code's radius, per subspace."""
        subvectors = _split_subvectors(anchor)
        scores = np.array(
            [centroids @ sub for centroids, sub in zip(self.centres, subvectors)]
        )
        max_deviation = radii * [[np.sqrt(sub @ sub)] for sub in subvectors]
        return scores - max_deviation, scores + max_deviation


def multi_sequence(
    first: Sequence[float], second: Sequence[float]
) -> Iterator[tuple[float, int, int]]:
    """Yield every `(first[i] + second[j], i, j)` in descending order of the sum.

    Both inputs must be sorted in descending order.
    """
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        neg_sum, i, j = heappop(heap)
        yield -neg_sum, i, j
        if j + 1 < len(second):
            heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


class ScoreWindows:
    """Track the top `k` rows seen so far in each of several score ranges.

    Once a window is full, its floor rises to its k-th best score. Its result is final when no
    remaining cell can reach that floor; a cell that only ties could still contain a smaller id.
    """

    def __init__(self, floors: Sequence[int], ceilings: Sequence[int], k: int) -> None:
        self.floors = list(floors)
        self.ceilings = ceilings
        self._wanted = k
        self.best: list[list[tuple[int, int]]] = [[] for _ in ceilings]

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge rows into each window's top k. Most fall below every floor and are prefiltered."""
        candidates = (scores >= min(self.floors)).nonzero()[0]
        scores, ids = scores[candidates], ids[candidates]
        for i in range(len(self.best)) if len(candidates) else ():
            in_window = (
                (scores >= self.floors[i]) & (scores <= self.ceilings[i])
            ).nonzero()[0]
            if len(in_window):
                top = in_window[
                    np.lexsort((ids[in_window], -scores[in_window]))[: self._wanted]
                ]
                new_entries = zip((-scores[top]).tolist(), ids[top].tolist())
                self.best[i] = sorted([*self.best[i], *new_entries])[: self._wanted]
                if len(self.best[i]) == self._wanted:
                    self.floors[i] = -self.best[i][-1][0]

    def hits(self) -> list[tuple[int, int, int]]:
        """Return the window index, id and score of each retained row."""
        return [
            (i, row_id, -neg_score)
            for i, top in enumerate(self.best)
            for neg_score, row_id in top
        ]


class Shard:
    """Inverted lists over integer vectors. `order` holds the input row indices, sorted by cell."""

    def __init__(
        self, codebooks: Codebooks, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        codes, distances = codebooks.encode(vectors)
        self._codebooks = codebooks
        self._radii = codebooks.radii(codes, distances)
        self._codes, local_codes = zip(
            *(np.unique(sub, return_inverse=True) for sub in codes)
        )
        cells = local_codes[0] * len(self._codes[1]) + local_codes[1]
        self.order = np.argsort(cells, kind="stable")
        self._sizes = np.bincount(
            cells, minlength=len(self._codes[0]) * len(self._codes[1])
        )
        self._starts = np.cumsum(self._sizes) - self._sizes
        self.ids, self._vectors = ids[self.order], vectors[self.order]
        self._floats = self._vectors.astype(np.float32)
        self._longest = np.linalg.norm(vectors, axis=1).max()

    def search(
        self,
        anchor: np.ndarray,
        windows: ScoreWindows,
        row_filter: Callable[[np.ndarray], np.ndarray],
    ) -> int:
        """Scan cells until all `windows` are final; return the number of vectors scored.

        `row_filter` takes positions in `order` and returns a mask of the eligible rows.
        """
        bounds = self._codebooks.bounds(anchor, self._radii)
        (row_low, col_low), (row_high, col_high) = (
            map(np.take, b, self._codes) for b in bounds
        )
        rows = np.argsort(-row_high)
        columns = np.argsort(-col_high)
        cells = rows[:, None] * len(columns) + columns
        # Treat a cell as empty if its lower bound exceeds every window's ceiling.
        reachable = row_low[rows, None] + col_low[columns] <= max(windows.ceilings)
        sizes = (self._sizes[cells] * reachable).tolist()

        # Single precision is several times faster, and exact as long as no sum can exceed 2**24.
        vectors = (
            self._floats
            if self._longest * np.linalg.norm(anchor) < 2**23
            else self._vectors
        )
        anchor = anchor.astype(vectors.dtype)

        def scan_cells(cell_coords: list[tuple[int, int]]) -> int:
            cell_ids = cells[tuple(zip(*cell_coords))]
            positions = concat_ranges(self._starts[cell_ids], self._sizes[cell_ids])
            positions = positions[row_filter(positions)]
            scores = (vectors.take(positions, axis=0) @ anchor).astype(np.int64)
            windows.offer(scores, self.ids[positions])
            return len(positions)

        # The batch size doubles after each scan, so at most half of the work is wasted.
        pending = []
        pending_rows = 0
        batch_size = _FIRST_SCAN_ROWS
        num_scored = 0
        floor = min(windows.floors)
        for bound, i, j in multi_sequence(
            row_high[rows].tolist(), col_high[columns].tolist()
        ):
            if bound < floor:
                break
            if size := sizes[i][j]:
                pending.append((i, j))
                if (pending_rows := pending_rows + size) >= batch_size:
                    num_scored += scan_cells(pending)
                    pending = []
                    pending_rows = 0
                    batch_size = 2 * batch_size
                    floor = min(windows.floors)
        return num_scored + (scan_cells(pending) if pending else 0)
