"""Product quantizer for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and a cell is a pair of centroids, so a small codebook
gives a fine grid. A vector's squared distance to a cell is the sum of its halves' squared distances,
so a heap can enumerate the cells nearest first without computing every cell's distance.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 12
POINT_BATCH_SIZE = 2_000


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each vector half. Cell ``i * len(second) + j`` pairs ``first[i]`` with ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        """Run k-means on each half of the sample vectors. The sample must already be shuffled."""
        return cls(
            *(
                _fit_kmeans(half, num_centroids)
                for half in np.hsplit(sample, [sample.shape[1] // 2])
            )
        )

    @property
    def size(self) -> int:
        """The number of cells."""
        return len(self.first) * len(self.second)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each vector half to the centroids in its codebook."""
        left, right = np.hsplit(vectors, [self.first.shape[1]])
        return squared_distances(left, self.first), squared_distances(
            right, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to its nearest cell."""
        first_dists, second_dists = self.distances(vectors)
        return first_dists.argmin(1) * len(self.second) + second_dists.argmin(1)


def nearest_cells(first_dists: np.ndarray, second_dists: np.ndarray) -> Iterator[int]:
    """Yield all cells in ascending order of the query's summed distance to their two centroids.

    With both codebooks sorted by distance, a pair can only come after its predecessor in the
    same row, so the heap never holds more than one pair per row.
    """
    rows = np.argsort(first_dists, kind="stable")
    columns = np.argsort(second_dists, kind="stable")
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    rows = (rows * len(second_dists)).tolist()
    columns = columns.tolist()
    heap = [(row_dists[0] + column_dists[0], 0, 0)]
    while heap:
        _, row, col = heapq.heappop(heap)
        yield rows[row] + columns[col]
        if col + 1 < len(columns):
            heapq.heappush(heap, (row_dists[row] + column_dists[col + 1], row, col + 1))
        if col == 0 and row + 1 < len(rows):
            heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def compute_probe_depths(
    first_dists: np.ndarray, second_dists: np.ndarray, cell_masses: np.ndarray
) -> np.ndarray:
    """Return the cumulative mass a query probes up to and including each cell, visiting the nearest first."""
    order = np.argsort((first_dists[:, None] + second_dists).ravel())
    depths = np.empty(len(cell_masses))
    depths[order] = np.cumsum(cell_masses[order])
    return depths


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between points and centroids."""
    return (
        (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    batches = np.array_split(points, 1 + len(points) // POINT_BATCH_SIZE)
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [squared_distances(batch, centroids).argmin(1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids
