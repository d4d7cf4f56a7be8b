"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook. The Cartesian product of the codebooks forms a grid, and a
vector is assigned to the cell of its two nearest codewords. K codewords per half therefore give K * K cells for only
2 * K distance computations.
"""

import math
from dataclasses import dataclass

import numpy as np

_K_MEANS_ITERATIONS = 12
_BATCH_ROWS = 2048

# The number of sampled vectors to try as ball seeds, and the minimum number of members needed to keep a ball.
_BALL_TRIES, _LEAST_IN_BALL = 1000, 16


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero vectors to unit length in double precision, regardless of their magnitude."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _distances(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which is constant across codewords."""
    return (codewords**2).sum(axis=1) - 2 * points @ codewords.T


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    codewords = points[:num_clusters].copy()
    batches = np.array_split(points, -(-len(points) // _BATCH_ROWS))
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = np.concatenate(
            [_distances(batch, codewords).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codewords)
        counts = np.bincount(assignments, minlength=num_clusters)[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, counts, out=codewords, where=counts > 0)
    return codewords


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size. The cell id for codewords i and j is `i * size + j`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> "MultiIndex":
        """Fit a k-means codebook for each vector half. `sample` must have at least `size` unit vectors in random order."""
        return cls(
            *(
                _k_means(half, size)
                for half in np.split(sample, [sample.shape[1] // 2], axis=1)
            )
        )

    @property
    def size(self) -> int:
        return len(self.first)

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def _half_distances(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.split(unit_vectors, [self.first.shape[1]], axis=1)
        return _distances(first_half, self.first), _distances(second_half, self.second)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_dists, second_dists = self._half_distances(unit_vectors)
        return first_dists.argmin(axis=1) * self.size + second_dists.argmin(axis=1)

    def traverse(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's `num_probes` nearest cells, nearest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is always the first unvisited cell in one of the grid's
        rows. Those cells form the frontier, and each step is vectorised across all input vectors.
        """
        num_codewords = min(num_probes, self.size)
        distances = self._half_distances(unit_vectors)
        rows, columns = (
            np.argsort(half_dists, axis=1, kind="stable")[:, :num_codewords]
            for half_dists in distances
        )
        row_dists = np.take_along_axis(distances[0], rows, 1)
        column_dists = np.take_along_axis(distances[1], columns, 1)
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = row_dists + column_dists[:, :1]
        visited_counts = np.zeros(rows.shape, np.intp)
        vector_indices = np.arange(len(unit_vectors))
        cells = np.empty((len(unit_vectors), num_probes), np.int32)
        for step in range(num_probes):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = visited_counts[vector_indices, row]
            cells[:, step] = (
                rows[vector_indices, row] * self.size + columns[vector_indices, column]
            )
            visited_counts[vector_indices, row] = column + 1
            frontier[vector_indices, row] = (
                row_dists[vector_indices, row]
                + column_dists[vector_indices, column + 1]
            )
        return cells

    def steps_to(self, unit_vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of probes needed to reach each of `cells` from one vector."""
        (first_dists,), (second_dists,) = self._half_distances(unit_vector[None])
        target_dists = (
            first_dists[cells // self.size] + second_dists[cells % self.size] + 1e-12
        )
        return np.searchsorted(
            np.sort(second_dists), target_dists[:, None] - first_dists, "right"
        ).sum(axis=1)


@dataclass(frozen=True)
class Balls:
    """Metric balls that cover the dense cores of large near-duplicate clusters.

    By the triangle inequality, two vectors within half the threshold angle of a centre are within the threshold angle
    of each other. Members of the same ball can therefore skip pairwise comparison, which has quadratic cost.
    """

    centres: np.ndarray
    least_cosine: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float) -> "Balls":
        """Find balls with pairwise cosine similarity of at least `threshold` in a shuffled sample of unit vectors."""
        min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
        centres = [sample[:0]]
        unvisited = np.ones(len(sample), bool)
        for row in range(min(_BALL_TRIES, len(sample))):
            neighbours = (
                np.flatnonzero(unvisited & (sample @ sample[row] >= threshold))
                if unvisited[row]
                else []
            )
            unvisited[neighbours] = False
            if (
                len(neighbours) >= _LEAST_IN_BALL
                and (
                    median := np.median(sample[neighbours], axis=0, keepdims=True)
                ).any()
            ):
                if (
                    np.count_nonzero(
                        sample[neighbours] @ l2_normalise(median).T >= min_cosine
                    )
                    >= _LEAST_IN_BALL
                ):
                    centres.append(l2_normalise(median))
        return cls(np.vstack(centres), min_cosine)

    def around(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first ball containing each vector, or -1 if there is none."""
        membership = np.pad(
            unit_vectors @ self.centres.T >= self.least_cosine, ((0, 0), (1, 0))
        )
        return membership.argmax(axis=1).astype(np.int32) - 1
