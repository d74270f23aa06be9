"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from procure_spark.llm.arrays import expand_ranges

SAMPLE_ROWS_PER_CENTROID = 16
SUBSPACES = 8
CODEBOOK_SIZE = 256
CODEBOOK_ROWS = 4_096
ITERATIONS = 8
CALIBRATION_PAIRS = 4_096


@dataclass(frozen=True)
class InvertedLists:
    """Coarse quantizer that assigns a vector to a list by the nearest centroid of each subvector.

    Vectors stay whole if the sample is large enough to train one centroid per list. Otherwise
    they are split into two parts (an inverted multi-index), which squares the number of lists.
    """

    centroids: np.ndarray
    """Shape: (parts, centroids per part, dimensions per part)."""
    margin: float
    """A query probes every list whose boundaries with its own list are within this distance."""

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, radius: float, recall: float
    ) -> InvertedLists:
        """Train the centroids and calibrate the margin to reach ``recall`` at distance ``radius``.

        Neighbours are simulated by perturbing sample rows along directions in which the sample
        varies, so the margin is wider for data with low intrinsic dimensionality.
        """
        rng = np.random.default_rng(0)
        max_centroids = max(len(sample) // SAMPLE_ROWS_PER_CENTROID, 1)
        num_parts, num_centroids = (
            (1, num_lists)
            if num_lists <= max_centroids
            else (2, min(math.isqrt(num_lists) + 1, max_centroids))
        )
        # Training rows are biased towards their centroids, so calibrate on held-out rows.
        holdout = sample[: len(sample) // 4 + 1]
        train = sample[len(sample) // 4 :]
        centroids = np.stack(
            [_k_means(part, num_centroids, rng) for part in np.hsplit(train, num_parts)]
        )

        queries, heads, tails = holdout[
            rng.integers(len(holdout), size=(3, CALIBRATION_PAIRS))
        ]
        neighbours = np.hsplit(
            queries + radius * normalize_rows(heads - tails), num_parts
        )
        squared_margins = np.zeros(len(queries))
        for query, neighbour, part_centroids in zip(
            np.hsplit(queries, num_parts), neighbours, centroids
        ):
            squared_margins += (
                _boundary_distances(query, part_centroids)[
                    np.arange(len(query)), _nearest_centroids(neighbour, part_centroids)
                ]
                ** 2
            )
        return cls(centroids, math.sqrt(np.quantile(squared_margins, recall)))

    @property
    def dimensions(self) -> int:
        return self.centroids[:, 0].size

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        nearest = [
            _nearest_centroids(part, centroids)
            for part, centroids in self._parts(vectors)
        ]
        return np.ravel_multi_index(nearest, self._shape)

    def centres(self, list_ids: np.ndarray | int) -> np.ndarray:
        assignments = zip(self.centroids, np.unravel_index(list_ids, self._shape))
        return np.concatenate(
            [centroids[idx] for centroids, idx in assignments], axis=-1
        )

    def probes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids of the lists to probe and each vector's offset into them."""
        row_range = np.arange(len(vectors) + 1)
        rows = row_range[:-1]
        list_ids = np.zeros(len(vectors), int)
        squared_dists = np.zeros(len(vectors))
        for part, centroids in self._parts(vectors):
            boundary_dists = _boundary_distances(part, centroids)
            vector_idx, centroid_idx = np.nonzero(boundary_dists <= self.margin)
            starts = np.searchsorted(vector_idx, row_range)
            probe_idx, candidate_idx = expand_ranges(starts[rows], starts[rows + 1])
            squared_dists = (
                squared_dists[probe_idx]
                + boundary_dists[vector_idx[candidate_idx], centroid_idx[candidate_idx]]
                ** 2
            )
            in_margin = squared_dists <= self.margin**2
            list_ids = (
                list_ids[probe_idx] * len(centroids) + centroid_idx[candidate_idx]
            )
            rows = rows[probe_idx][in_margin]
            list_ids = list_ids[in_margin]
            squared_dists = squared_dists[in_margin]
        return list_ids, np.searchsorted(rows, row_range)

    @property
    def _shape(self) -> tuple[int, ...]:
        return self.centroids.shape[1:2] * len(self.centroids)

    def _parts(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(np.hsplit(vectors, len(self.centroids)), self.centroids)


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ quantizer. Resize vectors to ``lists.dimensions`` before encoding or querying."""

    lists: InvertedLists
    codebooks: np.ndarray
    """Shape: (subspaces, codewords, dimensions per subspace)."""

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, radius: float, recall: float
    ) -> Quantizer:
        rng = np.random.default_rng(0)
        sample = resize(sample, math.ceil(sample.shape[1] / SUBSPACES) * SUBSPACES)
        lists = InvertedLists.fit(sample, num_lists, radius, recall)
        train = rng.permutation(sample)[:CODEBOOK_ROWS]
        residuals = np.hsplit(train - lists.centres(lists.homes(train)), SUBSPACES)
        return cls(
            lists, np.stack([_k_means(part, CODEBOOK_SIZE, rng) for part in residuals])
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's list id, residual PQ codes and reconstruction error."""
        list_ids = self.lists.homes(vectors)
        residuals = vectors - self.lists.centres(list_ids)
        parts = zip(np.hsplit(residuals, SUBSPACES), self.codebooks)
        codes = np.stack(
            [_nearest_centroids(part, codebook) for part, codebook in parts], axis=1
        )
        decoded = self.codebooks[np.arange(SUBSPACES), codes].reshape(residuals.shape)
        return (
            list_ids,
            codes.astype(np.uint8),
            np.linalg.norm(residuals - decoded, axis=1),
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return asymmetric distances from exact queries to a list's codes, as (codes, queries)."""
        residuals = queries - self.lists.centres(list_id)
        total = np.zeros((len(codes), len(queries)), np.float32)
        for part, codebook, code in zip(
            np.hsplit(residuals, SUBSPACES), self.codebooks, codes.T
        ):
            distance_table = _squared_distances(codebook, part)
            total += distance_table[code]
        return np.sqrt(np.maximum(total, 0))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow or underflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def resize(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Zero-pad or truncate to ``dimensions``. Neither increases pairwise distances."""
    padding = max(dimensions - vectors.shape[1], 0)
    return np.pad(vectors[:, :dimensions], ((0, 0), (0, padding))).astype(np.float32)


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    distances = rows @ (-2 * columns.T)
    distances += np.square(rows).sum(axis=1)[:, None]
    distances += np.square(columns).sum(axis=1)
    return distances


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return _squared_distances(vectors, centroids).argmin(axis=1)


def _boundary_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return distances to the list boundaries, with shape (vectors, centroids).

    Each boundary is the hyperplane halfway between that centroid and the vector's nearest one.
    """
    distances = _squared_distances(vectors, centroids)
    centroid_dists = _squared_distances(centroids[distances.argmin(axis=1)], centroids)
    return (distances - distances.min(axis=1)[:, None]) / (
        2 * np.sqrt(np.maximum(centroid_dists, 1e-6))
    )


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.permutation(points)[:num_clusters]
    for _ in range(ITERATIONS):
        nearest = _nearest_centroids(points, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(nearest, coords, len(centroids)) for coords in points.T],
            axis=1,
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids).astype(
            np.float32
        )
    return centroids
