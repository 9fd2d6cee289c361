"""NumPy routines for vector search: k-means clustering, score bounds and top-k selection."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_KMEANS_ITERATIONS = 6
_MATMUL_BATCH_SIZE = 1_024

# Bounds are widened by this margin so that floating-point error never prunes a cluster.
_MARGIN = 1e-6


class BoundingBalls(NamedTuple):
    """The centroid, radius and maximum L2 norm of each cluster of vectors."""

    centres: np.ndarray
    radii: np.ndarray
    max_lengths: np.ndarray

    @classmethod
    def around(cls, clusters: list[np.ndarray]) -> BoundingBalls:
        """Build a bounding ball around the centroid of each cluster."""
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
        radii = [
            l2_norms(cluster - centroid).max()
            for cluster, centroid in zip(clusters, centroids)
        ]
        return cls(
            centroids,
            np.array(radii),
            np.array([l2_norms(cluster).max() for cluster in clusters]),
        )

    def ceilings(self, queries: np.ndarray, radius_scale: float = 1.0) -> np.ndarray:
        """Return dot product upper bounds per query and cluster, scaling radii by ``radius_scale``.

        The bound is attained at the ball's extreme point in the query direction, at the maximum
        norm in that direction, or else on the intersection of those two spheres.
        """
        query_norm = l2_norms(queries)[:, None]
        centroid_norm = l2_norms(self.centres).clip(1e-100)
        radius = self.radii * radius_scale + _MARGIN * self.max_lengths
        max_norm = self.max_lengths
        cosine = (
            queries @ self.centres.T / (query_norm.clip(1e-100) * centroid_norm)
        ).clip(-1, 1)
        plane_offset = (
            (max_norm**2 + centroid_norm**2 - radius**2) / (2 * centroid_norm)
        ).clip(-max_norm, max_norm)
        intersection_bound = plane_offset * cosine + np.sqrt(
            (max_norm**2 - plane_offset**2) * (1 - cosine**2)
        )
        within_max_norm = (
            centroid_norm**2 + 2 * radius * centroid_norm * cosine + radius**2
            <= max_norm**2
        )
        sphere_bound = np.where(
            max_norm * cosine >= plane_offset, max_norm, intersection_bound
        )
        return query_norm * (
            np.where(within_max_norm, centroid_norm * cosine + radius, sphere_bound)
            + _MARGIN * max_norm
        )

    def borders_on(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return whether each cluster's Voronoi cell could reach each query's minimum score.

        Vectors must be assigned to their nearest centroid. A high score bounds a vector's distance
        to the query from above; the bisector of its centroid and the query's bounds it from below.
        """
        shifted_sq_dists = (self.centres**2).sum(axis=1) - 2 * queries @ self.centres.T
        query_clusters, inverse = np.unique(
            shifted_sq_dists.argmin(axis=1), return_inverse=True
        )
        centroid_dists = np.array(
            [l2_norms(self.centres - self.centres[i]) for i in query_clusters]
        )[inverse]
        sq_norm_sums = (queries**2).sum(axis=1, keepdims=True) + self.max_lengths**2
        max_dists = np.sqrt(
            (sq_norm_sums * (1 + _MARGIN) - 2 * min_scores[:, None]).clip(0)
        )
        sq_dist_gaps = shifted_sq_dists - shifted_sq_dists.min(axis=1, keepdims=True)
        return (
            sq_dist_gaps
            <= 2 * max_dists * centroid_dists.clip(1e-100) + _MARGIN * sq_norm_sums
        )


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each vector."""
    return np.linalg.norm(vectors, axis=1)


def k_means(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return at most ``n_clusters`` k-means centroids, initialised from the first vectors."""
    centroids = sample[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        _, _, labels, sizes = np.unique_all(nearest(sample, centroids))
        centroids = (
            np.column_stack([np.bincount(labels, coords) for coords in sample.T])
            / sizes[:, None]
        )
    return centroids


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    batches = np.array_split(vectors, len(vectors) // _MATMUL_BATCH_SIZE + 1)
    offsets = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [(batch @ centroids.T - offsets).argmax(axis=1) for batch in batches]
    )


class TopKMatches:
    """Running top ``k`` matches per query. ``floors`` holds the minimum score a candidate needs."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), -np.inf)
        self.matches = np.zeros((len(min_scores), k), np.int64)

    def offer(
        self, query_idx: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidate ``scores`` into the top k of the given queries. Lower ids win ties."""
        has_candidates = scores.max(axis=1) >= self.floors[query_idx]
        if not has_candidates.any():
            return
        query_idx = query_idx[has_candidates]
        scores = scores[has_candidates]
        k = self.scores.shape[1]
        thresholds = self.floors[query_idx]
        if len(candidate_ids) > k:
            thresholds = np.maximum(thresholds, np.partition(scores, -k)[:, -k])
        # Keep the sort small by merging only the candidates that could enter the top k.
        row_idx, col_idx = np.nonzero(scores >= thresholds[:, None])
        positions = k + np.arange(len(row_idx)) - row_idx.searchsorted(row_idx)
        new_scores = scores[row_idx, col_idx]
        shape = (len(query_idx), positions.max() + 1)
        scores = np.full(shape, -np.inf)
        matches = np.zeros(shape, np.int64)
        scores[:, :k], matches[:, :k] = self.scores[query_idx], self.matches[query_idx]
        scores[row_idx, positions], matches[row_idx, positions] = (
            new_scores,
            candidate_ids[col_idx],
        )
        top_k_idx = np.lexsort((matches, -scores))[:, :k]
        self.scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
        self.matches[query_idx] = np.take_along_axis(matches, top_k_idx, axis=1)
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], self.scores[query_idx, -1]
        )
