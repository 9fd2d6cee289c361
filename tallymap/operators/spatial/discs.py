"""NumPy kernels for fixed-radius neighbour searches over dense points within a single task.

``queries`` has rows x and y; ``sites`` has a third row with the point count at each position.
Query points are split recursively, and each half keeps only the sites its bounding box cannot
resolve. Floating-point rounding is monotonic, so box tests agree exactly with per-point tests.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np

_PAIRS_PER_STEP = 32_768

# Comparing a site with this many query points costs as much as testing it against two more boxes.
_POINTS_PER_SPLIT = 24


def count_within_radius(
    queries: np.ndarray, sites: np.ndarray, radius: float
) -> np.ndarray:
    """Sum the point counts of the sites strictly closer than ``radius`` to each query point."""
    threshold = _squared_radius_threshold(radius)
    totals = np.zeros(queries.shape[1])

    def count_and_prune(
        indices: np.ndarray, bbox: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        below = bbox[0] - candidates[:2]
        above = candidates[:2] - bbox[1]
        is_inside = _squared_norms(np.minimum(below, above)) < threshold
        totals[indices] += candidates[2] @ is_inside
        return (
            _squared_norms(np.maximum(below, above).clip(0)) < threshold
        ) & ~is_inside

    for indices, offsets, counts in _iter_candidate_batches(
        queries, sites, count_and_prune
    ):
        totals[indices] += (_squared_norms(offsets) < threshold) @ counts
    return totals.astype(np.int64)


def nearest_distance_within_radius(
    queries: np.ndarray, sites: np.ndarray, radius: float
) -> np.ndarray:
    """Return each query point's nearest-neighbour distance, or infinity if not below ``radius``.

    The queries must be distinct positions from the dataset. They are then neighbours of each
    other, so a site farther away than another query point can be pruned.
    """
    threshold = _squared_radius_threshold(radius)
    min_squared = np.full(queries.shape[1], np.inf)

    def is_in_range(
        indices: np.ndarray, bbox: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        bound = (
            min(threshold, _squared_norms(bbox[1] - bbox[0]).item())
            if len(indices) > 1
            else threshold
        )
        return (
            _squared_norms(
                np.maximum(bbox[0] - candidates[:2], candidates[:2] - bbox[1]).clip(0)
            )
            <= bound
        )

    for indices, offsets, counts in _iter_candidate_batches(
        queries, sites, is_in_range
    ):
        is_other_point = offsets.any(axis=0) | (counts > 1)
        squared_distances = np.where(is_other_point, _squared_norms(offsets), np.inf)
        min_squared[indices] = np.minimum(
            min_squared[indices], squared_distances.min(axis=1)
        )
    return np.sqrt(np.where(min_squared < threshold, min_squared, np.inf))


def _iter_candidate_batches(
    queries: np.ndarray, sites: np.ndarray, site_filter: Callable[..., np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query indices, with offsets and counts of the sites passing the filter."""
    stack = [(np.arange(queries.shape[1]), sites)] if queries.size else []
    while stack:
        indices, candidates = stack.pop()
        xy = queries.take(indices, axis=1)
        bbox = np.stack([xy.min(axis=1), xy.max(axis=1)])[..., None]
        candidates = candidates.compress(site_filter(indices, bbox, candidates), axis=1)
        if (len(indices) - _POINTS_PER_SPLIT) * candidates.shape[
            1
        ] > 2 * _PAIRS_PER_STEP:
            mid = len(indices) // 2
            indices = indices.take(xy[(bbox[1] - bbox[0]).argmax()].argpartition(mid))
            stack += [(indices[:mid], candidates), (indices[mid:], candidates)]
            continue
        step = _PAIRS_PER_STEP // len(indices) + 1
        for batch in (
            candidates[:, start : start + step]
            for start in range(0, candidates.shape[1], step)
        ):
            yield indices, xy[:, :, None] - batch[:2, None], batch[2]


def _squared_norms(offsets: np.ndarray) -> np.ndarray:
    """Return the squared norms of x/y offsets. Overwrites ``offsets`` in place."""
    x_squared, y_squared = np.square(offsets, out=offsets)
    return np.add(x_squared, y_squared, out=x_squared)


def _squared_radius_threshold(radius: float) -> float:
    """Return the smallest float whose rounded square root is at least ``radius``."""
    threshold = float(radius) * radius
    while math.sqrt(threshold) < radius:
        threshold = math.nextafter(threshold, math.inf)
    while math.sqrt(lower := math.nextafter(threshold, 0)) >= radius:
        threshold = lower
    return threshold
