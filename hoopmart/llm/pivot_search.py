"""Exact nearest neighbor search on integer points using LAESA (Micó, Oncina and Vidal, 1994).

By the triangle inequality, |d(point, pivot) - d(entry, pivot)| is a lower bound on d(point, entry).
Entries are evaluated in order of that bound until it exceeds the best distance found. All values
are integers, so rounding errors cannot prune the true neighbor or affect tie-breaking.
"""

from typing import NamedTuple

import numpy as np


class NearestNeighbors(NamedTuple):
    """Each point's nearest entry and squared distance, plus the total distance evaluation count."""

    entries: np.ndarray
    distances: np.ndarray
    evaluations: int


def choose_pivots(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select well-separated, outlying pivots by farthest-first traversal."""
    min_distances = squared_distances(points, points[0])
    pivot_indices = []
    for _ in range(min(num_pivots, len(points))):
        pivot_indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, squared_distances(points, points[pivot_indices[-1]])
        )
    return points[pivot_indices]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return floored Euclidean distances, with one row per point and one column per pivot."""
    squares = np.column_stack([squared_distances(points, pivot) for pivot in pivots])
    roots = np.sqrt(squares).astype(np.int64)
    roots -= roots * roots > squares
    roots += (roots + 1) * (roots + 1) <= squares
    return roots.astype(np.int32)


def lower_bounds(
    point_distances: np.ndarray, entry_distances: np.ndarray
) -> np.ndarray:
    """Compute a lower bound on each squared point-entry distance from `pivot_distances` output."""
    max_diffs = np.zeros((len(point_distances), len(entry_distances)), np.int32)
    for point_to_pivot, entry_to_pivot in zip(point_distances.T, entry_distances.T):
        np.maximum(
            max_diffs, np.abs(point_to_pivot[:, None] - entry_to_pivot), out=max_diffs
        )
    # Flooring the distances can inflate a difference by almost one.
    return np.square(np.maximum(max_diffs - 1, 0), dtype=np.int64)


def find_nearest_entries(
    points: np.ndarray, entries: np.ndarray, bounds: np.ndarray
) -> NearestNeighbors:
    """Find each point's nearest entry given all pairwise `lower_bounds`. Ties go to the lowest index."""
    order = np.argsort(bounds, axis=1, kind="stable")
    best_entries = order[:, 0].copy()
    best_distances = squared_distances(points, entries[best_entries])
    evaluations = len(points)
    active = np.arange(len(points))
    for rank in range(1, len(entries)):
        candidates = order[active, rank]
        can_improve = _is_closer(
            bounds[active, candidates],
            candidates,
            best_distances[active],
            best_entries[active],
        )
        active = active[can_improve]
        candidates = candidates[can_improve]
        distances = squared_distances(
            points.take(active, 0), entries.take(candidates, 0)
        )
        improved = _is_closer(
            distances, candidates, best_distances[active], best_entries[active]
        )
        best_distances[active[improved]], best_entries[active[improved]] = (
            distances[improved],
            candidates[improved],
        )
        evaluations += len(active)
    return NearestNeighbors(best_entries, best_distances, evaluations)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise squared Euclidean distances to `others`, which may be a single point."""
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)


def _is_closer(
    distances: np.ndarray,
    entries: np.ndarray,
    best_distances: np.ndarray,
    best_entries: np.ndarray,
) -> np.ndarray:
    return (distances < best_distances) | (
        (distances == best_distances) & (entries < best_entries)
    )
