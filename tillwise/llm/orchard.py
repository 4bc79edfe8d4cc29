"""Exact nearest-neighbour codebook search using Orchard's algorithm (ICASSP 1991).

If a point lies at distance d from an entry, anything at least as near lies within 2d of that entry.
Each entry therefore lists the others by distance, and a search scans the list of its current best
entry only up to that bound. Searches run in lockstep so that NumPy can vectorise across points.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class NearestEntries(NamedTuple):
    """The nearest entry, its squared distance and the number of entries evaluated, per point."""

    entries: np.ndarray
    distances: np.ndarray
    measured: np.ndarray


class OrchardCodebook:
    """A codebook of integer vectors, each with a precomputed neighbour list.

    Entries and points must both be int64, or both Python integers if distances would overflow.
    """

    def __init__(self, entries: np.ndarray) -> None:
        self._entries = entries
        distance_matrix = np.array(
            [_squared_distances(entries, entry) for entry in entries]
        )
        self._neighbours = np.argsort(distance_matrix, axis=1, kind="stable")
        # Doubling a distance quadruples its square. Ceil-divide by 4 instead, to avoid overflow.
        thresholds = -(-np.sort(distance_matrix, axis=1) // 4)
        sentinel = math.inf if entries.dtype == object else np.iinfo(np.int64).max
        self._reach = np.column_stack(
            [thresholds, np.full(len(entries), sentinel, entries.dtype)]
        )
        self._axis = np.ptp(entries, axis=0).argmax()
        self._along_axis = np.argsort(entries[:, self._axis], kind="stable")

    def nearest(self, points: np.ndarray) -> NearestEntries:
        """Find the same nearest entries as an exhaustive search, breaking ties by lower index."""
        best = self._first_guess(points)
        distances = _squared_distances(points, self._entries[best])
        active = np.arange(len(points))
        cursors = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), len(self._entries)), bool)
        visited[active, best] = True
        while len(active):
            neighbours = self._neighbours[best[active], cursors[active]]
            cursors[active] += 1
            is_new = ~visited[active, neighbours]
            point_ids = active[is_new]
            candidates = neighbours[is_new]
            visited[point_ids, candidates] = True

            new_distances = _squared_distances(
                points[point_ids], self._entries[candidates]
            )
            is_better = (
                new_distances - (candidates < best[point_ids]) < distances[point_ids]
            )
            improved = point_ids[is_better]
            best[improved], distances[improved], cursors[improved] = (
                candidates[is_better],
                new_distances[is_better],
                0,
            )

            thresholds = self._reach[best[active], cursors[active]]
            active = active[thresholds <= distances[active]]
        return NearestEntries(best, distances, visited.sum(axis=1))

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Pick a starting entry close to each point along the axis with the widest range."""
        coordinates = self._entries[self._along_axis[:-1], self._axis]
        return self._along_axis[np.searchsorted(coordinates, points[:, self._axis])]


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)
