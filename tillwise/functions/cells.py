"""Finding the largest dot products while passing over most of a catalogue. Runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillwise.functions.matrices import RankedEntries, best_columns

_MAX_SCORES_PER_BATCH = 1 << 21
_ROUNDING_TOLERANCE = 1e-9


class Cells(NamedTuple):
    """Groups of vectors: each one's centre, farthest distance from it, and greatest length."""

    centres: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray

    def take(self, chosen: np.ndarray) -> Cells:
        return Cells(*(column[chosen] for column in self))

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Per query and cell, a score that no vector of the cell exceeds.

        None scores more than the centre does plus the query's length times the radius, nor more
        than that length times the cell's longest vector.
        """
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        around = queries @ self.centres.T + lengths * self.radii
        reach = lengths * self.lengths
        return np.minimum(around, reach) + _ROUNDING_TOLERANCE * reach


def row_slices(rows: int, width: int) -> Iterator[slice]:
    """Slices of rows that keep a matrix of that width within a few megabytes."""
    step = max(_MAX_SCORES_PER_BATCH // width, 1)
    return (slice(start, start + step) for start in range(0, rows, step))


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each vector, the centre at the least distance."""
    handicap = np.square(centres).sum(axis=1) / 2
    nearest = np.empty(len(vectors), np.int32)
    for some in row_slices(len(vectors), len(centres)):
        nearest[some] = (vectors[some] @ centres.T - handicap).argmax(axis=1)
    return nearest


def partition_cells(
    centres: np.ndarray, sizes: np.ndarray, limit: int
) -> list[np.ndarray]:
    """Halve the cells along their widest axis until each part is one cell or within ``limit``."""
    waiting, parts = [np.flatnonzero(sizes)], []
    while waiting:
        part = waiting.pop()
        if len(part) == 1 or sizes[part].sum() <= limit:
            parts.append(part)
        else:
            ordered = part[
                np.argsort(centres[part, centres[part].var(axis=0).argmax()])
            ]
            half = np.searchsorted(np.cumsum(sizes[ordered]), sizes[part].sum() / 2)
            waiting += np.split(ordered, [max(half, 1)])
    return parts


def search_top_k_in_cells(
    queries: np.ndarray,
    floors: np.ndarray,
    vectors: np.ndarray,
    cell_of: np.ndarray,
    cells: Cells,
    barred: tuple[np.ndarray, np.ndarray],
    count: int,
) -> RankedEntries:
    """Like `best_columns`, scoring a cell only for the queries whose list it could improve.

    That takes a ceiling above both the query's floor and the last place of its list so far. Each
    query begins with the cell whose centre it scores highest.
    """
    ceilings = cells.ceilings(queries)
    first = (queries @ cells.centres.T).argmax(axis=1)
    values = np.full((len(queries), count), -np.inf)
    columns = np.zeros(values.shape, int)
    barred_rows, barred_columns = barred
    barred_cells = cell_of[barred_columns]

    def score(asking: np.ndarray, cell: int, members: np.ndarray) -> None:
        here = np.flatnonzero(barred_cells == cell)
        here = here[np.isin(barred_rows[here], asking)]
        closed = asking.searchsorted(barred_rows[here]), members.searchsorted(
            barred_columns[here]
        )
        rows, found, ranks, scores = best_columns(
            queries[asking], vectors[members], closed, count
        )
        both_values = np.pad(
            values[asking], ((0, 0), (0, count)), constant_values=-np.inf
        )
        both_columns = np.pad(columns[asking], ((0, 0), (0, count)))
        both_values[rows, -ranks], both_columns[rows, -ranks] = scores, members[found]
        order = np.lexsort((both_columns, -both_values))[:, :count]
        values[asking] = np.take_along_axis(both_values, order, axis=1)
        columns[asking] = np.take_along_axis(both_columns, order, axis=1)

    for is_first in (True, False):
        for cell in range(len(cells.centres)):
            is_open = ceilings[:, cell] > np.maximum(values[:, -1], floors)
            asking = np.flatnonzero(is_open & ((first == cell) == is_first))
            members = np.flatnonzero(cell_of == cell)
            for some in row_slices(len(asking), len(members)):
                score(asking[some], cell, members)
    rows, places = np.nonzero(values > -np.inf)
    return RankedEntries(rows, columns[rows, places], places + 1, values[rows, places])
