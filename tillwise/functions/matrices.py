"""Dense linear algebra on one Arrow batch at a time. These helpers run inside Spark tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Elements gathered per chunk, sized to fit in the CPU cache.
_MAX_CHUNK_ELEMENTS = 1 << 18
# LAPACK call overhead dominates for systems up to this size, in batches of at least this many.
_SMALL_SYSTEM, _MANY_SYSTEMS = 16, 200


class Penalty(NamedTuple):
    """An L2 penalty that applies ``strength`` either once per regression or once per example."""

    strength: float
    per_example: bool = False

    def weights(self, example_counts: np.ndarray) -> np.ndarray:
        """Return each regression's penalty multiplier, given its number of examples."""
        return example_counts if self.per_example else np.ones_like(example_counts)

    def squared_length(
        self, solutions: np.ndarray, example_counts: np.ndarray
    ) -> float:
        """Return the weighted sum of squared L2 norms, before scaling by ``strength``."""
        return float(self.weights(example_counts) @ np.square(solutions).sum(axis=1))


class RankedEntries(NamedTuple):
    """Matrix entries with their 1-based rank within each row."""

    rows: np.ndarray
    columns: np.ndarray
    ranks: np.ndarray
    values: np.ndarray


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Flatten an Arrow list column into a matrix with ``width`` columns."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def ridge_by_group(
    examples: np.ndarray, sizes: np.ndarray, penalty: Penalty
) -> np.ndarray:
    """Solve one ridge regression per group of ``sizes`` consecutive ``[inputs, target]`` rows."""
    inputs = examples[:, :-1].copy()
    targets = examples[:, -1].copy()
    return ridge_by_lookup(inputs, np.arange(len(inputs)), targets, sizes, penalty)


def ridge_by_lookup(
    table: np.ndarray,
    rows: np.ndarray,
    targets: np.ndarray,
    sizes: np.ndarray,
    penalty: Penalty,
) -> np.ndarray:
    """Solve like `ridge_by_group`, looking up the inputs at the given ``rows`` of ``table``.

    Groups of equal size are batched together. When a group has fewer examples than features, as
    for most customers, the smaller dual system is solved instead.
    """
    rank = table.shape[1]
    starts = np.cumsum(sizes) - sizes
    solutions = np.empty((len(sizes), rank))
    for size in np.unique(sizes):
        group_ids = np.flatnonzero(sizes == size)
        chunk_size = _MAX_CHUNK_ELEMENTS // (int(size) * rank + 1) + 1
        reg_param = penalty.strength * penalty.weights(size)
        for chunk in np.array_split(group_ids, -(-len(group_ids) // chunk_size)):
            indices = starts[chunk, None] + np.arange(size)
            inputs = table.take(rows.take(indices), axis=0)
            chunk_targets = targets.take(indices)[..., None]
            if size < rank:
                coefs = inputs.mT @ _solve_ridges(
                    inputs @ inputs.mT, reg_param, chunk_targets
                )
            else:
                coefs = _solve_ridges(
                    inputs.mT @ inputs, reg_param, inputs.mT @ chunk_targets
                )
            solutions[chunk] = coefs[..., 0]
    return solutions


def _solve_ridges(
    grams: np.ndarray, reg_param: float, targets: np.ndarray
) -> np.ndarray:
    """Add ``reg_param`` to the diagonals and solve, vectorising across many small systems."""
    num_systems, size, _ = grams.shape
    np.einsum("gii->gi", grams)[...] += reg_param
    if size > _SMALL_SYSTEM or num_systems < _MANY_SYSTEMS:
        return np.linalg.solve(grams, targets)
    lower = np.empty((size + 1, size, num_systems))
    lower[:size], lower[size] = grams.transpose(1, 2, 0), targets[..., 0].T
    pivots = np.einsum("iig->ig", lower[:size])
    solutions = lower[size]
    for row in range(1, size):
        factors = lower[row, :row] / pivots[:row]
        lower[row:, row] -= np.einsum("ikg,kg->ig", lower[row:, :row], factors)
    for row in reversed(range(size)):
        solutions[row] /= pivots[row]
        solutions[:row] -= lower[row, :row] * solutions[row]
    return solutions.T.copy()[..., None]


def add_moments(
    moments: np.ndarray,
    table: np.ndarray,
    rows: np.ndarray,
    targets: np.ndarray,
    sizes: np.ndarray,
) -> None:
    """Add each group's cross-products to ``moments`` in place. Inputs match `ridge_by_lookup`."""
    padded = np.column_stack([table, np.zeros(len(table))])
    offsets = [0, *np.cumsum(sizes).tolist()]
    for group in np.flatnonzero(sizes).tolist():
        group_slice = slice(offsets[group], offsets[group + 1])
        examples = padded.take(rows[group_slice], axis=0)
        examples[:, -1] = targets[group_slice]
        moments[group] += examples.T @ examples


def ridge_from_moments(
    moments: np.ndarray, sizes: np.ndarray, penalty: Penalty
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each group's ridge solution and squared error from its `add_moments` total."""
    rank = moments.shape[1] - 1
    gram = moments[:, :rank, :rank]
    cross = moments[:, :rank, rank:]
    reg_terms = penalty.strength * penalty.weights(sizes)[:, None, None] * np.eye(rank)
    solutions = np.linalg.solve(gram + reg_terms, cross)
    explained = solutions.mT @ (2 * cross - gram @ solutions)
    errors = moments[:, rank, rank] - explained[:, 0, 0]
    return solutions[..., 0], np.maximum(errors, 0)


def best_columns(
    left: np.ndarray, right: np.ndarray, excluded: tuple[np.ndarray, np.ndarray], k: int
) -> RankedEntries:
    """Return the top ``k`` entries in each row of ``left @ right.T``.

    ``excluded`` entries are skipped, and ties go to the lowest column index. The matrix product
    only selects candidates, because its rounding varies with the batch shape. Candidates are then
    rescored term by term, so identical vectors get exactly the same score in any batch.
    """
    approx_scores = left @ right.T
    approx_scores[excluded] = -np.inf
    kth = max(len(right) - k, 0)
    tolerance = (
        1e-12 * np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max()
    )
    cutoff = np.maximum(
        np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance,
        np.finfo(float).min,
    )
    rows, columns = np.nonzero(approx_scores >= cutoff[:, None])

    scores = np.zeros(len(rows))
    for dim in range(left.shape[1]):
        scores += left[rows, dim] * right[columns, dim]

    order = np.lexsort((columns, -scores, rows))
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
    top_k = order[ranks <= k]
    return RankedEntries(rows[top_k], columns[top_k], ranks[ranks <= k], scores[top_k])
