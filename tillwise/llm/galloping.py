"""Sorted list intersection using galloping search (Bentley and Yao, 1976).

Each value in the shorter list of a pair is looked up in the longer list, starting from the previous
search position, with doubling steps followed by binary search. Many pairs are processed in lockstep
so that the work is vectorized in NumPy.
"""

from __future__ import annotations

import numpy as np

from tillwise.llm.blocks import sizes_to_segment_ids, concat_ranges

# The shorter list is split into chunks that are processed in lockstep, each with its own cursor.
_CHUNK_SIZE = 64


def intersect_sorted_lists(
    left: np.ndarray,
    left_offsets: np.ndarray,
    right: np.ndarray,
    right_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``left`` and ``right`` of the values common to each pair of lists.

    Both sides hold the same number of strictly increasing lists, concatenated and delimited by
    their offsets.
    """
    values = np.concatenate([left, right])
    starts = np.stack([left_offsets[:-1], right_offsets[:-1] + len(left)])
    ends = np.stack([left_offsets[1:], right_offsets[1:] + len(left)])
    n_chunks = -(-(ends - starts).min(axis=0) // _CHUNK_SIZE)
    pair_ids = sizes_to_segment_ids(n_chunks)
    shorter_side = (np.diff(right_offsets) < np.diff(left_offsets)).astype(np.int64)[
        pair_ids
    ]

    probe = starts[shorter_side, pair_ids] + _CHUNK_SIZE * concat_ranges(0, n_chunks)
    stop = np.minimum(probe + _CHUNK_SIZE, ends[shorter_side, pair_ids])
    cursor = starts[1 - shorter_side, pair_ids]
    last = ends[1 - shorter_side, pair_ids] - 1
    is_common = np.zeros(len(values), bool)
    while len(probe):
        targets = values[probe]
        cursor = galloping_search(values, targets, cursor, last)
        hits = np.flatnonzero(values[cursor] == targets)
        is_common[probe[hits]] = is_common[cursor[hits]] = True
        active = np.flatnonzero(probe + 1 < stop)
        probe = probe[active] + 1
        stop = stop[active]
        cursor = cursor[active]
        last = last[active]
    return np.flatnonzero(is_common[: len(left)]), np.flatnonzero(
        is_common[len(left) :]
    )


def galloping_search(
    values: np.ndarray, targets: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the first index in ``[first, last]`` with a value >= each target, else ``last``."""
    low, high, step = first.copy(), first.copy(), 1
    active = np.flatnonzero((values[high] < targets) & (high < last))
    while len(active):
        low[active] = high[active] + 1
        high[active] = next_high = np.minimum(high[active] + step, last[active])
        active = active[
            (values[next_high] < targets[active]) & (next_high < last[active])
        ]
        step = 2 * step

    unresolved = np.flatnonzero(low < high)
    while len(unresolved):
        mid = (low[unresolved] + high[unresolved]) // 2
        go_left = values[mid] >= targets[unresolved]
        high[unresolved[go_left]], low[unresolved[~go_left]] = (
            mid[go_left],
            mid[~go_left] + 1,
        )
        unresolved = unresolved[low[unresolved] < high[unresolved]]
    return high
