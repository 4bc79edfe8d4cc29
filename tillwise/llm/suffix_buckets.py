"""Assign suffixes to initial buckets and refine the buckets into a suffix array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillwise.llm.blocks import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    sizes_to_segment_ids,
    run_offsets,
    concat_ranges,
)


class SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes that share an anchor."""

    text: np.ndarray
    start: np.ndarray
    suffixes: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_anchor_runs(data: np.ndarray, bounds: np.ndarray, depth: int) -> SuffixRuns:
    """Group suffixes with at least ``depth`` bytes left in their text into runs by anchor.

    A suffix's anchor is its minimizer: the smallest q-gram hash in its first ``depth`` bytes.
    Suffixes that share that prefix therefore share an anchor. A run is ``periodic`` if its anchor
    occurs in it more than once; only then can two of its suffixes have the same prefix.
    """
    gram_size = max(depth // 3 - 1, 1)
    window_size = depth - gram_size + 1
    hashes = _hash_qgrams(np.concatenate([data, np.zeros(depth, np.uint8)]), gram_size)
    anchors = _sliding_minimum(hashes, window_size)[: len(data) + 1]
    same_anchor = anchors[1:] == anchors[:-1]

    start_limits = np.maximum(bounds[1:] - depth + 1, bounds[:-1])
    is_run_start = np.concatenate([[True], ~same_anchor])
    is_run_start[bounds] = is_run_start[start_limits] = True
    run_bounds = np.flatnonzero(is_run_start)
    text_ids = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
    periodic = np.zeros(len(text_ids), bool)
    repeated_anchor_positions = np.flatnonzero(
        same_anchor & (hashes[: len(data)] == anchors[:-1])
    )
    periodic[np.searchsorted(run_bounds, repeated_anchor_positions, "right") - 1] = True

    n_chunks = np.where(
        run_bounds[:-1] < start_limits[text_ids],
        -(-np.diff(run_bounds) // window_size),
        0,
    )
    run_ids = sizes_to_segment_ids(n_chunks)
    starts = run_bounds[run_ids] + window_size * concat_ranges(0, n_chunks)
    sizes = np.minimum(run_bounds[run_ids + 1] - starts, window_size)
    return SuffixRuns(
        text_ids[run_ids],
        starts - bounds[text_ids[run_ids]],
        sizes,
        anchors[starts],
        periodic[run_ids],
    )


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted on ``depth`` bytes, and the bucket pointers.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are initially bucketed by
    their first eight bytes, and each suffix's pointer is the start index of its bucket. Buckets
    with multiple suffixes are sorted by the pointers at a later offset. Those pointers were updated
    in the previous pass, so the sorted depth doubles. On return, two suffixes have the same pointer
    if and only if their first ``depth`` bytes are equal.
    """
    sorted_depth = min(depth, 8)
    suffix_array = np.arange(len(data), dtype=np.int32)
    unresolved_idx = np.arange(len(data), dtype=np.int32)
    pointers = np.full(len(data) + depth, -1, np.int32)
    keys = sliding_uint64(data, ">").astype(np.uint64) >> np.uint64(
        64 - 8 * sorted_depth
    )
    while len(unresolved_idx):
        order = np.argsort(keys)
        suffix_array[unresolved_idx] = suffixes = suffix_array[unresolved_idx][order]
        bucket_bounds = run_offsets(keys[order])
        sizes = np.diff(bucket_bounds)
        pointers[suffixes] = np.repeat(unresolved_idx[bucket_bounds[:-1]], sizes)
        if sorted_depth == depth:
            break
        is_tied = np.repeat(sizes > 1, sizes)
        unresolved_idx = unresolved_idx[is_tied]
        suffixes = suffixes[is_tied]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = (pointers[suffixes].astype(np.int64) << 32) + pointers[suffixes + offset]
        sorted_depth += offset
    return suffix_array, pointers[: len(data)]


def _hash_qgrams(data: np.ndarray, gram_size: int) -> np.ndarray:
    hashed_bytes = min(gram_size, 8)
    hashes = mix64(
        (sliding_uint64(data) << np.uint64(64 - 8 * hashed_bytes)) + GOLDEN_GAMMA
    )
    multiplier = int(GOLDEN_GAMMA)
    while step := min(hashed_bytes, gram_size - hashed_bytes):
        hashes = hashes[:-step] * np.uint64(multiplier) + hashes[step:]
        hashed_bytes = hashed_bytes + step
        multiplier = multiplier**2 % 2**64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
