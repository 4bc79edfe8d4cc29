"""Arrow batch utilities for tasks: size-bounded slicing, byte buffers, word splitting, hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text.
BLOCK_BYTES = 1 << 19
_ROW_BYTES = 64

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``max_bytes`` in their ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)


def iter_group_aligned_batches(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``max_bytes``, keeping ``key`` groups intact. Requires sorted input."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts = run_offsets(rows[key].to_numpy())[:-1]
        rows_per_slice = max(1, len(rows) * max_bytes // rows.nbytes)
        splits = np.union1d(
            starts[run_offsets(starts // rows_per_slice)[:-1]], starts[-1:]
        )
        for start, end in pairwise(splits):
            yield rows.slice(start, end - start)
        pending = [rows.slice(splits[-1])]
    yield from pending


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers and return the sorted keys and their original indices.

    A value sort is several times faster than an argsort, so each index is packed into the low bits
    of its key. A second sort fixes the order of the few keys that differ only in those bits.
    """
    leading_zeros = 64 - max(int(keys.max(initial=0)).bit_length(), 1)
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys.view(np.uint64) << np.uint64(leading_zeros)
    packed &= ~mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= mask
    indices = packed.view(np.int64)
    sorted_keys = keys.take(indices)
    if (sorted_keys[1:] >= sorted_keys[:-1]).all():
        return sorted_keys, indices
    final_order = np.argsort(sorted_keys, kind="stable")
    return sorted_keys.take(final_order), indices.take(final_order)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment id, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def count_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set flags between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls count as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `to_utf8_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def find_words(
    data: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets, splitting on ASCII whitespace and at ``boundaries``."""
    is_word_byte = ~is_ascii_whitespace(data)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    mid_word[boundaries] = False
    return (
        np.flatnonzero(is_word_byte & ~mid_word[:-1]),
        np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1,
    )


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so every input bit affects every output bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, deterministic across processes."""
    n_chunks = (ends - starts + 7) >> 3
    positions = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
    remaining = (np.repeat(ends, n_chunks) - positions).astype(np.uint64)
    values = sliding_uint64(data)[positions] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        mix64(mix64(values) + remaining * GOLDEN_GAMMA), sizes_to_offsets(n_chunks)[:-1]
    )
