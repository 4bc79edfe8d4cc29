"""Rolling window statistics, vectorised across complete time series. Runs inside Spark tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

from tillwise.functions.matrices import to_matrix

# Daily values processed per batch, sized to fit in the CPU cache.
_STEP_DAYS = 1 << 14


def rolling_arrays(
    series: pa.Array, num_days: int, windows: Sequence[int], field_names: Sequence[str]
) -> Iterator[pa.StructArray]:
    """Apply `rolling_statistics` to series of ``num_days`` values, one struct of lists each."""
    batch_size = max(_STEP_DAYS // num_days, 1)
    for start in range(0, len(series), batch_size):
        values = to_matrix(series[start : start + batch_size], num_days)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * num_days
        columns = rolling_statistics(values, windows)
        lists = [
            pa.ListArray.from_arrays(offsets, column.ravel()) for column in columns
        ]
        yield pa.StructArray.from_arrays(lists, field_names)


def rolling_statistics(
    values: np.ndarray, windows: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield each trailing window's mean, sample stddev, max and min, excluding the current day.

    ``values`` has one series per row. The first day has no history, so its stddev is 0 and its
    other statistics are meaningless. Windows merge the aggregates of short blocks ending each day.
    """
    block_size = math.gcd(*windows)
    num_days = values.shape[1]
    max_window = max(windows)
    block_stats = _summarise_blocks(values, block_size, max_window)
    for window in windows:
        starts = range(max_window - block_size, max_window - window - 1, -block_size)
        counts, sums, means, variances, maxima, minima = (
            [stat[..., start : start + num_days] for start in starts]
            for stat in block_stats
        )
        mean = sum(sums) / np.maximum(sum(counts), 1)
        blocks = zip(counts, variances, means)
        m2 = sum(
            count * (var + np.square(block_mean - mean))
            for count, var, block_mean in blocks
        )
        maximum = reduce(np.maximum, maxima)
        minimum = reduce(np.minimum, minima)
        stddev = np.sqrt(m2 / np.maximum(sum(counts) - 1, 1))
        yield from (mean, np.where(maximum > minimum, stddev, 0.0), maximum, minimum)


def _summarise_blocks(
    values: np.ndarray, block_size: int, padding: int
) -> tuple[np.ndarray, ...]:
    """Compute count, sum, mean, variance, max and min over sliding blocks of ``block_size`` days.

    Variance uses Welford's algorithm, like Spark's ``var_pop``. Series are left-padded by
    ``padding`` uncounted days, which repeat the first value so no window's min or max changes.
    """
    padded = np.pad(values, [(0, 0), (padding, 0)], mode="edge")
    num_blocks = padded.shape[1] - block_size
    shifted = [padded[:, offset : offset + num_blocks] for offset in range(block_size)]
    counts = sums = mean = m2 = 0
    for offset, value in enumerate(shifted):
        is_valid = np.arange(num_blocks) + offset >= padding
        counts = counts + is_valid
        sums = sums + value * is_valid
        delta = (value - mean) * is_valid
        mean_delta = delta / np.maximum(counts, 1)
        mean = mean + mean_delta
        m2 = m2 + delta * (delta - mean_delta)
    divisor = np.maximum(counts, 1)
    extrema = reduce(np.maximum, shifted), reduce(np.minimum, shifted)
    return counts, sums.astype(float), sums / divisor, m2 / divisor, *extrema
