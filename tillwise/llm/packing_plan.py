"""Build a bin-packing plan for sequences from a histogram of piece lengths alone.

Running time and plan size depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A combination of piece ``lengths`` and the number of ``sequences`` that use it."""

    lengths: Counter[int]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that cover exactly the pieces counted in ``histogram``.

    Starting with the longest piece, the remaining space is filled exactly with one, two or three
    available pieces, and the pattern is repeated as often as the inventory allows. Pieces without
    such a complement are packed with best-fit decreasing.

    Exact fills can consume short pieces that the remaining pieces need more. The last exact fills
    are therefore repacked with best fit, a tenth at a time, where that saves sequences.

    Pieces of equal length are often duplicates, which should not share a sequence. Fills with
    distinct lengths are therefore preferred unless that costs a sequence, and remaining repeats
    are swapped out where possible.
    """
    return _swap_repeated_lengths(_plan_fewest_sequences(histogram, capacity))


def _plan_fewest_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[Pattern]:
    def complete_plan(patterns: list[Pattern]) -> list[Pattern]:
        remaining = Counter(histogram)
        for lengths, num_sequences in patterns:
            remaining.subtract(
                {length: n * num_sequences for length, n in lengths.items()}
            )
        return patterns + _plan_best_fit(+remaining, capacity)

    lower_bound = -(-sum(length * n for length, n in histogram.items()) // capacity)
    plans: dict[int, list[Pattern]] = {}
    for prefer_distinct in (True, False):
        exact_fills = _plan_exact_fills(histogram, capacity, prefer_distinct)
        for tenths in range(10, -1, -1):
            plan = complete_plan(exact_fills[: len(exact_fills) * tenths // 10])
            plans.setdefault(sum(pattern.sequences for pattern in plan), plan)
            if lower_bound in plans:
                return plan
    return plans[min(plans)]


def _swap_repeated_lengths(plan: list[Pattern]) -> list[Pattern]:
    """Reduce repeated lengths by swapping several distinct pieces for one of their total length.

    Both sequences keep their total length. The recipient of the pieces must not already contain
    any of their lengths, and takes part in at most one swap.
    """
    pending = [pattern for pattern in plan if max(pattern.lengths.values()) > 1]
    distinct = [pattern for pattern in plan if max(pattern.lengths.values()) == 1]
    available = [pattern.sequences for pattern in distinct]
    result = []
    indices_by_length = defaultdict(list)
    for index, pattern in enumerate(distinct):
        for length in pattern.lengths:
            indices_by_length[length].append(index)

    def iter_swaps(lengths: Counter[int]) -> Iterator[tuple[Counter[int], int]]:
        (most_common, repeats), *others = lengths.most_common()
        others = [length for length, _ in others] if repeats > 1 else []
        for extra_lengths in chain(
            (others[:n] for n in range(len(others), 1, -1)), zip(others)
        ):
            outgoing = Counter([most_common, *extra_lengths])
            for recipient in (
                () if sum(outgoing) in lengths else indices_by_length[sum(outgoing)]
            ):
                if available[recipient] and outgoing.keys().isdisjoint(
                    distinct[recipient].lengths
                ):
                    yield outgoing, recipient

    while pending:
        lengths, num_sequences = pattern = pending.pop()
        if (swap := next(iter_swaps(lengths), None)) is None:
            result.append(pattern)
            continue
        outgoing, recipient = swap
        incoming = Counter([sum(outgoing)])
        num_swaps = min(num_sequences, available[recipient])
        available[recipient] -= num_swaps
        result.append(
            Pattern(distinct[recipient].lengths - incoming + outgoing, num_swaps)
        )
        pending += (
            [Pattern(lengths, num_sequences - num_swaps)]
            if num_swaps < num_sequences
            else []
        )
        pending.append(Pattern(lengths - outgoing + incoming, num_swaps))
    return result + [
        Pattern(lengths, count)
        for (lengths, _), count in zip(distinct, available)
        if count
    ]


def _plan_exact_fills(
    histogram: Mapping[int, int], capacity: int, prefer_distinct: bool
) -> list[Pattern]:
    inventory = _PieceInventory(histogram, capacity)
    patterns = []
    for longest in sorted(histogram, reverse=True):
        while inventory.counts[longest]:
            lengths = prefer_distinct and inventory.exact_fill(
                longest, np.minimum(inventory.counts, 1)
            )
            if lengths := lengths or inventory.exact_fill(longest, inventory.counts):
                num_sequences = min(
                    int(inventory.counts[length]) // n for length, n in lengths.items()
                )
                patterns.append(Pattern(lengths, num_sequences))
                for length, n in lengths.items():
                    inventory.take(length, n * num_sequences)
            else:
                inventory.take(longest, inventory.counts[longest])
    return patterns


class _PieceInventory:
    """Counts of unassigned pieces, with an index of the sums that their lengths can form.

    ``_sums[k][s]`` is the number of ordered ways to write ``s`` as a sum of ``k`` available
    lengths. The table is indexed directly by sum, so looking up a gap takes constant time.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._sums = np.zeros((4, capacity + 1), np.int64)
        self._sums[0, 0] = 1
        for k in (1, 2, 3):
            self._sums[k] = np.convolve(self._sums[k - 1], self.counts > 0)[
                : capacity + 1
            ]

    def take(self, length: int, num_pieces: int) -> None:
        """Remove pieces and, once a length is exhausted, every indexed sum that uses it."""
        self.counts[length] -= num_pieces
        if self.counts[length]:
            return
        for k, multiplicity, coefficient in (
            (1, 1, 1),
            (2, 1, 2),
            (2, 2, 1),
            (3, 1, 3),
            (3, 2, 3),
            (3, 3, 1),
        ):
            affected = self._sums[k, multiplicity * length :]
            affected -= coefficient * self._sums[k - multiplicity, : len(affected)]

    def exact_fill(self, longest: int, max_counts: np.ndarray) -> Counter[int] | None:
        """Find lengths within ``max_counts``, including ``longest``, to fill a sequence exactly."""
        available, selected = max_counts.copy(), Counter()
        gap, length = self._capacity, longest
        while True:
            copies = int(min(available[length], max(gap // length - 3, 1)))
            selected[length] += copies
            available[length] -= copies
            gap -= copies * length
            if (complement := self._complement(gap, available)) is not None:
                return selected + Counter(complement)
            candidates = np.flatnonzero(available[:gap])
            if not len(candidates):
                return None
            length = int(candidates[-1])

    def _complement(self, gap: int, available: np.ndarray) -> tuple[int, ...] | None:
        """Find the fewest pieces that fill ``gap``, reserving the shortest ones for small gaps."""
        if gap == 0:
            return ()
        if self._sums[1, gap] and available[gap]:
            return (gap,)
        if self._sums[2, gap] and (pair := _find_balanced_pair(gap, available)):
            return pair
        if self._sums[3, gap]:
            shortest = np.flatnonzero(available[: gap // 3 + 1])[::-1]
            for length in shortest[self._sums[2, gap - shortest] > 0].tolist():
                remaining = available.copy()
                remaining[:length] = 0
                remaining[length] -= 1
                if pair := _find_balanced_pair(gap - length, remaining):
                    return (length, *pair)
        return None


def _find_balanced_pair(total: int, available: np.ndarray) -> tuple[int, int] | None:
    """Find the two closest lengths in ``available`` that sum to ``total``."""
    shorter = np.arange(total // 2, 0, -1)
    matches = shorter[
        (available[shorter] > (2 * shorter == total)) & (available[total - shorter] > 0)
    ]
    return (int(matches[0]), total - int(matches[0])) if len(matches) else None


def _plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack with best-fit decreasing, processing sequences with the same pattern as one group."""

    def get_gap(entry: tuple[int, Pattern]) -> int:
        return entry[0]

    patterns_by_gap = [(capacity, Pattern(Counter(), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            gap, (lengths, num_sequences) = patterns_by_gap.pop(
                bisect_left(patterns_by_gap, length, key=get_gap)
            )
            copies = min(gap // length, remaining)
            num_extended = min(num_sequences, remaining // copies)
            remaining -= copies * num_extended
            extended = Pattern(lengths + Counter({length: copies}), num_extended)
            insort(patterns_by_gap, (gap - copies * length, extended), key=get_gap)
            if num_extended < num_sequences:
                insort(
                    patterns_by_gap,
                    (gap, Pattern(lengths, num_sequences - num_extended)),
                    key=get_gap,
                )
    return [pattern for _, pattern in patterns_by_gap if pattern.lengths]
