"""Shingling, MinHash signatures, and pairwise comparison of the documents within a tile."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwise.llm.blocks import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    count_per_segment,
    find_words,
    hash_spans,
    in_range,
    mix64,
    to_utf8_buffer,
    run_offsets,
    concat_ranges,
)


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. Texts match if their Jaccard similarity is at least ``min_percent``.

    The band count and minimum signature agreement are derived from ``miss_chance``: the false
    negative rate allowed for each of those filters on a pair exactly at the threshold.
    A block holds about ``block_documents`` texts, or fewer if they exceed ``block_shingles``;
    block sizes affect the execution plan but never the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 5
    miss_chance: float = 1e-6
    block_documents: int = 256
    block_shingles: int = 400_000
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent < 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 99"
            )

    @property
    def bands(self) -> int:
        band_mismatch_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_chance) / math.log(band_mismatch_prob))

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """The ``miss_chance`` quantile of the binomial count of equal hashes at the threshold."""
        n, p = self.hashes, self.min_percent / 100
        k = np.arange(n)
        log_ratios = np.log((n - k) / (k + 1) * p / (1 - p))
        pmf = np.exp(n * math.log1p(-p) + np.concatenate([[0], np.cumsum(log_ratios)]))
        return int(np.searchsorted(np.cumsum(pmf), self.miss_chance))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with per-text offsets."""
    data, text_offsets = to_utf8_buffer(texts)
    data = data | (in_range(data, "A", "Z").view(np.uint8) << 5)
    starts, ends = find_words(data, text_offsets)
    word_hashes = hash_spans(data, starts, ends)
    word_offsets = np.searchsorted(starts, text_offsets)
    n_words = np.diff(word_offsets)
    sizes = np.maximum(n_words - width + 1, n_words > 0)

    first_word = concat_ranges(word_offsets[:-1], sizes)
    text_end = np.repeat(word_offsets[1:], sizes)
    shingles = np.zeros(len(first_word), np.uint64)
    for i in range(width):
        shingles *= GOLDEN_GAMMA
        shingles += word_hashes.take(first_word + i, mode="clip") * (
            first_word + i < text_end
        )
    shingles = mix64(shingles)

    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = np.ones(len(shingles) + 1, bool)
    is_distinct[1:-1] = shingles[1:] != shingles[:-1]
    is_distinct[offsets] = True
    return shingles[is_distinct[:-1]], sizes_to_offsets(
        count_per_segment(is_distinct, offsets)
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    """Return 16 bits of each set's minimum under each multiply-add-shift hash; zeros if empty."""
    hash_params = mix64(
        (np.arange(2 * settings.hashes, dtype=np.uint64) + 1) * GOLDEN_GAMMA
        + settings.seed
    )
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    keys = shingles >> np.uint64(32)
    hashed = np.empty_like(keys)
    min_hashes = np.empty((settings.hashes, len(starts)), np.uint64)
    for row, (multiplier, addend) in zip(min_hashes, hash_params.reshape(-1, 2)):
        np.multiply(keys, multiplier, out=hashed)
        hashed += addend
        np.minimum.reduceat(hashed, starts, out=row)
    signatures = np.zeros((len(non_empty), settings.hashes), "<u2")
    signatures[non_empty] = (min_hashes.T >> np.uint64(32)).astype(np.uint16)
    return signatures


class Tiles:
    """Compares documents within tiles: groups of documents whose signatures match in one band.

    Rows must be sorted by ``tile``. Pairs on the same non-zero ``side`` are skipped because another
    tile compares them, and pairs in the same ``component`` because they are already connected.
    """

    def __init__(self, rows: pa.RecordBatch, settings: MinHashSettings) -> None:
        self._rows, self._settings = rows, settings
        self._min_agreement = settings.min_agreement
        self._ranges = list(pairwise(run_offsets(rows["tile"].to_numpy()).tolist()))
        self._band = rows["band"].to_numpy()
        self._side = rows["side"].to_numpy()
        self._component = rows["component"].to_numpy().copy()
        self._signatures = (
            to_utf8_buffer(rows["signature"])[0].view("<u2").reshape(len(rows), -1)
        )
        weights = mix64(np.arange(1, settings.band_rows + 1, dtype=np.uint64))
        self._band_keys = (
            self._signatures.reshape(len(rows), settings.bands, -1) @ weights
        )

    def with_partners(self) -> np.ndarray:
        """Return a mask of the rows whose signature is close enough to another in their tile."""
        has_candidate = np.zeros(len(self._rows), bool)
        for start, end in self._ranges:
            for row, candidates in self._partners(start, end):
                has_candidate[row] = has_candidate[candidates] = True
        return has_candidate

    def merged_components(self) -> np.ndarray:
        """Return each row's component after merging pairs verified by exact Jaccard similarity."""
        shingles, offsets = shingle_sets(
            self._rows["text"], self._settings.shingle_words
        )
        sizes = np.diff(offsets)
        for start, end in self._ranges:
            vocab, ids = np.unique(
                shingles[offsets[start] : offsets[end]], return_inverse=True
            )
            owner = np.full(len(vocab), -1, np.int32)
            labels = self._component[start:end]
            for row, candidates in self._partners(start, end):
                owner[ids[offsets[row] - offsets[start] :][: sizes[row]]] = row
                other_ids = ids[
                    concat_ranges(
                        offsets[candidates] - offsets[start], sizes[candidates]
                    )
                ]
                overlap = count_per_segment(
                    owner[other_ids] == row, sizes_to_offsets(sizes[candidates])
                )
                union = sizes[row] + sizes[candidates] - overlap
                is_match = (overlap > 0) & (
                    100 * overlap >= self._settings.min_percent * union
                )
                if is_match.any():
                    matched_labels = self._component[
                        np.append(candidates[is_match], row)
                    ]
                    labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return self._component

    def _partners(self, start: int, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield rows with their later candidates. A pair counts only in its first shared band."""
        for row in range(start, end - 1):
            later = slice(row + 1, end)
            first_band = (self._band_keys[later] == self._band_keys[row]).argmax(axis=1)
            eligible = (first_band == self._band[row]) & (
                self._component[later] != self._component[row]
            )
            if self._side[row]:
                eligible &= self._side[later] != self._side[row]
            if eligible.any():
                candidates = row + 1 + np.flatnonzero(eligible)
                agreement = (self._signatures[candidates] == self._signatures[row]).sum(
                    axis=1
                )
                if len(candidates := candidates[agreement >= self._min_agreement]):
                    yield row, candidates
