"""Feature binning and tree node histograms for blocks of examples. Runs inside Spark tasks.

Correlated features, such as date parts, are dictionary-encoded as one bundle: a codebook of the
bin combinations present in the block, plus one small code per row. The encoding is lossless, and
each row is counted once per bundle instead of once per feature. The codebook is sorted, so a split
on a bundle's first feature can compare the codes directly.

The root has node ID 1, and the children of node n are 2n and 2n + 1.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np

ROOT = 1
MAX_COMBINATIONS = 4096
# Sample size for choosing the next feature to bundle. Affects only block size, not results.
_SAMPLE_ROWS = 8192
# Nodes with less than this fraction of a block's rows use row indices instead of a boolean mask.
_MASK_DENSITY_THRESHOLD = 0.25

Bundle = tuple[list[int], np.ndarray, np.ndarray]
"""Feature indices, a sorted codebook of their bin combinations, and each row's code."""

Block = tuple[list[Bundle], np.ndarray]
"""Feature bundles and labels for a batch of rows."""

Splits = Mapping[int, tuple[int, int]]
"""Maps each internal node to its split feature and the highest bin routed to the left child."""


def bin_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values, or approximate quantile edges if too many."""
    values, counts = np.unique(sample[np.isfinite(sample)], return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    ranks = np.arange(1, max_bins)
    indices = np.searchsorted(np.cumsum(counts), ranks * counts.sum() / max_bins)
    # When several edges land on one very frequent value, shift the duplicates to the next values.
    indices = np.maximum.accumulate(indices - ranks) + ranks
    return midpoints[indices[indices < len(midpoints)]]


def to_bins(matrix: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin indices, one row per feature. Edge b is the inclusive upper bound of bin b."""
    bins = np.empty(matrix.shape[::-1], np.min_scalar_type(max(map(len, edges))))
    for feature, feature_edges in enumerate(edges):
        bins[feature] = np.searchsorted(feature_edges, matrix[:, feature])
    return bins


def to_bundles(bins: np.ndarray) -> list[Bundle]:
    """Build bundles greedily, always picking the feature that adds the fewest bin combinations."""
    widths = bins.max(axis=1).astype(np.intp) + 1
    stride = max(bins.shape[1] // _SAMPLE_ROWS, 1)
    sample = bins[:, ::stride].astype(np.intp)

    def mark_seen(keys: np.ndarray, size: int) -> np.ndarray:
        seen = np.zeros(size, bool)
        seen[keys] = True
        return seen

    pending = np.argsort(widths, kind="stable").tolist()
    bundles = []
    while pending:
        features = [pending.pop()]
        codebook = np.arange(widths[features[0]])[:, None]
        codes = bins[features[0]].astype(np.intp)
        while pending:
            size, sample_codes = len(codebook), codes[::stride].copy()
            masks = (
                mark_seen(sample[f] * size + sample_codes, widths[f] * size)
                for f in pending
            )
            best_idx = np.argmin([*map(np.count_nonzero, masks)])
            keys = codes * widths[pending[best_idx]] + bins[pending[best_idx]]
            seen = mark_seen(keys, widths[pending[best_idx]] * size)
            if np.count_nonzero(seen) > MAX_COMBINATIONS:
                break
            prev_codes, new_bins = np.divmod(
                np.flatnonzero(seen), widths[pending[best_idx]]
            )
            codebook = np.column_stack([codebook[prev_codes], new_bins])
            codes = (np.cumsum(seen) - 1)[keys]
            features.append(pending.pop(best_idx))
        code_dtype = np.min_scalar_type(len(codebook) - 1)
        bundles.append(
            (features, codebook.astype(bins.dtype), codes.astype(code_dtype))
        )
    return bundles


def make_singleton_bundles(bins: np.ndarray) -> list[Bundle]:
    """Create one bundle per feature, for rows that need tree traversal but no histograms."""
    codebook = np.arange(int(bins.max()) + 1).astype(bins.dtype)[:, None]
    return [([feature], codebook, codes) for feature, codes in enumerate(bins)]


def get_node_rows(
    block: Block, splits: Splits, nodes: Sequence[int]
) -> list[np.ndarray]:
    """Return the row indices for each of the given nodes, without traversing other branches."""
    node_rows = _route_rows_to_nodes(block, splits, nodes)
    return [np.flatnonzero(rows) if rows.dtype == bool else rows for rows in node_rows]


def keep_nodes(block: Block, splits: Splits, nodes: Sequence[int]) -> Block:
    """Filter a block to the rows that reach one of the given nodes."""
    rows = np.concatenate(get_node_rows(block, splits, nodes))
    bundles = [
        (features, codebook, codes.take(rows)) for features, codebook, codes in block[0]
    ]
    return bundles, block[1].take(rows)


def node_histograms(
    block: Block, splits: Splits, nodes: Sequence[int], width: int
) -> np.ndarray:
    """Compute row counts and label sums, indexed by ``[node, count or sum, feature, bin]``."""
    bundles, labels = block
    node_rows = get_node_rows(block, splits, nodes)
    rows = np.concatenate(node_rows)
    row_nodes = np.repeat(np.arange(len(nodes)), [*map(len, node_rows)])
    (packed, unpack), keys = _pack_labels_with_counts(labels.take(rows)), np.empty_like(
        row_nodes
    )
    feature_count = sum(len(bundle[0]) for bundle in bundles)
    totals = np.zeros((feature_count, len(nodes) * width), packed.dtype)
    for features, codebook, codes in bundles:
        np.multiply(row_nodes, len(codebook), out=keys)
        keys += codes.take(rows)
        by_code = np.zeros(len(nodes) * len(codebook), packed.dtype)
        np.add.at(by_code, keys, packed)
        nonzero_keys = np.flatnonzero(by_code != 0)
        node_idx = nonzero_keys // len(codebook)
        sums = by_code.take(nonzero_keys)
        code = nonzero_keys - node_idx * len(codebook)
        bin_offset = node_idx * width
        for feature, code_to_bin in zip(features, codebook.T):
            np.add.at(totals[feature], bin_offset + code_to_bin.take(code), sums)
    by_node = totals.reshape(-1, len(nodes), width).swapaxes(0, 1)
    return np.stack(unpack(by_node), axis=1, dtype=float)


def compute_residuals(
    trees: Sequence[tuple[Splits, Mapping[int, float]]], block: Block
) -> Block:
    """Return the block with residuals as labels. Each tree is a pair of splits and leaf values."""
    bundles = block[0]
    residuals = block[1].astype(np.promote_types(block[1].dtype, np.int64))
    cache: dict[int, np.ndarray] = {}
    for splits, leaves in trees:
        for rows, value in zip(
            _route_rows_to_nodes(block, splits, list(leaves), cache), leaves.values()
        ):
            if rows.dtype == bool:
                np.subtract(residuals, value, out=residuals, where=rows)
            else:
                np.subtract.at(residuals, rows, value)
    return bundles, residuals


def _pack_labels_with_counts(
    labels: np.ndarray,
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple]]:
    """Pack labels with counts to sum both in one pass. Return the values and an unpack function.

    Integer labels share an int64 with the count if no sum can overflow. Others use complex numbers.
    """
    bits = len(labels).bit_length()
    if labels.dtype.kind == "i" and np.abs(labels, dtype=float).sum() < 2.0 ** (
        62 - bits
    ):
        return (labels.astype(np.int64) << bits) + 1, lambda sums: (
            sums % 2**bits,
            sums >> bits,
        )
    packed = np.ones(len(labels), complex)
    packed.imag = labels
    return packed, lambda sums: (sums.real, sums.imag)


def _route_rows_to_nodes(
    block: Block, splits: Splits, nodes: Sequence[int], cache: dict | None = None
) -> list[np.ndarray]:
    """Return each node's rows as a boolean mask or indices. ``cache`` stores decoded features."""
    bundles, labels = block
    cache = {} if cache is None else cache
    path_nodes = {node >> shift for node in nodes for shift in range(node.bit_length())}
    node_rows = {ROOT: np.ones(len(labels), bool)}
    for parent in sorted({node // 2 for node in path_nodes - {ROOT}}):
        feature, split_bin = splits[parent]
        features, codebook, codes = next(
            bundle for bundle in bundles if feature in bundle[0]
        )
        rows = node_rows[parent]
        code_to_bin = codebook[:, features.index(feature)]
        if rows.dtype == bool and np.count_nonzero(
            rows
        ) < _MASK_DENSITY_THRESHOLD * len(rows):
            rows = np.flatnonzero(rows)
        is_mask = rows.dtype == bool
        if feature == features[0]:
            first_right_code = int(np.count_nonzero(code_to_bin <= split_bin))
            goes_left = (codes if is_mask else codes.take(rows)) < first_right_code
        else:
            if is_mask and feature not in cache:
                cache[feature] = code_to_bin.take(codes)
            goes_left = (
                cache[feature] if is_mask else code_to_bin.take(codes.take(rows))
            ) <= split_bin
        for child in path_nodes & {2 * parent, 2 * parent + 1}:
            child_mask = ~goes_left if child % 2 else goes_left
            node_rows[child] = (
                rows & child_mask if is_mask else rows.compress(child_mask)
            )
    return [node_rows[node] for node in nodes]
