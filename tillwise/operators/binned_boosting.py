"""Boosted regression trees for tables that are too large for MLlib to scan hundreds of times.

Training follows the same rules as `boosting` and produces the same model type. Rows are binned once
and stored in compact blocks. Each tree level is one job: tasks build per-node histograms, Spark
sums them by node, and only the sums are collected to the driver. Only the smaller sibling's
histogram is built from rows; the other is derived by subtraction from the parent. Likewise, only
the first tree's root needs a scan, since later roots are derived from the previous tree's leaves.
Once most rows have reached leaves, deeper levels read a cached copy of the remaining active rows.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.serializers import FramedSerializer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.bins import (
    ROOT,
    Block,
    Splits,
    bin_edges,
    keep_nodes,
    node_histograms,
    make_singleton_bundles,
    compute_residuals,
    to_bins,
    to_bundles,
)
from tillwise.functions.matrices import to_matrix
from tillwise.operators.boosting import (
    BoostedTrees,
    BoostingReport,
    best_tree_count,
    combine_trees,
)
from tillwise.settings import BoostingSettings
from tillwise.workspace import checkpoint, compute_core_aligned_partition_count

logger = logging.getLogger(__name__)

BLOCK_ROWS = 500_000
# Stored blocks are concatenated up to this size, so that more rows share each combination of bins.
_JOINED_ROWS = 1_100_000
_ROWS_PER_TASK = 10_000_000
# Up to this many histograms across all tasks are summed on the driver, avoiding a shuffle.
_UNSHUFFLED_HISTOGRAMS = 128
# Recompute the residuals from the stored blocks after this many trees, to bound lineage.
_TREES_PER_RESTART = 16
# Training residuals are quantised to a power of two near this fraction of the label standard
# deviation. Their sums are then exact, so the trees do not depend on row order or partitioning.
_RESOLUTION = 2.0**-20
_BLOCK_SCHEMA = (
    "is_train boolean, rows bigint, label_sum double, labels binary, bins binary"
)
_CODEC = "zstd"


@dataclass
class _Tree:
    """A tree with per-node row counts and residual sums in ``totals``.

    Values in ``leaves`` are already scaled by the learning rate.
    """

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    totals: dict[int, list[float]] = field(default_factory=dict)
    leaves: dict[int, float] = field(default_factory=dict)


def fit_binned_trees(
    examples: DataFrame,
    sample: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
) -> tuple[BoostedTrees, BoostingReport]:
    """Fit on the rows where ``is_train`` is true and validate on the rest, like `fit_boosted_trees`.

    ``examples`` is read once and need not be cached. ``sample`` holds the ``features`` of a bounded
    number of training rows; as in MLlib, it is only used to choose candidate split thresholds.
    """
    spark = examples.sparkSession
    sample_features = sample.select("features").toArrow()["features"]
    if not len(sample_features):
        raise ValueError("There are no rows to train on.")
    edges = [
        bin_edges(values, settings.max_bins)
        for values in to_matrix(sample_features, len(sample_features[0])).T
    ]
    inputs = examples.select("features", "label", "is_train")
    blocks = checkpoint(inputs.mapInArrow(partial(_pack_blocks, edges), _BLOCK_SCHEMA))
    totals = blocks.groupBy("is_train").agg(F.sum("rows"), F.sum("label_sum")).collect()
    stats = {is_train: (rows, label_sum / rows) for is_train, rows, label_sum in totals}
    if len(stats) < 2:
        raise ValueError(
            f"There are no rows to {'validate' if True in stats else 'train'} on."
        )
    (train_rows, mean), (validation_rows, _) = stats[True], stats[False]

    def read_batches(
        condition: str, row_count: int, columns: Sequence[str] = ("labels", "bins")
    ) -> RDD:
        rdd = blocks.filter(condition).select("rows", *columns).rdd
        return rdd.coalesce(
            compute_core_aligned_partition_count(spark, row_count, _ROWS_PER_TASK)
        ).mapPartitions(_batch_blocks)

    width = max(2, 1 + max(map(len, edges)))
    unpack_bins = partial(
        _unpack_column, "bins", np.min_scalar_type(width - 1), len(edges)
    )

    def unpack_centred_labels(run: list[Row]) -> np.ndarray:
        return _unpack_column("labels", np.dtype(float), 1, run)[0] - mean

    train_batches = read_batches("is_train", train_rows)
    label_batches = read_batches("is_train", train_rows, ["labels"])
    variance = (
        label_batches.map(lambda run: _squared_error(unpack_centred_labels(run))).sum()
        / train_rows
    )
    unit = math.ldexp(_RESOLUTION, math.frexp(math.sqrt(variance))[1])
    labels = train_batches.map(
        lambda run: _downcast_integers(np.round(unpack_centred_labels(run) / unit))
    )
    validation_blocks = read_batches("NOT is_train", validation_rows).map(
        lambda run: (
            make_singleton_bundles(unpack_bins(run)),
            unpack_centred_labels(run),
        )
    )
    with (
        closing(
            _Residuals(
                train_batches.map(unpack_bins).map(to_bundles), labels, unit, width
            )
        ) as train,
        ThreadPoolExecutor(1) as conversion_pool,
    ):
        trees, tree_futures, errors, root = [], [], [], train.root_histogram()
        while len(trees) < (
            target_count := min(
                best_tree_count(errors) + settings.patience, settings.max_trees
            )
        ):
            # Early stopping cannot trigger before the target, so validate these trees in one pass.
            for tree_index in range(len(trees), target_count):
                rng = np.random.default_rng([settings.seed % 2**64, tree_index])
                tree, root = _grow_tree(train, root, rng, settings, variance, unit)
                train.subtract(tree)
                trees.append(tree)
                # Convert in the background so the JVM calls for each node do not block training.
                tree_futures.append(
                    conversion_pool.submit(_to_mllib, spark, tree, edges)
                )
            if errors and not any(any(t.leaves.values()) for t in trees[len(errors) :]):
                errors += errors[-1:] * (len(trees) - len(errors))
                continue
            curves = validation_blocks.map(
                partial(_error_curve, [(t.splits, t.leaves) for t in trees])
            )
            baseline, *errors = np.sqrt(curves.reduce(add) / validation_rows).tolist()
            logger.info(
                "%d trees grown, lowest validation RMSE %.4f", len(trees), min(errors)
            )

    best_count = best_tree_count(errors)
    selected_trees = [future.result() for future in tree_futures[:best_count]]
    model = BoostedTrees(
        mean, len(edges), combine_trees(spark, selected_trees, 1.0, len(edges))
    )
    return model, BoostingReport(
        train_rows, validation_rows, best_count, baseline, errors
    )


class _CompressedBlockSerializer(FramedSerializer):
    """Pickle with LZ4 compression, as decompressing is faster than reading raw bytes from the JVM.

    Each array is compressed separately and uses its decompressed buffer without another copy.
    Blocks are not batched, since ``zip`` would reserialise the batches in Python to align them.
    """

    def dumps(self, block: object) -> bytes:
        buffers: list[pickle.PickleBuffer] = []
        metadata = pickle.dumps(
            block, pickle.HIGHEST_PROTOCOL, buffer_callback=buffers.append
        )
        parts = [metadata, *(buffer.raw() for buffer in buffers)]
        compressed = [
            (pa.compress(part, "lz4_raw", asbytes=True), len(part)) for part in parts
        ]
        return pickle.dumps(compressed, pickle.HIGHEST_PROTOCOL)

    def loads(self, payload: bytes) -> object:
        metadata, *buffers = (
            pa.decompress(*part, "lz4_raw") for part in pickle.loads(payload)
        )
        return pickle.loads(metadata, buffers=buffers)


class _Residuals:
    """Binned training rows and their current residuals, stored as integer multiples of ``unit``.

    The bins are cached once. Only the much smaller residuals are cached again for each tree,
    together with the histograms computed in the same pass.
    """

    def __init__(self, bundles: RDD, labels: RDD, unit: float, width: int) -> None:
        self._unit, self._width = unit, width
        self._trees: list[tuple[Splits, dict[int, int]]] = []
        self._applied = 0
        self._cached: list[RDD] = []
        self._bundles = self._cache(bundles)
        self._labels = self._residuals = self._cache(
            labels.map(lambda values: (values, None))
        )
        # The active blocks for the current tree, and the fraction of all rows that they contain.
        self._open = self._with_bins(self._labels)
        self._open_share = 1.0

    def subtract(self, tree: _Tree) -> None:
        """Subtract a tree's predictions from the residuals lazily, in the next tree's first pass."""
        if quantised_leaves := {
            node: round(value / self._unit)
            for node, value in tree.leaves.items()
            if value
        }:
            self._trees.append((tree.splits, quantised_leaves))

    def root_histogram(self) -> np.ndarray:
        """Compute the histogram of all rows, before any tree is grown."""
        return self._add_up(self._open.map(self._counter({}, [ROOT])), [ROOT])[ROOT]

    def histograms(
        self, tree: _Tree, nodes: list[int], remaining_levels: int
    ) -> dict[int, np.ndarray]:
        """Compute histograms for ``nodes``: one child of each node split at the latest level."""
        histogram_fn = self._counter(tree.splits, nodes)
        if self._applied < len(self._trees):
            return self._add_up(self._catch_up(histogram_fn), nodes)
        parents = [node // 2 for node in nodes]
        active_fraction = (
            sum(tree.totals[parent][0] for parent in parents) / tree.totals[ROOT][0]
        )
        # Copying a row costs about as much as reading it three times.
        if 3 * active_fraction < remaining_levels * (
            self._open_share - active_fraction
        ):
            filtered = self._open.map(
                partial(keep_nodes, splits=dict(tree.splits), nodes=parents)
            )
            self._open, self._open_share = self._cache(filtered), active_fraction
        return self._add_up(self._open.map(histogram_fn), nodes)

    def close(self) -> None:
        self._release(keep=[])

    def _counter(
        self, splits: Splits, nodes: list[int]
    ) -> Callable[[Block], np.ndarray]:
        return partial(
            node_histograms, splits=dict(splits), nodes=nodes, width=self._width
        )

    def _catch_up(self, count: Callable[[Block], np.ndarray]) -> RDD:
        source = self._residuals
        pending = self._trees[self._applied :]
        if len(self._trees) // _TREES_PER_RESTART > self._applied // _TREES_PER_RESTART:
            source, pending = self._labels, self._trees[:]
        updated = self._with_bins(source).map(
            partial(_subtract_and_count, pending, count)
        )
        self._residuals, self._applied = self._cache(updated), len(self._trees)
        self._open, self._open_share = self._with_bins(self._residuals), 1.0
        return self._residuals.values()

    def _with_bins(self, residuals: RDD) -> RDD:
        return self._bundles.zip(residuals).map(lambda pair: (pair[0], pair[1][0]))

    def _add_up(self, counted: RDD, nodes: list[int]) -> dict[int, np.ndarray]:
        task_count = self._bundles.getNumPartitions()
        if task_count * len(nodes) <= _UNSHUFFLED_HISTOGRAMS:
            totals = counted.reduce(add)
        else:
            partial_sums = counted.mapPartitions(_sum_task_histograms)
            totals = partial_sums.reduceByKey(
                add, min(len(nodes), math.isqrt(task_count))
            ).collectAsMap()
        self._release(keep=[self._bundles, self._labels, self._residuals, self._open])
        scale = np.array([1.0, self._unit])[:, None, None]
        return {node: totals[index] * scale for index, node in enumerate(nodes)}

    def _cache(self, blocks: RDD) -> RDD:
        compressed = blocks._reserialize(_CompressedBlockSerializer())
        self._cached.append(compressed.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        return compressed

    def _release(self, keep: list[RDD]) -> None:
        for blocks in [rdd for rdd in self._cached if rdd not in keep]:
            self._cached.remove(blocks.unpersist())


def _grow_tree(
    train: _Residuals,
    root: np.ndarray,
    chance: np.random.Generator,
    settings: BoostingSettings,
    variance: float,
    unit: float,
) -> tuple[_Tree, np.ndarray]:
    """Grow a tree from the ``root`` histogram and return it with the next tree's root histogram."""
    feature_count = root.shape[1]
    tree, level = _Tree(totals={ROOT: root[:, 0].sum(axis=1).tolist()}), {ROOT: root}
    next_root = root.copy()
    for depth in range(settings.max_depth + 1):
        smaller_children = []
        for node, histogram in sorted(level.items()):
            if depth < settings.max_depth:
                permuted = chance.permutation(feature_count)
                feature_subset = np.sort(
                    permuted[: math.ceil(settings.feature_share * feature_count)]
                )
                gain, subset_index, last_bin, child_totals = _best_split(
                    histogram[:, feature_subset], settings.min_leaf_rows
                )
                if gain > 0 and gain >= settings.min_gain * variance:
                    tree.splits[node], tree.gains[node] = (
                        int(feature_subset[subset_index]),
                        last_bin,
                    ), gain
                    tree.totals[2 * node], tree.totals[2 * node + 1] = child_totals
                    smaller_children.append(
                        min(2 * node, 2 * node + 1, key=tree.totals.get)
                    )
                    continue
            rows, residual_sum = tree.totals[node]
            tree.leaves[node] = (
                round(settings.learning_rate * residual_sum / rows / unit) * unit
            )
            next_root[1] -= tree.leaves[node] * histogram[0]
        if not smaller_children:
            break
        child_histograms = train.histograms(
            tree, smaller_children, settings.max_depth - depth - 1
        )
        level = child_histograms | {
            node ^ 1: level[node // 2] - hist for node, hist in child_histograms.items()
        }
    return tree, next_root


def _best_split(
    histogram: np.ndarray, min_leaf_rows: int
) -> tuple[float, int, int, list]:
    """Return the gain, feature, bin and child totals of the split that reduces variance most."""
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * np.square(mean_diff / (left[0] + right[0]))
    gains[np.minimum(left[0], right[0]) < min_leaf_rows] = 0
    feature, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    child_totals = [child[:, feature, last_bin].tolist() for child in (left, right)]
    return float(gains[feature, last_bin]), feature, last_bin, child_totals


def _to_mllib(
    spark: SparkSession, tree: _Tree, edges: Sequence[np.ndarray]
) -> DecisionTreeRegressionModel:
    """Convert a tree to an MLlib model using JVM constructors, which have no Python equivalent.

    Impurities are not aggregated during training, so they are set to NaN.
    """
    gateway = spark.sparkContext._gateway
    package = gateway.jvm.org.apache.spark
    tree_package = package.ml.tree
    calculator_cls = package.mllib.tree.impurity.VarianceCalculator
    leaf_cls = tree_package.LeafNode
    internal_cls = tree_package.InternalNode
    split_cls = tree_package.ContinuousSplit
    double = gateway.jvm.double

    def build_node(node: int):
        moments = gateway.new_array(double, 3)
        moments[0], moments[1], moments[2] = *tree.totals[node], math.nan
        statistics = calculator_cls(moments, int(tree.totals[node][0]))
        if node in tree.leaves:
            return leaf_cls(tree.leaves[node], math.nan, statistics)
        feature, last_bin = tree.splits[node]
        split = split_cls(feature, float(edges[feature][last_bin]))
        children = build_node(2 * node), build_node(2 * node + 1)
        return internal_cls(
            0.0, math.nan, tree.gains[node], *children, split, statistics
        )

    java_model = package.ml.regression.DecisionTreeRegressionModel(
        "tree", build_node(ROOT), len(edges)
    )
    return DecisionTreeRegressionModel(java_model)


def _pack_blocks(
    edges: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin a partition's rows into separate compressed blocks for training and validation."""
    buffers: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {}

    def flush(is_train: bool) -> pa.RecordBatch:
        bins, labels = map(np.hstack, zip(*buffers.pop(is_train)))
        arrays = labels.astype(float), bins
        compressed = (
            [pa.compress(array.tobytes(), _CODEC, asbytes=True)] for array in arrays
        )
        values = [[is_train], [len(labels)], [labels.sum()], *compressed]
        return pa.record_batch(
            values, ["is_train", "rows", "label_sum", "labels", "bins"]
        )

    for batch in batches:
        bins = to_bins(to_matrix(batch["features"], len(edges)), edges)
        train_flags, labels = (
            batch["is_train"].to_numpy(zero_copy_only=False),
            batch["label"].to_numpy(),
        )
        for is_train in np.unique(train_flags).tolist():
            mask, parts = train_flags == is_train, buffers.setdefault(is_train, [])
            parts.append((bins.compress(mask, axis=1), labels[mask]))
            if sum(len(part[1]) for part in parts) >= BLOCK_ROWS:
                yield flush(is_train)
    yield from map(flush, list(buffers))


def _batch_blocks(blocks: Iterator[Row]) -> Iterator[list[Row]]:
    batch: list[Row] = []
    for block in blocks:
        if (
            batch
            and sum(buffered.rows for buffered in batch) + block.rows > _JOINED_ROWS
        ):
            yield batch
            batch = []
        batch.append(block)
    if batch:
        yield batch


def _unpack_column(
    column: str, kind: np.dtype, height: int, run: list[Row]
) -> np.ndarray:
    """Decompress a column from a batch of blocks into one array of shape ``(height, examples)``."""
    sizes = (height * block.rows * kind.itemsize for block in run)
    buffers = (
        pa.decompress(block[column], size, _CODEC, True)
        for block, size in zip(run, sizes)
    )
    return np.hstack(
        [np.frombuffer(buffer, kind).reshape(height, -1) for buffer in buffers]
    )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    fits_int32 = max(-values.min(), values.max()) <= np.iinfo(np.int32).max
    return values.astype(np.int32 if fits_int32 else np.int64)


def _subtract_and_count(
    trees: list, count: Callable[[Block], np.ndarray], block: Block
) -> tuple[np.ndarray, np.ndarray]:
    residual_block = compute_residuals(trees, block)
    return _downcast_integers(residual_block[1]), count(residual_block)


def _squared_error(residuals: np.ndarray) -> float:
    return float(np.square(residuals).sum())


def _error_curve(trees: list, block: Block) -> np.ndarray:
    """Return a block's squared error before the first tree and after each tree."""
    errors = [_squared_error(block[1])]
    for splits, leaves in trees:
        if has_nonzero_leaf := any(leaves.values()):
            block = compute_residuals([(splits, leaves)], block)
        errors.append(_squared_error(block[1]) if has_nonzero_leaf else errors[-1])
    return np.array(errors)


def _sum_task_histograms(
    counted: Iterator[np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    totals = sum(counted)
    return enumerate(totals if np.ndim(totals) else ())
