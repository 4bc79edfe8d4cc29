"""Gradient-boosted regression trees on MLlib, with shrinkage on every tree and early stopping.

``GBTRegressor`` fits the trees, but two of its behaviours reduce accuracy on noisy demand: it stops
at the first tree that does not improve the validation error, and it gives its first tree full
weight regardless of the learning rate, which overfits so much that no later tree improves on it.

Trees are therefore fitted in stages, each on the residuals of the previous ones, until the early
stopping patience is exhausted. To keep each stage's full-weight first tree from fitting the data,
we add a few dummy rows with very large labels, identified by marker features. Separating them takes
the full depth of that tree, so it puts all real rows in one leaf and is discarded. It fits the
dummy rows exactly and their weight is negligible, so the remaining trees fit the real rows.

MLlib still counts dummy rows towards the minimum leaf size. It also records each leaf's weight,
which equals its number of real rows, so the retained trees can be validated without scanning the
data. The first tree with an undersized leaf is refitted without dummy rows, and training resumes
from there.
"""

from __future__ import annotations

import logging
import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, avg, col, concat, lit, var_pop

from tillwise.settings import BoostingSettings
from tillwise.sources.files import child_path
from tillwise.workspace import checkpoint, make_unique_path, scratch

logger = logging.getLogger(__name__)

# MLlib fits each tree to the gradient of the squared error, which is twice the residual.
_GRADIENT_SCALE = 2
# A relative drop in the validation error below this is rounding noise, not an improvement.
_NOISE_TOLERANCE = 1e-9
_DUMMY_ROW_WEIGHT = 2.0**-30
_TREES_PER_CHECKPOINT = 18
# Below this many trees, computing residuals on read is cheaper than checkpointing them.
_TREES_PER_REWRITE = 100
# Acceptable probability that a node's random feature subset contains no marker feature.
_MARKER_MISS = 0.01


@dataclass(frozen=True)
class BoostedTrees:
    """A model that predicts ``intercept`` plus the weighted sum of the ensemble's trees."""

    intercept: float
    feature_count: int
    ensemble: GBTRegressionModel

    def predict(self, df: DataFrame, features: Column, name: str) -> DataFrame:
        """Add predictions as column ``name``. ``features`` must be an array of non-null doubles."""
        vector = _to_vector(features, self.ensemble.numFeatures - self.feature_count)
        scored_df = self.ensemble.transform(df.withColumn("_vector", vector))
        return scored_df.withColumn(name, col("_trees") + self.intercept).drop(
            "_vector", "_trees"
        )

    def smallest_leaves(self, spark: SparkSession) -> list[int]:
        """Return the training row count of each tree's smallest leaf, from the model's node data."""
        with scratch(spark):
            self.ensemble.save(model_path := make_unique_path(spark, "trees"))
            nodes_df = spark.read.parquet(child_path(model_path, "data"))
            leaves_by_tree = nodes_df.filter("nodeData.leftChild < 0").groupBy("treeID")
            min_weights = leaves_by_tree.agg(
                F.min(col("nodeData.impurityStats")[0])
            ).collect()
        return [round(weight) for _, weight in sorted(min_weights)]

    def split_counts(self) -> list[int]:
        """Return the number of splits on each feature."""
        counts = Counter(_get_split_features(self.ensemble))
        return [counts[index] for index in range(self.feature_count)]

    def gains(self) -> list[float]:
        """Return each feature's share of the variance reduction, averaged over the trees."""
        return self.ensemble.featureImportances.toArray()[: self.feature_count].tolist()


@dataclass(frozen=True)
class BoostingReport:
    """Training metrics. ``validation_curve`` holds the RMSE after each tree, retained or not."""

    train_rows: int
    validation_rows: int
    trees: int
    baseline_rmse: float
    validation_curve: Sequence[float]

    @property
    def validation_rmse(self) -> float:
        return self.validation_curve[self.trees - 1]


def best_tree_count(errors: Sequence[float]) -> int:
    """Return the smallest tree count that minimises the error, or 0 if ``errors`` is empty."""
    best_count, min_error = 0, math.inf
    for count, error in enumerate(errors, start=1):
        if error < min_error * (1 - _NOISE_TOLERANCE):
            best_count, min_error = count, error
    return best_count


def fit_boosted_trees(
    train_df: DataFrame,
    validation_df: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
) -> tuple[BoostedTrees, BoostingReport]:
    """Fit ``label`` from ``features`` (non-null doubles) and keep the best number of trees.

    ``train_df`` is scanned many times and should be materialised. MLlib samples split candidates by
    row position, so the trees depend on partitioning and row order but are otherwise deterministic.
    """
    grower = _TreeGrower(train_df, settings)
    holdout_df = checkpoint(grower.examples(validation_df, col("label") - grower.mean))
    validation_rows, baseline_mse = holdout_df.agg(
        F.count("*"), avg(F.pow("label", 2))
    ).first()
    if not validation_rows:
        raise ValueError("There are no rows to validate on.")

    errors, best_count = [], 0
    while remaining := min(best_count + settings.patience, settings.max_trees) - len(
        errors
    ):
        grower.grow(remaining)
        errors = grower.errors_on(holdout_df)
        if grower.regrow_unsound(best_tree_count(errors)):
            errors = grower.errors_on(holdout_df)
        best_count = best_tree_count(errors)
        logger.info(
            "%d trees grown, lowest validation RMSE %.4f",
            len(errors),
            errors[best_count - 1],
        )

    report = BoostingReport(
        grower.rows, validation_rows, best_count, math.sqrt(baseline_mse), errors
    )
    return grower.model(best_count), report


class _TreeGrower:
    """Boosts from the mean label with shrinkage on every tree, using one MLlib fit per stage."""

    def __init__(self, train_df: DataFrame, settings: BoostingSettings) -> None:
        self._spark = train_df.sparkSession
        self._settings = settings
        if (first_row := train_df.first()) is None:
            raise ValueError("There are no rows to train on.")
        self._features = len(first_row.features)
        feature_means = (
            F.round(avg(col("features")[i])) for i in range(self._features)
        )
        self.rows, self.mean, self._variance, self._middle = train_df.agg(
            F.count("*"), avg("label"), var_pop("label"), array(*feature_means)
        ).first()
        miss_probability = max(1 - settings.feature_share, _MARKER_MISS)
        self._width = self._features + math.ceil(
            math.log(_MARKER_MISS, miss_probability)
        )
        self._step = settings.learning_rate / _GRADIENT_SCALE
        self._trees: list[DecisionTreeRegressionModel] = []
        # Training rows labelled with their residuals after the first ``_applied`` trees.
        self._residuals = self.examples(train_df, col("label") - self.mean)
        self._applied = self._sound = 0
        self._stage_limit = settings.max_trees

    def model(self, trees: int | None = None, start: int = 0) -> BoostedTrees:
        """Build a model from the trees in the slice ``[start:trees]`` (all trees by default)."""
        ensemble = combine_trees(
            self._spark, self._trees[start:trees], self._step, self._width
        )
        return BoostedTrees(self.mean, self._features, ensemble)

    def errors_on(self, df: DataFrame) -> list[float]:
        """Return the RMSE on ``df`` after each tree."""
        return [
            *map(math.sqrt, self.model().ensemble.evaluateEachIteration(df, "squared"))
        ]

    def grow(self, count: int) -> None:
        """Fit between one and ``count`` additional trees to the current residuals."""
        # A depth-0 tree leaves the residuals unchanged. If the full feature set yields no split,
        # no subset can either, so every subsequent tree would be the same single node.
        if self._trees and not self._trees[-1].depth:
            if not (
                stump := self._fit_one_tree(maxDepth=1, featureSubsetStrategy="all")
            ).depth:
                self._trees += [stump] * count
                return
        count = min(count, self._stage_limit)
        self._trees += (count > 1 and self._fit_stage(count)) or [self._fit_one_tree()]
        # Ramp the stage size back up by doubling, which bounds the number of discarded trees.
        self._stage_limit *= 2

    def regrow_unsound(self, kept: int) -> bool:
        """Check the first ``kept`` trees for undersized leaves and return whether one was found.

        The first invalid tree is refitted and all later trees are discarded.
        """
        start = self._sound
        min_size = min(self._settings.min_leaf_rows, self.rows)
        sizes = (
            self.model(kept, start).smallest_leaves(self._spark) if kept > start else []
        )
        num_valid = next(
            (i for i, size in enumerate(sizes) if size < min_size), len(sizes)
        )
        if needs_refit := num_valid < len(sizes):
            del self._trees[start + num_valid :]
            self._trees.append(self._fit_one_tree())
            self._stage_limit = 2 * (num_valid + 1)
        self._sound += num_valid + needs_refit
        return needs_refit

    def examples(
        self, df: DataFrame, label: Column, marker: Column | float = 0.0
    ) -> DataFrame:
        """Convert rows to MLlib's ``(features, label)`` schema. Real rows use marker 0."""
        vector = _to_vector(col("features"), self._width - self._features, marker)
        return df.select(vector.alias("features"), label.alias("label"))

    def _current_residuals(self) -> DataFrame:
        """Return the residuals after all trees. Checkpoints only ever include validated trees."""
        if (num_valid := self._sound) >= self._applied + _TREES_PER_REWRITE:
            self._residuals, self._applied = (
                checkpoint(self._residuals_after(num_valid)),
                num_valid,
            )
        return self._residuals_after(len(self._trees))

    def _residuals_after(self, trees: int) -> DataFrame:
        if trees == self._applied:
            return self._residuals
        pending = self.model(trees, self._applied).ensemble.setFeaturesCol("features")
        return pending.transform(self._residuals).selectExpr(
            "features", "label - _trees AS label"
        )

    def _parameters(self) -> dict:
        settings = self._settings
        return {
            "maxDepth": settings.max_depth,
            "minInstancesPerNode": min(settings.min_leaf_rows, self.rows),
            "minInfoGain": settings.min_gain * self._variance * _GRADIENT_SCALE**2,
            "featureSubsetStrategy": str(float(settings.feature_share)),
            "maxBins": settings.max_bins,
            "seed": settings.seed + len(self._trees),
        }

    def _fit_stage(self, count: int) -> list[DecisionTreeRegressionModel]:
        """Fit ``count`` trees, after an initial full-weight tree that is discarded.

        Returns an empty list in the rare case that the initial tree misses the markers at any level.
        """
        dummy_df = self._decoys().withColumn("weight", lit(_DUMMY_ROW_WEIGHT))
        train_df = (
            self._current_residuals().withColumn("weight", lit(1.0)).union(dummy_df)
        )
        gbt = GBTRegressor(maxIter=1 + count, stepSize=self._step, **self._parameters())
        gbt.setWeightCol("weight").setCheckpointInterval(_TREES_PER_CHECKPOINT)
        first, *rest = gbt.fit(
            train_df.withMetadata("features", self._marker_kinds())
        ).trees
        marker_splits = sum(
            feature >= self._features for feature in _get_split_features(first)
        )
        return (
            rest
            if marker_splits == first.numNodes // 2 == self._settings.max_depth
            else []
        )

    def _fit_one_tree(self, **overrides: int | str) -> DecisionTreeRegressionModel:
        """Fit a single-tree forest on all rows, as a plain decision tree cannot sample features."""
        train_df = self._current_residuals().withColumn(
            "label", _GRADIENT_SCALE * col("label")
        )
        forest = RandomForestRegressor(
            numTrees=1, bootstrap=False, **self._parameters() | overrides
        )
        return forest.fit(train_df).trees[0]

    def _decoys(self) -> DataFrame:
        """Build ``min_leaf_rows`` dummy rows per tree level, with exponentially larger labels."""
        depth = self._settings.max_depth
        dummy_df = self._spark.range(
            depth * self._settings.min_leaf_rows, numPartitions=1
        )
        level = col("id") % depth + 1.0
        label = math.sqrt((self._variance * self.rows + 1) / _DUMMY_ROW_WEIGHT) * F.pow(
            8.0, level
        )
        return self.examples(
            dummy_df.withColumn("features", lit(self._middle)), label, level
        )

    def _marker_kinds(self) -> dict:
        """Return ML attribute metadata declaring the marker features categorical.

        Thresholds for numeric features come from a sample, which would miss the dummy rows.
        """
        levels = self._settings.max_depth + 1
        marker_attrs = [
            {"idx": i, "num_vals": levels} for i in range(self._features, self._width)
        ]
        return {
            "ml_attr": {"num_attrs": self._width, "attrs": {"nominal": marker_attrs}}
        }


def _get_split_features(
    model: GBTRegressionModel | DecisionTreeRegressionModel,
) -> list[int]:
    return [*map(int, re.findall(r"If \(feature (\d+) ", model.toDebugString))]


def _to_vector(
    features: Column, num_markers: int, marker: Column | float = 0.0
) -> Column:
    return array_to_vector(concat(features, array_repeat(lit(marker), num_markers)))


def combine_trees(
    spark: SparkSession,
    trees: Sequence[DecisionTreeRegressionModel],
    weight: float,
    width: int,
) -> GBTRegressionModel:
    """Combine fitted trees into one model via the JVM constructor, which PySpark doesn't expose."""
    gateway = spark.sparkContext._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for index, tree in enumerate(trees):
        java_trees[index], weights[index] = tree._java_obj, weight
    model = GBTRegressionModel(
        regression.GBTRegressionModel("trees", java_trees, weights, width)
    )
    return model.setFeaturesCol("_vector").setPredictionCol("_trees")
