"""A global gradient-boosted tree model of daily demand across all products and stores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tillwise.operators.binned_boosting import fit_binned_trees
from tillwise.operators.boosting import BoostedTrees, BoostingReport, fit_boosted_trees
from tillwise.operators.demand_features import DemandInputs, build_demand_features
from tillwise.operators.encoding import CategoryCodes, feature_names
from tillwise.operators.panel import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    TARGET,
    add_master_attributes,
    get_product_store_pairs,
    spread_series,
)
from tillwise.operators.time_split import TimeSplit, plan_time_split
from tillwise.settings import DemandSettings
from tillwise.sources.files import child_path, exists, read_json, write_json
from tillwise.workspace import (
    checkpoint,
    create_local_dataframe,
    run_concurrently,
    compute_training_partition_count,
    compute_core_aligned_partition_count,
)

PREDICTION = "predicted_qty"
# MLlib uses hundreds of bytes per row and scans every feature of every row at each tree level.
MAX_MLLIB_ROWS = 2_000_000

# Sentinel for nulls, which MLlib trees reject. Prices, margins and sizes are never negative.
_MISSING_NUMBER = -1.0
# Training scans the rows hundreds of times, so task overhead would dominate with small partitions.
_PARTITION_ROWS = (20_000, 2_000_000)
_BINNING_PARTITION_ROWS = 550_000
# Approximate numbers of rows and series sampled to compute candidate split thresholds.
_THRESHOLD_ROWS, _THRESHOLD_SERIES = 20_000, 2_000


@dataclass(frozen=True)
class DemandModel:
    """Fitted trees and their feature configuration: lags, windows, feature order and codes.

    ``parameters`` records the settings used for training.
    """

    lags: tuple[int, ...]
    windows: tuple[int, ...]
    feature_names: Sequence[str]
    codes: CategoryCodes
    trees: BoostedTrees
    parameters: Mapping[str, Any]

    @classmethod
    def fit(
        cls, inputs: DemandInputs, settings: DemandSettings = DemandSettings()
    ) -> tuple[DemandModel, BoostingReport]:
        """Fit on data before the test period, holding out its latest rows for early stopping.

        Features are built directly in the training partitions and materialised once, in binned form
        above `MAX_MLLIB_ROWS`. Raises `InsufficientHistoryError` if no training rows remain.
        """
        # Each product-store pair has a row per day, so pairs and rows have the same categories.
        master_tables = inputs.products, inputs.stores
        pairs_df = checkpoint(
            add_master_attributes(get_product_store_pairs(inputs.sales), *master_tables)
        )
        plan_split = partial(plan_time_split, pairs_df, inputs.span, settings)
        fit_codes = partial(CategoryCodes.fit, pairs_df)
        split, codes = run_concurrently(pairs_df.sparkSession, [plan_split, fit_codes])

        fit_inputs = replace(inputs, span=inputs.span.drop_last(settings.test_days))
        fit_trees = (
            _fit_on_bins if split.fitting_rows > MAX_MLLIB_ROWS else _fit_in_mllib
        )
        names, trees, report = fit_trees(fit_inputs, settings, split, codes)
        return (
            cls(settings.lags, settings.windows, names, codes, trees, asdict(settings)),
            report,
        )

    def latest_features(self, inputs: DemandInputs) -> DataFrame:
        """Build this model's features for each product-store pair on the latest sales date."""
        return build_demand_features(
            inputs, DemandSettings(self.lags, self.windows), last_days=1
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_qty`` to feature rows. It is not clipped and may be negative."""
        return self.predict_coded(self.codes.apply(df))

    def predict_coded(self, encoded_df: DataFrame) -> DataFrame:
        """Like `predict`, but for rows already encoded with ``codes.apply``."""
        features = self.codes.feature_array(self.feature_names, _MISSING_NUMBER)
        return self.trees.predict(encoded_df, features, PREDICTION).drop(
            *self.codes.code_columns
        )

    def feature_importance(
        self, importance_type: str = "splits", top_n: int = 20
    ) -> DataFrame:
        """Return the top features by ``splits`` or ``gain``, with their percentage of the total."""
        importance_types = {
            "splits": (self.trees.split_counts, "bigint"),
            "gain": (self.trees.gains, "double"),
        }
        compute_importance, value_type = importance_types[importance_type]
        values = compute_importance()
        total = sum(values) or 1
        ranked = sorted(
            zip(self.feature_names, values), key=lambda item: (-item[1], item[0])
        )
        return create_local_dataframe(
            self.codes.table.sparkSession,
            [(name, value, 100 * value / total) for name, value in ranked[:top_n]],
            f"feature string, importance {value_type}, importance_pct double",
        )

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        self.trees.ensemble.save(child_path(folder, "trees"))
        self.codes.table.write.parquet(child_path(folder, "category_codes"))
        metadata = {
            "lags": self.lags,
            "windows": self.windows,
            "features": list(self.feature_names),
            "categorical": list(self.codes.attributes),
            "intercept": self.trees.intercept,
            "parameters": self.parameters,
        }
        write_json(self.codes.table.sparkSession, folder, "model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DemandModel:
        """Load a saved model. Raises `FileNotFoundError` if ``folder`` does not contain one."""
        if not exists(spark, child_path(folder, "model.json")):
            raise FileNotFoundError(f"There is no saved demand model in {folder}")
        metadata = read_json(spark, folder, "model.json")
        names = metadata["features"]
        codes_df = spark.read.parquet(child_path(folder, "category_codes"))
        ensemble = GBTRegressionModel.load(child_path(folder, "trees"))
        trees = BoostedTrees(metadata["intercept"], len(names), ensemble)
        codes = CategoryCodes(metadata["categorical"], codes_df)
        lags = tuple(metadata["lags"])
        windows = tuple(metadata["windows"])
        return cls(lags, windows, names, codes, trees, metadata.get("parameters", {}))


def _fit_in_mllib(
    inputs: DemandInputs,
    settings: DemandSettings,
    split: TimeSplit,
    codes: CategoryCodes,
) -> tuple[list[str], BoostedTrees, BoostingReport]:
    """Fit the trees with MLlib.

    The result depends on partitioning and row order, so both are derived from the data alone.
    """
    partitions = compute_training_partition_count(split.fitting_rows, *_PARTITION_ROWS)
    features_df = build_demand_features(inputs, settings, partitions=partitions)
    names = feature_names(features_df)
    sorted_df = spread_series(
        codes.apply(features_df), partitions
    ).sortWithinPartitions(SERIES_DAY_KEYS)
    examples_df = checkpoint(
        sorted_df.select(*SERIES_KEYS, *_example_columns(names, split, codes))
    )
    train_df = examples_df.filter("is_train")
    validation_df = examples_df.filter("NOT is_train")
    return names, *fit_boosted_trees(train_df, validation_df, settings.boosting)


def _fit_on_bins(
    inputs: DemandInputs,
    settings: DemandSettings,
    split: TimeSplit,
    codes: CategoryCodes,
) -> tuple[list[str], BoostedTrees, BoostingReport]:
    """Fit the trees on binned features.

    Thresholds are computed from a sample first, so rows can be binned as their features are built.
    """
    spark = inputs.sales.sparkSession
    num_rows = split.fitting_rows

    def sample_one_in(n: float, keys: Sequence[str]) -> Column:
        return xxhash64(lit(settings.boosting.seed), *keys) % max(int(n), 1) == 0

    sample_size = max(_THRESHOLD_ROWS, settings.boosting.max_bins**2)
    subset_size = min(
        max(_THRESHOLD_SERIES * split.fitting_days.days, sample_size), num_rows
    )
    in_subset = sample_one_in(num_rows / subset_size, SERIES_KEYS)
    subset_inputs = replace(
        inputs,
        sales=inputs.sales.filter(in_subset),
        batches=inputs.batches.filter(in_subset),
    )
    partitions = compute_core_aligned_partition_count(
        spark, num_rows, _BINNING_PARTITION_ROWS
    )
    features_df = build_demand_features(
        inputs, settings, partitions=partitions, codes=codes, any_order=True
    )
    subset_df = build_demand_features(
        subset_inputs, settings, codes=codes, any_order=True
    )
    sampled_features_df = subset_df.filter(
        sample_one_in(subset_size / sample_size, SERIES_DAY_KEYS)
    )
    names = feature_names(features_df.drop(*codes.code_columns))
    columns = _example_columns(names, split, codes)
    examples_df = features_df.select(*columns)
    sample_df = sampled_features_df.select(*columns)
    return names, *fit_binned_trees(
        examples_df, sample_df.filter("is_train"), settings.boosting
    )


def _example_columns(
    names: Sequence[str], split: TimeSplit, codes: CategoryCodes
) -> list[Column]:
    return [
        codes.feature_array(names, _MISSING_NUMBER).alias("features"),
        col(TARGET).cast("double").alias("label"),
        (split.label() == "train").alias("is_train"),
    ]
