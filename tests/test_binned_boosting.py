"""Test gradient boosting on binned blocks against reference histograms and MLlib trees."""

import re
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparison import rows_of, run_sql
from tests.test_boosting import (
    compute_min_leaf_sizes,
    examples,
    make_noisy_examples,
    compute_rmse,
)
from tillwise.functions import bins
from tillwise.operators import binned_boosting, demand_model
from tillwise.operators.boosting import fit_boosted_trees
from tillwise.operators.demand_features import DemandInputs, build_demand_features
from tillwise.operators.demand_model import DemandModel
from tillwise.plans.features_sql import DEMAND_TIME_SPLIT
from tillwise.settings import BoostingSettings, DemandSettings
from tillwise.sources.tables import RetailTables


def fit(train, validation, settings, partitions=2):
    flagged_train = train.withColumn("is_train", lit(True))
    combined = flagged_train.union(validation.withColumn("is_train", lit(False)))
    return binned_boosting.fit_binned_trees(
        combined.repartition(partitions), train, settings
    )


def test_feature_bundling_reduces_columns_and_preserves_histograms():
    rng = np.random.default_rng(0)
    base = rng.integers(60, size=(4, 30_000))
    labels = rng.integers(9, size=30_000) * 1.0
    columns = np.vstack([base, base // 7, base % 7, base > 30, base[:1] * 0]).astype(
        np.uint8
    )
    bundles = bins.to_bundles(columns)
    assert 1 < len(bundles) <= 4

    root_left = columns[0] <= 20
    child_left = columns[5] <= 3
    node_masks = {
        3: ~root_left,
        4: root_left & child_left,
        11: np.zeros_like(root_left),
    }
    splits = {1: (0, 20), 2: (5, 3), 5: (16, 0)}
    histograms = bins.node_histograms((bundles, labels), splits, list(node_masks), 64)
    for (counts, sums), mask in zip(histograms, node_masks.values(), strict=True):
        node_columns = columns[:, mask]
        np.testing.assert_array_equal(
            counts, [np.bincount(col, None, 64) for col in node_columns]
        )
        np.testing.assert_array_equal(
            sums, [np.bincount(col, labels[mask], 64) for col in node_columns]
        )


def test_frequent_value_does_not_collapse_bin_edges():
    edges = bins.bin_edges(np.array([0.0] * 900 + [*range(1, 101), np.nan]), 16)
    assert edges[0] == 0.5 and len(np.unique(edges)) == 15
    assert bins.bin_edges(np.array([3.0, 1.0, 3.0]), 16).tolist() == [2.0]


def test_binned_trees_match_mllib(frame, monkeypatch):
    monkeypatch.setattr(binned_boosting, "_TREES_PER_RESTART", 2)
    rng = np.random.default_rng(1)
    features = rng.integers(8, size=(900, 4))
    df = examples(
        frame, features, features[:, 0] * features[:, 1] + rng.normal(size=900)
    )
    settings = BoostingSettings(
        max_trees=4, max_depth=4, learning_rate=0.3, feature_share=1.0
    )
    model, report = fit(df, df, settings)
    expected_model, expected_report = fit_boosted_trees(df, df, settings)

    assert report.validation_curve == pytest.approx(
        expected_report.validation_curve, rel=1e-5
    )
    assert model.split_counts() == expected_model.split_counts()
    assert model.gains() == pytest.approx(expected_model.gains(), abs=1e-5)
    leaf_sizes = compute_min_leaf_sizes(model, df, F.col("features"))
    assert (
        model.smallest_leaves(df.sparkSession) == leaf_sizes and min(leaf_sizes) >= 20
    )


def test_root_is_scanned_once_and_deep_levels_scan_only_active_rows(frame, monkeypatch):
    rng = np.random.default_rng(2)
    features = rng.integers(16, size=(4000, 3))
    labels = (features[:, 0] == 15) * (300.0 + features[:, 1] * (features[:, 2] + 0.5))
    df = examples(frame, features, labels)
    sc = df.sparkSession.sparkContext
    root_rows_read = sc.accumulator(0)
    child_rows_read = sc.accumulator(0)
    node_histograms = bins.node_histograms

    def node_histograms_spy(block, splits, nodes, width):
        root_rows_read.add(0 if splits else len(block[1]))
        child_rows_read.add(len(block[1]) if splits else 0)
        return node_histograms(block, splits, nodes, width)

    monkeypatch.setattr(binned_boosting, "node_histograms", node_histograms_spy)
    settings = BoostingSettings(max_trees=3, max_depth=4, feature_share=1.0)
    model, report = fit(df, df, settings)
    assert [tree.depth for tree in model.ensemble.trees] == [4, 4, 4]
    assert root_rows_read.value == 4000 and child_rows_read.value < 3 * 1.25 * 4000
    expected = fit_boosted_trees(df, df, settings)[1].validation_curve
    assert report.validation_curve == pytest.approx(expected, rel=1e-5)


def test_trees_are_invariant_to_block_size_and_shuffle_aggregation(
    frame, session_settings, monkeypatch
):
    train = make_noisy_examples(frame, 900, seed=0)
    validation = make_noisy_examples(frame, 300, seed=1)
    settings = BoostingSettings(max_trees=3, max_depth=3, max_bins=300)
    model, _ = fit(train, validation, settings)

    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    for name, value in {
        "BLOCK_ROWS": 50,
        "_JOINED_ROWS": 200,
        "_UNSHUFFLED_HISTOGRAMS": 0,
    }.items():
        monkeypatch.setattr(binned_boosting, name, value)
    refit_model, _ = fit(train, validation, settings)
    assert refit_model.ensemble.toDebugString == model.ensemble.toDebugString


def test_early_stopping_respects_patience_regardless_of_partitioning(spark, frame):
    train = make_noisy_examples(frame, 600, seed=0)
    validation = make_noisy_examples(frame, 300, seed=1)
    settings = BoostingSettings(learning_rate=0.7, max_depth=2, patience=3)
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    model, report = fit(train, validation, settings)
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert (report.train_rows, report.validation_rows) == (600, 300)
    assert (
        len(report.validation_curve) == model.ensemble.getNumTrees + settings.patience
    )
    assert compute_rmse(model, validation) == pytest.approx(
        min(report.validation_curve), rel=1e-9
    )

    refit_model, _ = fit(train.orderBy("label"), validation, settings, partitions=7)
    assert refit_model.ensemble.toDebugString == model.ensemble.toDebugString


@pytest.mark.parametrize(
    "labels", [[3.0] * 60, [1.0, 2.0, 6.0]], ids=["constant", "too_few_rows"]
)
def test_model_predicts_mean_without_valid_splits(frame, labels):
    df = examples(frame, [[n] for n in range(len(labels))], labels)
    model, report = fit(df, df, BoostingSettings())
    assert set(rows_of(model.predict(df, F.col("features"), "value"), "value")) == {
        (3.0,)
    }
    assert (report.trees, len(report.validation_curve)) == (1, 51)


def test_large_panel_uses_binned_boosting_on_all_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(demand_model, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(demand_model, "_THRESHOLD_ROWS", 10)
    monkeypatch.delattr(demand_model, "fit_boosted_trees")
    inputs = DemandInputs.from_tables(RetailTables(spark, awkward_dir))
    settings = DemandSettings(boosting=BoostingSettings(max_trees=3, max_bins=6))
    model, report = DemandModel.fit(inputs, settings)
    model.save(str(tmp_path))

    scored = (
        DemandModel.load(spark, str(tmp_path))
        .predict(build_demand_features(inputs))
        .toPandas()
    )
    split = (
        run_sql(DEMAND_TIME_SPLIT, awkward_dir)
        .to_pandas()
        .merge(scored)
        .groupby("split")
    )
    train = split.get_group("train")
    validation = split.get_group("validation")
    errors = validation["daily_qty"] - validation["predicted_qty"]
    assert (report.train_rows, report.validation_rows) == (len(train), len(validation))
    assert model.trees.intercept == pytest.approx(train["daily_qty"].mean())
    assert report.validation_rmse == pytest.approx((errors**2).mean() ** 0.5, rel=1e-9)
    assert sum(model.trees.split_counts()) > 0


def test_split_on_first_bundle_feature_skips_decoding():
    columns = (
        np.random.default_rng(3)
        .integers([[60], [9], [4]], size=(3, 5000))
        .astype(np.uint8)
    )
    block = (bins.to_bundles(columns), np.zeros(5000))
    decoded = {}
    (left_mask,) = bins._route_rows_to_nodes(block, {1: (0, 20)}, [2], decoded)
    np.testing.assert_array_equal(left_mask, columns[0] <= 20)
    assert not decoded


@pytest.mark.parametrize(
    "scale", [1, 2**50], ids=["beside_the_count", "too_large_for_that"]
)
def test_signed_integer_labels_are_summed_exactly(scale):
    rng = np.random.default_rng(4)
    columns = rng.integers(8, size=(2, 4096)).astype(np.uint8)
    labels = rng.integers(-9, 5, size=4096)
    serializer = binned_boosting._CompressedBlockSerializer()
    block = serializer.loads(
        serializer.dumps((bins.to_bundles(columns), labels * scale))
    )
    ((counts, sums),) = bins.node_histograms(block, {}, [bins.ROOT], 8)
    np.testing.assert_array_equal(counts, [np.bincount(col) for col in columns])
    np.testing.assert_array_equal(
        sums, [np.bincount(col, labels) * scale for col in columns]
    )

    empty_block = serializer.loads(
        serializer.dumps(bins.keep_nodes(block, {1: (0, 7)}, [3]))
    )
    assert not bins.node_histograms(empty_block, {}, [bins.ROOT], 8).any()


def test_unsorted_features_match_sorted_features(spark, awkward_dir):
    inputs = DemandInputs.from_tables(RetailTables(spark, awkward_dir))
    unsorted = build_demand_features(inputs, any_order=True)
    expected = build_demand_features(inputs)
    assert unsorted.dtypes == expected.dtypes and rows_of(unsorted) == rows_of(expected)


def test_binning_avoids_sort_and_shuffle_and_stays_under_jit_limit(
    spark, awkward_dir, monkeypatch, capsys
):
    def capture_plan(blocks):
        blocks.collect()
        blocks.explain("codegen")
        raise InterruptedError(blocks._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(demand_model, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(binned_boosting, "checkpoint", capture_plan)
    with pytest.raises(InterruptedError) as exc_info:
        DemandModel.fit(DemandInputs.from_tables(RetailTables(spark, awkward_dir)))
    after_explode, _ = str(exc_info.value).split("Generate posexplode", 1)
    assert "Sort" not in after_explode and "Exchange" not in after_explode
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_mllib_conversion_overlaps_with_growing_next_tree(frame, monkeypatch):
    grow_tree = binned_boosting._grow_tree
    to_mllib = binned_boosting._to_mllib
    conversion_started = threading.Event()
    wait_results = []

    def grow_tree_spy(*args):
        wait_results.append(conversion_started.wait(20 if wait_results else 0))
        return grow_tree(*args)

    def to_mllib_spy(*args):
        conversion_started.set()
        return to_mllib(*args)

    monkeypatch.setattr(binned_boosting, "_grow_tree", grow_tree_spy)
    monkeypatch.setattr(binned_boosting, "_to_mllib", to_mllib_spy)
    df = make_noisy_examples(frame, 300, seed=0)
    fit(df, df, BoostingSettings(max_trees=2, max_depth=1))
    assert wait_results == [False, True]


def test_no_op_trees_skip_validation_pass(frame, monkeypatch):
    df = examples(frame, [[n] for n in range(60)], [3.0] * 60)
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    error_curve = binned_boosting._error_curve

    def error_curve_spy(trees, block):
        rows_read.add(len(block[1]))
        return error_curve(trees, block)

    monkeypatch.setattr(binned_boosting, "_error_curve", error_curve_spy)
    _, report = fit(df, df.withColumn("label", lit(5.0)), BoostingSettings())
    assert report.validation_curve == [2.0] * 51 and rows_read.value == 60
