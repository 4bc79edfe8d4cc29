"""Tests for gradient-boosted trees: shrinkage from the first tree and early stopping."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, avg, col, concat, lit, sqrt

from tillwise.operators import boosting
from tillwise.operators.boosting import BoostedTrees, best_tree_count, fit_boosted_trees
from tillwise.settings import BoostingSettings

EXAMPLE_SCHEMA = "features array<double>, label double"


def examples(frame, features, labels):
    return frame(
        EXAMPLE_SCHEMA, *zip(np.asarray(features, float).tolist(), labels)
    ).coalesce(1)


def compute_rmse(model, df):
    scored_df = model.predict(df, col("features"), "predicted")
    return scored_df.agg(sqrt(avg(F.pow(col("label") - col("predicted"), 2)))).first()[
        0
    ]


def compute_min_leaf_sizes(model, df, features):
    """Return each tree's minimum leaf size, computed from the leaf assignments of all rows."""
    padding = array_repeat(lit(0.0), model.ensemble.numFeatures - model.feature_count)
    vectors_df = df.select(array_to_vector(concat(features, padding)).alias("_vector"))
    leaves_df = model.ensemble.copy().setLeafCol("leaves").transform(vectors_df)
    leaf_ids = np.array(leaves_df.select(vector_to_array("leaves")).collect(), int)[
        :, 0
    ]
    trees = zip(leaf_ids.T, model.ensemble.trees)
    return [
        np.bincount(ids, minlength=(tree.numNodes + 1) // 2).min()
        for ids, tree in trees
    ]


def make_noisy_examples(frame, n_rows, seed):
    rng = np.random.default_rng(seed)
    features = rng.uniform(size=(n_rows, 4))
    return examples(
        frame, features, 4 * (features[:, 2] > 0.5) + rng.normal(size=n_rows)
    )


@pytest.mark.parametrize(
    "errors, best",
    [([], 0), ([2.0, 3.0], 1), ([3.0, 4.0, 2.0, 2.0], 3), ([1.0, 1 - 1e-15], 1)],
)
def test_best_tree_count_selects_fewest_trees_with_lowest_error(errors, best):
    assert best_tree_count(errors) == best


def test_every_tree_of_every_stage_takes_one_learning_rate_step(frame):
    step_df = examples(frame, [[0], [1]] * 50, [10.0, 30.0] * 50)
    settings = BoostingSettings(
        max_trees=7, patience=3, feature_share=1.0, min_gain=1e-9
    )
    model, report = fit_boosted_trees(step_df, step_df, settings)
    assert (model.intercept, report.baseline_rmse, report.trees) == (20.0, 10.0, 7)
    assert report.validation_curve == pytest.approx(
        [10 * 0.95**n_trees for n_trees in range(1, 8)]
    )


def test_early_stopping_keeps_trees_up_to_best_iteration(frame):
    train_df = make_noisy_examples(frame, 600, seed=0)
    validation_df = make_noisy_examples(frame, 300, seed=1)
    settings = BoostingSettings(learning_rate=0.4, max_depth=3, patience=4)
    model, report = fit_boosted_trees(train_df, validation_df, settings)

    assert (report.train_rows, report.validation_rows) == (600, 300)
    assert len(report.validation_curve) == report.trees + settings.patience
    assert model.ensemble.getNumTrees == report.trees
    assert report.validation_rmse == pytest.approx(
        min(report.validation_curve), rel=1e-9
    )
    assert report.validation_rmse < 0.55 * report.baseline_rmse
    assert compute_rmse(model, validation_df) == pytest.approx(report.validation_rmse)
    assert np.argmax(model.gains()) == 2


@pytest.mark.parametrize(
    "labels", [[3.0] * 60, [1.0, 2.0, 6.0]], ids=["constant", "too_few_rows"]
)
def test_predicts_mean_when_no_split_is_possible(frame, labels):
    df = examples(frame, [[n] for n in range(len(labels))], labels)
    model, report = fit_boosted_trees(df, df, BoostingSettings(patience=2))
    predictions = [
        row.value for row in model.predict(df, col("features"), "value").collect()
    ]
    assert predictions == pytest.approx([3.0] * len(labels))
    assert report.trees == 1


def test_unsplittable_trees_count_towards_patience_without_being_fitted(
    frame, monkeypatch
):
    fit_calls = []
    original_fit = boosting.GBTRegressor.fit
    monkeypatch.setattr(
        boosting.GBTRegressor,
        "fit",
        lambda *args: fit_calls.append(1) or original_fit(*args),
    )
    step_df = examples(frame, [[0], [1]] * 50, [10.0, 30.0] * 50)
    settings = BoostingSettings(
        learning_rate=0.5, patience=5, feature_share=1.0, min_gain=0.05
    )
    _, report = fit_boosted_trees(step_df, step_df, settings)
    assert report.validation_curve == pytest.approx([5, 2.5] + [1.25] * 6)
    assert (report.trees, len(fit_calls)) == (3, 1)


def test_rejects_empty_training_data(frame):
    with pytest.raises(ValueError, match="no rows to train on"):
        fit_boosted_trees(frame(EXAMPLE_SCHEMA), frame(EXAMPLE_SCHEMA))


@pytest.mark.parametrize("outlier", [0, 199], ids=["first", "last"])
def test_every_leaf_has_at_least_twenty_training_rows(frame, outlier):
    labels = [1000.0 if i == outlier else float(i % 7) for i in range(200)]
    df = examples(frame, [[i == outlier, i % 7] for i in range(200)], labels)
    model, report = fit_boosted_trees(
        df, df, BoostingSettings(max_trees=4, max_depth=3)
    )

    min_leaf_sizes = compute_min_leaf_sizes(model, df, col("features"))
    assert report.trees == 4 and min(min_leaf_sizes) >= 20
    assert model.smallest_leaves(df.sparkSession) == min_leaf_sizes


def test_checks_only_retained_trees_and_does_not_checkpoint_training_features(
    frame, monkeypatch
):
    checked_tree_counts = []
    checkpoint_row_counts = []
    original_smallest_leaves = BoostedTrees.smallest_leaves

    def spy_smallest_leaves(model, spark):
        checked_tree_counts.append(model.ensemble.getNumTrees)
        return original_smallest_leaves(model, spark)

    monkeypatch.setattr(BoostedTrees, "smallest_leaves", spy_smallest_leaves)
    monkeypatch.setattr(
        boosting,
        "checkpoint",
        lambda df: checkpoint_row_counts.append(df.count()) or df,
    )
    settings = BoostingSettings(learning_rate=0.4, max_depth=1, patience=6)
    model, report = fit_boosted_trees(
        make_noisy_examples(frame, 600, 0), make_noisy_examples(frame, 300, 1), settings
    )
    assert sum(checked_tree_counts) == report.trees == len(report.validation_curve) - 6
    assert checkpoint_row_counts == [report.validation_rows]
    assert model.ensemble.numFeatures == 4 + 3


def test_checkpointing_residuals_preserves_validation_curve(frame, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_REWRITE", 2)
    test_every_tree_of_every_stage_takes_one_learning_rate_step(frame)


def test_drops_stage_when_first_tree_does_not_split_on_marker_features(
    frame, monkeypatch
):
    monkeypatch.setattr(boosting, "_MARKER_MISS", 0.9)
    step_df = examples(frame, [[0] * 9, [1] * 9] * 50, [10.0, 30.0] * 50)
    settings = BoostingSettings(max_trees=3, feature_share=0.3, min_gain=1e-9)
    model, report = fit_boosted_trees(step_df, step_df, settings)
    assert model.ensemble.numFeatures == 9 + 1
    assert report.validation_curve == pytest.approx(
        [10 * 0.95**n_trees for n_trees in range(1, 4)]
    )
