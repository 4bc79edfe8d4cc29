"""Tests for the trained demand model, evaluated on held-out dates."""

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from tests.comparison import assert_matches_sql, assert_same_table, rows_of, run_sql
from tests.sample_tables import make_edge_case_tables, write_tables
from tests.test_boosting import compute_min_leaf_sizes
from tillwise.operators import demand_model
from tillwise.operators.demand_features import DemandInputs, build_demand_features
from tillwise.operators.demand_model import DemandModel
from tillwise.operators.panel import get_product_store_pairs
from tillwise.operators.time_split import plan_time_split
from tillwise.plans import forecasting
from tillwise.plans.demand_study import DemandExperiment
from tillwise.plans.features_sql import DEMAND_TIME_SPLIT
from tillwise.plans.forecasting_sql import BASELINE_FORECAST_METRICS
from tillwise.plans.shared_sql import DEMAND_PANEL
from tillwise.settings import BoostingSettings, DemandSettings
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables

pytestmark = pytest.mark.slow
PRODUCT_STORE_KEY = ["product_id", "store_id"]

FORECAST_KEY_SCHEMA = "product_id string, store_id string, forecast_date date"
SCHEMA_BY_QUERY = {
    forecasting.demand_test_residuals: (
        "product_id string, store_id string, date date, actual_qty bigint, predicted_qty double, "
        "residual double"
    ),
    forecasting.demand_model_metrics: (
        "test_rows bigint, rmse double, mae double, mape double, wmape double, r2 double, "
        "baseline_rmse double"
    ),
    forecasting.demand_feature_importance: (
        "feature string, importance bigint, importance_pct double"
    ),
    forecasting.demand_residual_histogram: (
        "bin int, lower_edge double, upper_edge double, row_count bigint"
    ),
    forecasting.top_product_trends: (
        "product_id string, date date, product_rank int, actual_qty bigint, predicted_qty double, "
        "actual_mean_7 double, predicted_mean_7 double"
    ),
    forecasting.demand_forecast_job: f"{FORECAST_KEY_SCHEMA}, predicted_qty double, high_demand_flag int",
    forecasting.demand_forecast_planned_promotions: (
        f"{FORECAST_KEY_SCHEMA}, is_on_promo int, promo_discount int, days_until_nearest_expiry int, "
        "predicted_qty double, high_demand_flag int"
    ),
    forecasting.demand_forecast_recursive: (
        f"{FORECAST_KEY_SCHEMA}, horizon_day int, lag_1 double, lag_14 double, rolling_mean_7 double, "
        "predicted_qty double"
    ),
    forecasting.demand_forecast_backtest: (
        f"{FORECAST_KEY_SCHEMA}, horizon_day int, actual_qty bigint, predicted_qty double, error double"
    ),
}


@pytest.fixture(scope="module")
def study(spark, medium_dir):
    return DemandExperiment.fit(RetailTables(spark, medium_dir))


@pytest.fixture
def already_trained(study, monkeypatch):
    """Patch the fit methods so queries reuse the module-scoped model instead of retraining."""
    monkeypatch.setattr(DemandExperiment, "fit", lambda *args: study)
    monkeypatch.setattr(DemandModel, "fit", lambda *args: (study.model, study.report))


def test_training_uses_time_split_and_stops_after_fifty_rounds_without_improvement(
    study, medium_dir
):
    qty_by_split = (
        run_sql(DEMAND_TIME_SPLIT, medium_dir).to_pandas().groupby("split")["daily_qty"]
    )
    train = qty_by_split.get_group("train")
    validation = qty_by_split.get_group("validation")
    summary = study.training_summary().first()
    assert summary[:3] == (len(train), len(validation), 47)
    assert summary.baseline_rmse == pytest.approx(
        ((validation - train.mean()) ** 2).mean() ** 0.5
    )
    assert summary.validation_rmse < summary.baseline_rmse
    assert study.earlier_mean() == pytest.approx(np.mean([*train, *validation]))

    curve = rows_of(study.validation_curve())
    assert [is_retained for _, _, is_retained in curve] == [1] * summary.trees + [
        0
    ] * 50
    assert max(tree.depth for tree in study.model.trees.ensemble.trees) <= 7


def test_residuals_cover_exactly_the_test_rows(study, medium_dir):
    expected_sql = (
        "SELECT product_id, store_id, date, daily_qty AS actual_qty "
        f"FROM ({DEMAND_TIME_SPLIT}) WHERE split = 'test'"
    )
    assert_matches_sql(
        study.residuals.drop("predicted_qty", "residual"), expected_sql, medium_dir
    )
    counts, _ = np.histogram(study.residuals.toPandas()["residual"], 60)
    assert [row[-1] for row in rows_of(study.residual_histogram())] == counts.tolist()


def test_model_outperforms_mean_and_naive_baselines(study, medium_dir):
    metrics = study.metrics().first()
    naive_rmses = run_sql(BASELINE_FORECAST_METRICS, medium_dir)["rmse"].to_pylist()
    assert metrics.mae <= metrics.rmse < min(metrics.baseline_rmse, *naive_rmses)


def test_feature_importance_counts_splits_across_all_features(study):
    importances = study.model.feature_importance(top_n=47).collect()
    assert sum(row.importance_pct for row in importances) == pytest.approx(100)
    assert [row.importance for row in importances] == sorted(
        (row.importance for row in importances), reverse=True
    )
    assert study.model.feature_importance().collect() == importances[:20]
    assert (
        study.model.feature_importance("gain")
        .first()
        .feature.startswith("rolling_mean")
    )


def test_top_product_predictions_approximate_actual_total(study):
    trends = study.top_product_trends().toPandas()
    assert trends.groupby("product_rank").size().to_dict() == dict.fromkeys(
        range(1, 6), 60
    )
    assert 1 / 1.5 < trends["predicted_qty"].sum() / trends["actual_qty"].sum() < 1.5


@pytest.mark.parametrize("kind", ["forecast", "planned_forecast", "recursive_forecast"])
def test_forecasts_follow_recent_demand(study, medium_dir, kind):
    recent_sql = f"FROM ({DEMAND_PANEL}) QUALIFY date > max(date) OVER () - 28"
    recent_means = (
        run_sql(recent_sql, medium_dir)
        .to_pandas()
        .groupby(PRODUCT_STORE_KEY)["daily_qty"]
        .mean()
    )
    forecast = getattr(study, kind)().toPandas()
    by_series = forecast.groupby(PRODUCT_STORE_KEY)

    horizon = study.inputs.span.following(14)
    assert (forecast["forecast_date"].min(), forecast["forecast_date"].max()) == (
        horizon.first,
        horizon.last,
    )
    assert (
        by_series["forecast_date"].nunique().sum()
        == len(forecast)
        == 14 * len(recent_means)
    )
    assert (forecast["predicted_qty"] >= 0).all()
    assert by_series["predicted_qty"].mean().corr(recent_means) > 0.6
    assert 1 / 1.5 < forecast["predicted_qty"].mean() / recent_means.mean() < 1.5


def test_backtest_outperforms_mean_baseline(study):
    backtest = study.backtest().toPandas()
    mean = study.earlier_mean()
    assert set(backtest["horizon_day"]) == set(range(1, 15))
    assert (backtest["error"] ** 2).mean() < (
        (backtest["actual_qty"] - mean) ** 2
    ).mean()


@pytest.mark.usefixtures("already_trained")
@pytest.mark.parametrize("query", SCHEMA_BY_QUERY)
def test_model_queries_return_expected_schema(spark, medium_dir, query):
    result_df = query(spark, medium_dir)
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes)
        == SCHEMA_BY_QUERY[query]
    )
    assert result_df.dropna().count() == result_df.count() > 0


@pytest.mark.usefixtures("already_trained")
def test_reloaded_model_returns_same_predictions(spark, study, medium_dir, tmp_path):
    forecasting.train_demand_model(spark, medium_dir, str(tmp_path))
    model_dir = Outputs(spark, str(tmp_path)).latest_model_folder("demand_forecast")
    reloaded = DemandModel.load(spark, model_dir)
    snapshot_df = study.rows_of("last")
    assert rows_of(reloaded.predict(snapshot_df)) == rows_of(
        study.model.predict(snapshot_df)
    )


@pytest.mark.parametrize(
    "query, own",
    [
        (forecasting.demand_model_metrics, DemandExperiment.metrics),
        (forecasting.demand_forecast_backtest, DemandExperiment.backtest),
        (
            forecasting.demand_feature_importance,
            lambda study: study.model.feature_importance(),
        ),
    ],
    ids=["metrics", "backtest", "importance"],
)
def test_queries_accept_saved_model(
    spark, study, medium_dir, tmp_path, monkeypatch, query, own
):
    study.model.save(str(tmp_path))
    monkeypatch.delattr(DemandModel, "fit")
    assert_same_table(
        query(spark, medium_dir, str(tmp_path)).toArrow(), own(study).toArrow()
    )


def test_backtest_is_independent_of_post_cutoff_sales_and_row_order(
    spark, awkward_dir, tmp_path
):
    settings = DemandSettings(boosting=BoostingSettings(max_trees=4))
    original = DemandExperiment.fit(RetailTables(spark, awkward_dir), settings)

    tables = make_edge_case_tables()
    tables["sales_transactions"] = [
        (*row[:4], 77, *row[5:]) if row[1].date() > original.cutoff else row
        for row in reversed(tables["sales_transactions"])
    ]
    altered = DemandExperiment.fit(
        RetailTables(spark, write_tables(tmp_path, tables)), settings
    )

    columns = [*PRODUCT_STORE_KEY, "forecast_date", "predicted_qty"]
    assert rows_of(altered.backtest(), *columns) == rows_of(
        original.backtest(), *columns
    )


def test_snapshot_read_uses_partition_pruning(study):
    plan = study.rows_of("last")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period" in plan
    assert rows_of(study.rows_of("last").select("date").distinct()) == [
        (study.inputs.span.last,)
    ]


def test_training_avoids_feature_shuffle_and_respects_min_leaf_size(
    spark, small_dir, monkeypatch
):
    plans, checkpoint = [], demand_model.checkpoint

    def spy_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    monkeypatch.setattr(demand_model, "checkpoint", spy_checkpoint)
    inputs = DemandInputs.from_tables(RetailTables(spark, small_dir))
    model, _ = DemandModel.fit(inputs)
    assert "Exchange" not in plans[-1].split("Generate posexplode")[0]

    is_train = (
        plan_time_split(get_product_store_pairs(inputs.sales), inputs.span).label()
        == "train"
    )
    train_df = model.codes.apply(build_demand_features(inputs).where(is_train))
    features = model.codes.feature_array(model.feature_names, -1.0)
    assert min(compute_min_leaf_sizes(model.trees, train_df, features)) >= 20


def test_tree_splits_are_independent_of_core_count(spark, medium_dir, tmp_path):
    in_process_dir = str(tmp_path / "here")
    subprocess_dir = str(tmp_path / "elsewhere")
    command = [
        sys.executable,
        "-m",
        "tillwise",
        "query",
        "train_demand_model",
        medium_dir,
    ]
    command += [
        "--output-dir",
        subprocess_dir,
        "--set",
        "settings.boosting.max_trees=3",
    ]
    command += [
        "--conf",
        "spark.master=local[3]",
        "--conf",
        "spark.sql.shuffle.partitions=5",
    ]
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    with subprocess.Popen(command, cwd=tmp_path, env=env) as process:
        settings = DemandSettings(boosting=BoostingSettings(max_trees=3))
        forecasting.train_demand_model(spark, medium_dir, in_process_dir, settings)
    assert process.returncode == 0

    def load_tree_splits(output_dir):
        model_dir = Outputs(spark, output_dir).latest_model_folder("demand_forecast")
        model = DemandModel.load(spark, model_dir)
        return [
            line
            for line in model.trees.ensemble.toDebugString.splitlines()
            if "If (" in line
        ]

    assert load_tree_splits(in_process_dir) == load_tree_splits(subprocess_dir)
