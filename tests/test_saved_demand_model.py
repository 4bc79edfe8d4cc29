"""Tests for out-of-time evaluation and forecasting with a saved demand model."""

from pathlib import Path

import numpy as np
import pytest

from tests.comparison import assert_matches_sql, assert_same_table, run_sql
from tillwise import cli
from tillwise.operators.demand_model import DemandModel
from tillwise.operators.time_split import InsufficientHistoryError
from tillwise.plans.demand_evaluation import EVALUATION_JOB, evaluate_saved_model
from tillwise.plans.demand_study import DEMAND_JOB, publish_saved_model_forecast
from tillwise.plans.forecasting import saved_demand_model_evaluation_job
from tillwise.plans.forecasting_sql import WEEKLY_BASELINE_ERRORS
from tillwise.plans.shared_sql import DEMAND_PANEL
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables

pytestmark = pytest.mark.slow
PRODUCT_STORE_KEY = ["product_id", "store_id"]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    return Outputs(spark, str(tmp_path_factory.mktemp("evaluation")))


@pytest.fixture(scope="module")
def weeks(spark, medium_dir, outputs):
    return saved_demand_model_evaluation_job(spark, medium_dir, outputs.folder)


@pytest.fixture(scope="module")
def model_dir(outputs, weeks):
    return outputs.latest_model_folder(DEMAND_JOB)


@pytest.fixture(scope="module")
def run_dir(outputs, weeks):
    return min(Path(outputs.path("runs", EVALUATION_JOB)).iterdir())


def test_model_independent_columns_match_reference_sql(weeks, medium_dir):
    assert ", ".join(f"{name} {dtype}" for name, dtype in weeks.dtypes) == (
        "week int, test_rows bigint, unseen_rows bigint, actual_qty bigint, predicted_qty double, "
        "rmse double, mae double, mape double, wmape double, r2 double, baseline_rmse double"
    )
    baseline_df = weeks.select(*weeks.columns[:4], "baseline_rmse")
    assert_matches_sql(baseline_df, WEEKLY_BASELINE_ERRORS, medium_dir)


def test_weekly_metrics_reconcile_and_model_generalises_to_newer_sales(
    spark, weeks, run_dir
):
    overall, *weekly_rows = sorted(weeks.collect())
    residuals = spark.read.parquet(str(run_dir / "residuals")).toPandas()["residual"]
    sums = [
        (w.predicted_qty, w.test_rows * w.rmse**2, w.test_rows * w.mae)
        for w in weekly_rows
    ]
    expected = overall.predicted_qty, np.square(residuals).sum(), residuals.abs().sum()
    np.testing.assert_allclose(np.sum(sums, axis=0), expected)
    assert overall.rmse == pytest.approx(np.sqrt(np.square(residuals).mean()))
    assert overall.r2 > 0 and overall.rmse < 1.2 * overall.baseline_rmse


def test_run_saves_diagnostics_parameters_and_overall_metrics(outputs, weeks, run_dir):
    artifacts = {
        "feature_importance",
        "residual_histogram",
        "residuals",
        "top_product_trends",
    }
    assert {path.name for path in run_dir.iterdir()} == {*artifacts, "metrics"}
    log_entry = outputs.run_log().where(f"run_id = '{run_dir.name}'").first()
    params = [
        log_entry.parameters[name]
        for name in ("lags", "features", "boosting.max_depth")
    ]
    assert params == ["[1, 2, 7, 21]", "42", "7"]
    assert log_entry.metrics == weeks.where("week = 0").drop("week").first().asDict()


def test_evaluate_command_does_not_retrain_or_modify_model(
    spark, medium_dir, weeks, model_dir, tmp_path, monkeypatch
):
    def read_model_files():
        return {
            file: file.read_bytes()
            for file in Path(model_dir).rglob("*")
            if file.is_file()
        }

    monkeypatch.delattr(DemandModel, "fit")
    original_files = read_model_files()
    result_path = str(tmp_path / "result")
    command = ["evaluate", medium_dir, str(tmp_path / "out"), "--model-dir", model_dir]
    assert cli.main([*command, "--save", result_path]) == 0
    assert_same_table(spark.read.parquet(result_path).toArrow(), weeks.toArrow())
    assert read_model_files() == original_files


@pytest.mark.usefixtures("weeks")
def test_forecast_tracks_recent_demand_by_product_and_store(spark, medium_dir, outputs):
    recent_sql = f"FROM ({DEMAND_PANEL}) QUALIFY date > max(date) OVER () - 28"
    avg_demand = (
        run_sql(recent_sql, medium_dir)
        .to_pandas()
        .groupby(PRODUCT_STORE_KEY)["daily_qty"]
        .mean()
    )
    forecast = publish_saved_model_forecast(
        RetailTables(spark, medium_dir), outputs
    ).toPandas()
    assert len(forecast) == 14 * len(avg_demand)
    assert (
        forecast.groupby(PRODUCT_STORE_KEY)["predicted_qty"].mean().corr(avg_demand)
        > 0.6
    )
    assert 1 / 1.5 < forecast["predicted_qty"].mean() / avg_demand.mean() < 1.5


def test_missing_model_or_history_raises_descriptive_error(
    spark, no_sales_dir, model_dir, tmp_path
):
    tables = RetailTables(spark, no_sales_dir)
    outputs = Outputs(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no saved demand model"):
        evaluate_saved_model(tables, outputs, str(tmp_path))
    with pytest.raises(InsufficientHistoryError, match="No test row"):
        evaluate_saved_model(tables, outputs, model_dir)
    with pytest.raises(InsufficientHistoryError, match="No training row"):
        saved_demand_model_evaluation_job(spark, no_sales_dir, str(tmp_path))
