"""Demand forecasting and model evaluation queries.

Queries that accept ``model_dir`` load the model saved there without retraining. If it is omitted,
they train a model using ``settings``. To reuse one model for several results, use
`DemandExperiment`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions.calendar import date_span, sale_date
from tillwise.operators import forecast_errors, forecasts
from tillwise.operators.demand_features import DemandInputs
from tillwise.operators.demand_model import PREDICTION, DemandModel
from tillwise.operators.forecasts import FORECAST_KEY
from tillwise.operators.history import add_history_features
from tillwise.operators.panel import (
    TARGET,
    build_demand_panel,
    get_demand_span,
    filter_product_sales,
)
from tillwise.plans.demand_evaluation import evaluate_saved_model
from tillwise.plans.demand_study import (
    DEMAND_JOB,
    DemandExperiment,
    publish_demand_forecast,
    publish_saved_model_forecast,
    train_and_save,
)
from tillwise.settings import TEST_DAYS, DemandSettings
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables

NAIVE_PREDICTORS = ("lag_1", "lag_7", "rolling_mean_7", "rolling_mean_28")
THREE_WEEK_MODEL = DemandSettings(lags=(1, 2, 7, 21), windows=(7, 21), test_days=14)


def demand_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DemandSettings = DemandSettings(),
) -> DataFrame:
    """Train, evaluate and save the model, then publish a 14-day forecast with high-demand flags."""
    tables = RetailTables(spark, data_dir)
    outputs = Outputs(spark, output_dir, data_dir)
    return publish_demand_forecast(tables, outputs, settings)


def train_demand_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DemandSettings = DemandSettings(),
) -> DataFrame:
    """Train and save the demand model, and return the training summary."""
    tables = RetailTables(spark, data_dir)
    outputs = Outputs(spark, output_dir, data_dir)
    return train_and_save(DemandInputs.from_tables(tables), outputs, settings)


def saved_demand_model_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DemandSettings = THREE_WEEK_MODEL,
    model_age_days: int = 60,
) -> DataFrame:
    """Train and save a model on older sales, then reload it to forecast from the full history.

    This simulates periodic training with nightly batch inference. The forecast also covers
    product-store pairs and categories that were not seen in training.
    """
    tables = RetailTables(spark, data_dir)
    outputs = Outputs(spark, output_dir, data_dir)
    _train_on_older_sales(tables, outputs, settings, model_age_days)
    return publish_saved_model_forecast(tables, outputs, settings.horizon_days)


def saved_demand_model_evaluation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DemandSettings = THREE_WEEK_MODEL,
    model_age_days: int = 60,
) -> DataFrame:
    """Train and save a model on older sales, then reload and evaluate it on newer sales by week.

    Errors that increase week over week or exceed the baseline's indicate that retraining is needed.
    """
    tables = RetailTables(spark, data_dir)
    outputs = Outputs(spark, output_dir, data_dir)
    _train_on_older_sales(tables, outputs, settings, model_age_days)
    model_dir = outputs.latest_model_folder(DEMAND_JOB)
    return evaluate_saved_model(tables, outputs, model_dir, model_age_days)


def demand_test_residuals(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: DemandSettings = DemandSettings(),
) -> DataFrame:
    """Return the actual demand, prediction and residual for each row of the 60-day test set."""
    return _fit_experiment(
        spark, data_dir, model_dir, settings, will_forecast=False
    ).residuals


def demand_model_metrics(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: DemandSettings = DemandSettings(),
) -> DataFrame:
    """Return the demand model's RMSE, MAE, MAPE, WMAPE and R-squared on the 60-day test set."""
    return _fit_experiment(
        spark, data_dir, model_dir, settings, will_forecast=False
    ).metrics()


def demand_feature_importance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: DemandSettings = DemandSettings(),
) -> DataFrame:
    """Return the demand model's top 20 features by split count."""
    if model_dir:
        return DemandModel.load(spark, model_dir).feature_importance()
    inputs = DemandInputs.from_tables(RetailTables(spark, data_dir))
    return DemandModel.fit(inputs, settings)[0].feature_importance()


def demand_residual_histogram(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: DemandSettings = DemandSettings(),
) -> DataFrame:
    """Return a 60-bin histogram of the demand model's test residuals."""
    return _fit_experiment(
        spark, data_dir, model_dir, settings, will_forecast=False
    ).residual_histogram()


def top_product_trends(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: DemandSettings = DemandSettings(),
) -> DataFrame:
    """Return actual and predicted daily demand for the five best sellers of the test period."""
    return _fit_experiment(
        spark, data_dir, model_dir, settings, will_forecast=False
    ).top_product_trends()


def demand_forecast_planned_promotions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: DemandSettings = DemandSettings(),
) -> DataFrame:
    """Return a 14-day forecast that accounts for scheduled promotions and batch expiry dates."""
    return _fit_experiment(spark, data_dir, model_dir, settings).planned_forecast()


def demand_forecast_recursive(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: DemandSettings = DemandSettings(),
) -> DataFrame:
    """Return a recursive 14-day forecast, using earlier predictions in each day's features."""
    output_columns = ["horizon_day", "lag_1", "lag_14", "rolling_mean_7"]
    experiment = _fit_experiment(spark, data_dir, model_dir, settings)
    return experiment.recursive_forecast().select(
        *FORECAST_KEY, *output_columns, PREDICTION
    )


def demand_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: DemandSettings = DemandSettings(),
) -> DataFrame:
    """Return the 14-day forecast as of the training cutoff, joined to actual sales."""
    return _fit_experiment(spark, data_dir, model_dir, settings).backtest()


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold in the last 60 days."""
    sales = RetailTables(spark, data_dir).sales
    recent_sales = filter_product_sales(sales).filter(
        get_demand_span(sales).tail(TEST_DAYS).contains("date")
    )
    return forecast_errors.top_products(recent_sales, "qty")


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for four naive one-day-ahead baselines used to benchmark the model."""
    settings = DemandSettings()
    sales = RetailTables(spark, data_dir).sales
    span = get_demand_span(sales)
    test_span = span.drop_first(settings.warmup_days).tail(settings.test_days)
    panel = build_demand_panel(
        sales, span.tail(settings.test_days + settings.lookback_days)
    )
    test_rows = add_history_features(panel).filter(test_span.contains("date"))
    predictors = {name: col(name) for name in NAIVE_PREDICTORS}
    return forecast_errors.compare_predictors(test_rows, col(TARGET), predictors)


def baseline_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 14-day forecast from recent same-weekday mean demand, with high-demand flags.

    Use this as a fallback when no trained model is available.
    """
    sales = RetailTables(spark, data_dir).sales
    return forecasts.flag_high_demand(
        forecasts.forecast_by_weekday_mean(sales, get_demand_span(sales))
    )


def approx_high_demand_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline forecast, flagging high demand by the approximate 90th percentile."""
    sales = RetailTables(spark, data_dir).sales
    predictions = forecasts.forecast_by_weekday_mean(sales, get_demand_span(sales))
    return forecasts.flag_high_demand_approx(predictions)


def _fit_experiment(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    settings: DemandSettings,
    will_forecast: bool = True,
) -> DemandExperiment:
    tables = RetailTables(spark, data_dir)
    if model_dir:
        return DemandExperiment.of_saved_model(tables, model_dir, settings)
    return DemandExperiment.fit(tables, settings, will_forecast)


def _train_on_older_sales(
    tables: RetailTables, outputs: Outputs, settings: DemandSettings, age_days: int
) -> None:
    end_date = date_span(tables.sales, sale_date()).drop_last(age_days).last
    train_and_save(DemandInputs.from_tables(tables, end_date), outputs, settings)
