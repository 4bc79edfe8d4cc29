"""Evaluate a saved demand model on recent sales to detect when it needs retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.functions.calendar import DateSpan
from tillwise.operators import forecast_errors
from tillwise.operators.demand_features import DemandInputs, build_demand_features
from tillwise.operators.demand_model import DemandModel
from tillwise.operators.histogram import compute_histogram
from tillwise.operators.time_split import InsufficientHistoryError
from tillwise.settings import LAGS, TEST_DAYS, DemandSettings
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables

EVALUATION_JOB = "demand_evaluation"
BASELINE_DAYS = 21


def evaluate_saved_model(
    tables: RetailTables, outputs: Outputs, model_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return weekly one-day-ahead error metrics for the last ``test_days`` days of sales.

    Week 0 holds the overall metrics. The saved model is neither modified nor retrained. The run
    saves the residuals, residual histogram, feature importance and top product trends, and logs
    the model parameters and overall metrics. Raises `FileNotFoundError` if the model is missing,
    and `InsufficientHistoryError` if the sales history ends within the warm-up period.
    """
    model = DemandModel.load(tables.spark, model_dir)
    inputs = DemandInputs.from_tables(tables)
    # Evaluate shorter-lag models on the same dates as the default model so metrics are comparable.
    test_span = inputs.span.drop_first(max(*LAGS, *model.lags)).tail(test_days)
    if not test_span.days:
        raise InsufficientHistoryError(
            f"No test row is left: the sales cover {inputs.span.days} days."
        )

    run = outputs.start_run(EVALUATION_JOB)
    residuals = run.keep(
        "residuals", _compute_daily_residuals(model, inputs, test_span)
    )
    metrics = run.keep_all(
        metrics=lambda: forecast_errors.weekly_metrics(residuals, test_span),
        residual_histogram=lambda: compute_histogram(residuals, "residual"),
        feature_importance=model.feature_importance,
        top_product_trends=lambda: forecast_errors.top_product_trends(residuals),
    )["metrics"]
    run_params = {
        "model_dir": model_dir,
        "features": len(model.feature_names),
        "trees": model.trees.ensemble.getNumTrees,
        "first_test_day": test_span.first,
        "last_test_day": test_span.last,
    }
    overall_metrics = metrics.filter("week = 0").drop("week").first()
    run.finish({**model.parameters, **run_params}, overall_metrics.asDict())
    return metrics


def _compute_daily_residuals(
    model: DemandModel, inputs: DemandInputs, span: DateSpan
) -> DataFrame:
    """Compute residuals for all product-store pairs, including those not seen in training.

    Each row also has the pair's mean demand over the previous three weeks as a baseline.
    """
    settings = DemandSettings(
        model.lags, tuple(sorted({*model.windows, BASELINE_DAYS}))
    )
    encoded = build_demand_features(
        inputs, settings, last_days=span.days, codes=model.codes
    )
    scored = model.predict_coded(
        encoded.withColumn("is_unseen", model.codes.has_unseen())
    )
    baseline = col(f"rolling_mean_{BASELINE_DAYS}").alias("baseline_qty")
    return forecast_errors.residuals(scored, "is_unseen", baseline)
