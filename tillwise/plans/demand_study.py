"""Train the demand model on the retail tables and produce its forecasts and diagnostics."""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit, when

from tillwise.functions.calendar import DateSpan
from tillwise.functions.columns import total
from tillwise.operators import forecast_errors, forecasts
from tillwise.operators.boosting import BoostingReport
from tillwise.operators.demand_features import (
    DemandInputs,
    carry_forward,
    build_demand_features,
)
from tillwise.operators.demand_model import PREDICTION, DemandModel
from tillwise.operators.forecast_errors import ACTUAL
from tillwise.operators.forecasts import FORECAST_KEY
from tillwise.operators.histogram import compute_histogram
from tillwise.operators.panel import (
    PRODUCT_ATTRIBUTES,
    STORE_ATTRIBUTES,
    filter_product_sales,
)
from tillwise.operators.time_split import fitting_days
from tillwise.settings import HORIZON_DAYS, DemandSettings
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables
from tillwise.workspace import (
    checkpoint,
    create_local_dataframe,
    run_concurrently,
    stage_as_parquet,
)

DEMAND_JOB = "demand_forecast"


@dataclass(frozen=True)
class RecentFeatures:
    """Lazily built features for the training cutoff date and the test period."""

    inputs: DemandInputs
    settings: DemandSettings

    @cached_property
    def rows(self) -> DataFrame:
        """All feature rows, labelled by ``period``: ``cutoff``, ``between`` or ``last``."""
        test_days = self.settings.test_days
        features = build_demand_features(
            self.inputs, self.settings, last_days=test_days + 1
        )
        age_days = datediff(lit(self.inputs.span.last), "date")
        period = when(age_days == 0, "last").when(age_days < test_days, "between")
        return features.withColumn("period", period.otherwise("cutoff"))

    @cached_property
    def snapshots(self) -> DataFrame:
        """Features for the cutoff and last dates, staged as Parquet partitioned by ``period``."""
        snapshot_rows = self.rows.filter(col("period") != "between")
        return stage_as_parquet(snapshot_rows, "demand-features", partition_by="period")


@dataclass(frozen=True)
class DemandExperiment:
    """A demand model and the ``recent`` features used as input to its forecasts.

    ``report`` is set only if the model was trained by this experiment rather than loaded.
    """

    inputs: DemandInputs
    settings: DemandSettings
    recent: RecentFeatures
    model: DemandModel
    report: BoostingReport | None = None

    @classmethod
    def fit(
        cls,
        tables: RetailTables,
        settings: DemandSettings = DemandSettings(),
        will_forecast: bool = True,
    ) -> DemandExperiment:
        """Build the features and train. Raises `NotEnoughHistory` if no training row is left.

        With ``will_forecast``, the snapshots are stored during training instead of on first use.
        """
        inputs = DemandInputs.from_tables(tables)
        recent = RecentFeatures(inputs, settings)
        tasks = [partial(DemandModel.fit, inputs, settings)]
        if will_forecast:
            tasks.append(lambda: recent.snapshots)
        model, report = run_concurrently(tables.spark, tasks)[0]
        return cls(inputs, settings, recent, model, report)

    @classmethod
    def of_saved_model(
        cls,
        tables: RetailTables,
        model_dir: str,
        settings: DemandSettings = DemandSettings(),
    ) -> DemandExperiment:
        """Load a saved model without retraining, using its lags and windows for the features."""
        model = DemandModel.load(tables.spark, model_dir)
        inputs = DemandInputs.from_tables(tables)
        settings = replace(settings, lags=model.lags, windows=model.windows)
        return cls(inputs, settings, RecentFeatures(inputs, settings), model)

    @property
    def cutoff(self) -> dt.date:
        """The last day before the test period."""
        return fitting_days(self.inputs.span, self.settings).last

    def rows_of(self, *periods: str) -> DataFrame:
        """Return the features for the given periods: ``cutoff``, ``between`` or ``last``."""
        features = self.recent.rows if "between" in periods else self.recent.snapshots
        return features.filter(col("period").isin(*periods)).drop("period")

    def training_summary(self) -> DataFrame:
        return training_summary(self.model, self.report)

    def validation_curve(self) -> DataFrame:
        """Return validation RMSE per boosting round; ``kept`` is 1 for trees in the final model."""
        curve = enumerate(self.report.validation_curve, start=1)
        return create_local_dataframe(
            self.inputs.sales.sparkSession,
            [
                (num_trees, rmse, int(num_trees <= self.report.trees))
                for num_trees, rmse in curve
            ],
            "trees int, validation_rmse double, kept int",
        )

    @cached_property
    def residuals(self) -> DataFrame:
        """One-day-ahead test predictions and their residuals, computed once and checkpointed."""
        test_days = max(self.settings.test_days, 1)
        encoded = build_demand_features(
            self.inputs, self.settings, last_days=test_days, codes=self.model.codes
        )
        return checkpoint(forecast_errors.residuals(self.model.predict_coded(encoded)))

    def earlier_mean(self) -> float:
        """Return mean daily demand per product-store pair between the warm-up and test periods."""
        train_span = fitting_days(self.inputs.span, self.settings)
        sales = filter_product_sales(self.inputs.sales).filter(
            train_span.contains("date")
        )
        pair_count = self.residuals.filter(col("date") == self.inputs.span.last).count()
        return sales.agg(total("qty")).first()[0] / max(pair_count * train_span.days, 1)

    def metrics(self) -> DataFrame:
        """Return test metrics; ``baseline_rmse`` is the RMSE of always predicting `earlier_mean`."""
        baseline_error = col(ACTUAL) - self.earlier_mean()
        return self.residuals.agg(
            *forecast_errors.regression_metrics(col(ACTUAL), col(PREDICTION)),
            forecast_errors.root_mean_square(baseline_error).alias("baseline_rmse"),
        )

    def residual_histogram(self) -> DataFrame:
        return compute_histogram(self.residuals, "residual")

    def top_product_trends(self) -> DataFrame:
        return forecast_errors.top_product_trends(self.residuals)

    def forecast(self) -> DataFrame:
        """Forecast the horizon after the last sale date from the latest feature snapshot."""
        predict = self.model.predict_coded
        snapshot = self._coded_snapshot()
        return forecasts.forecast_with_high_demand_flags(
            predict, snapshot, self.settings.horizon_days
        )

    def planned_forecast(self) -> DataFrame:
        """Like `forecast`, but recompute calendar, promotion and expiry features for each date."""
        output_features = ["is_on_promo", "promo_discount", "days_until_nearest_expiry"]
        predictions = forecasts.forecast(self.model.predict_coded, self._planned_rows())
        return forecasts.flag_high_demand(
            predictions.select(*FORECAST_KEY, *output_features, PREDICTION)
        )

    def recursive_forecast(self) -> DataFrame:
        """Like `planned_forecast`, but update lag and rolling features from earlier predictions."""
        predict = self.model.predict_coded
        encoded = self._planned_rows()
        static_columns = [
            *PRODUCT_ATTRIBUTES,
            *STORE_ATTRIBUTES,
            *self.model.codes.code_columns,
        ]
        return forecasts.recursive_forecast(
            predict, encoded, self.inputs, self.settings, static_columns
        )

    def backtest(self) -> DataFrame:
        """Forecast as of the training cutoff and join the predictions to actual sales."""
        horizon = DateSpan(self.cutoff, self.cutoff).following(
            self.settings.horizon_days
        )
        horizon_features = carry_forward(self.rows_of("cutoff"), horizon.days)
        actuals = self.rows_of("between", "last").filter(horizon.contains("date"))
        predictions = forecasts.forecast(self.model.predict, horizon_features)
        return forecast_errors.join_actuals(predictions, actuals)

    def _coded_snapshot(self) -> DataFrame:
        """Encode the latest snapshot's categories before it is replicated across the horizon."""
        return self.model.codes.apply(self.rows_of("last"))

    def _planned_rows(self) -> DataFrame:
        snapshot = self._coded_snapshot()
        return forecasts.build_horizon_features(
            snapshot, self.inputs, self.settings.horizon_days
        )


def publish_demand_forecast(
    tables: RetailTables, outputs: Outputs, settings: DemandSettings = DemandSettings()
) -> DataFrame:
    """Train the model, save it with its diagnostics, publish the forecast and log the run."""
    run = outputs.start_run(DEMAND_JOB)
    experiment = DemandExperiment.fit(tables, settings)
    experiment.model.save(run.model_folder)
    run.keep("residuals", experiment.residuals)
    artifacts = run.keep_all(
        forecast=experiment.forecast,
        metrics=experiment.metrics,
        residual_histogram=experiment.residual_histogram,
        feature_importance=experiment.model.feature_importance,
        top_product_trends=experiment.top_product_trends,
        validation_curve=experiment.validation_curve,
    )
    outputs.publish(DEMAND_JOB, artifacts["forecast"])

    summary = experiment.training_summary().first().asDict()
    training_metrics = {f"training.{name}": value for name, value in summary.items()}
    run.finish(
        asdict(settings), artifacts["metrics"].first().asDict() | training_metrics
    )
    return artifacts["forecast"]


def train_and_save(
    inputs: DemandInputs, outputs: Outputs, settings: DemandSettings
) -> DataFrame:
    """Train the model, save it as the latest version and return the `training_summary`."""
    run = outputs.start_run(DEMAND_JOB)
    model, report = DemandModel.fit(inputs, settings)
    model.save(run.model_folder)
    summary = training_summary(model, report)
    run.finish(asdict(settings), summary.first().asDict())
    return summary


def training_summary(model: DemandModel, report: BoostingReport) -> DataFrame:
    """Return one row with row, feature and tree counts, plus validation and mean-baseline RMSE."""
    counts = (report.train_rows, report.validation_rows, len(model.feature_names))
    return create_local_dataframe(
        model.codes.table.sparkSession,
        [(*counts, report.trees, report.validation_rmse, report.baseline_rmse)],
        "train_rows bigint, validation_rows bigint, feature_count int, trees int, "
        "validation_rmse double, baseline_rmse double",
    )


def publish_saved_model_forecast(
    tables: RetailTables, outputs: Outputs, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Publish a new forecast from the latest saved model without retraining.

    The result includes the model input as ``features``; the published table omits that column.
    """
    model = DemandModel.load(tables.spark, outputs.latest_model_folder(DEMAND_JOB))
    snapshot = model.latest_features(DemandInputs.from_tables(tables))
    horizon_features = carry_forward(model.codes.apply(snapshot), horizon_days)
    assembled = horizon_features.withColumn(
        "features", model.codes.feature_array(model.feature_names)
    )
    scored = forecasts.forecast(model.predict_coded, assembled)
    forecast = forecasts.flag_high_demand(
        scored.select(*FORECAST_KEY, "features", PREDICTION)
    )
    outputs.publish(DEMAND_JOB, forecast.drop("features"))
    return forecast
