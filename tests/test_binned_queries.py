"""Test the demand queries with the binned boosting model used for large panels."""

import math
import re
from dataclasses import replace

import pytest

from tests.comparison import rows_of
from tillwise.operators import demand_model, forecast_errors, forecasts
from tillwise.operators.demand_model import DemandModel
from tillwise.operators.panel import get_demand_span, get_product_store_pairs
from tillwise.plans import demand_evaluation, demand_study, forecasting, nightly
from tillwise.plans.demand_study import DemandExperiment
from tillwise.settings import BoostingSettings, DemandSettings, RecommenderSettings
from tillwise.sources.tables import RetailTables

SETTINGS = DemandSettings(
    (1, 14), (7,), 10, horizon_days=3, boosting=BoostingSettings(max_trees=2)
)


def cache_first_result(func):
    cache = []

    def wrapper(*args):
        if not cache:
            cache.append(func(*args))
        return cache[0]

    return wrapper


@pytest.fixture(scope="module", autouse=True)
def one_binned_model():
    """Disable the MLlib trainer and reuse the model fitted by the first query across the module."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(demand_model, "MAX_MLLIB_ROWS", 0)
        patch.delattr(demand_model, "fit_boosted_trees")
        for cls in (DemandModel, DemandExperiment):
            patch.setattr(cls, "fit", cache_first_result(cls.fit))
        yield


@pytest.fixture(scope="module")
def pairs(spark, awkward_dir):
    return get_product_store_pairs(RetailTables(spark, awkward_dir).sales).count()


@pytest.fixture(scope="module")
def finite(spark, awkward_dir):
    """Return a helper that runs a query and collects one column, asserting all values are finite."""

    def collect_finite_column(query, column, **options):
        rows = query(spark, awkward_dir, settings=SETTINGS, **options).collect()
        assert all(math.isfinite(row[column]) for row in rows)
        return [row[column] for row in rows]

    return collect_finite_column


def test_backtest_covers_every_pair(finite, pairs):
    assert len(finite(forecasting.demand_forecast_backtest, "error")) == 3 * pairs


def test_published_forecast_covers_every_pair(finite, pairs):
    assert len(finite(forecasting.demand_forecast_job, "predicted_qty")) == 3 * pairs


def test_planned_promotions_forecast_covers_every_pair(finite, pairs):
    assert (
        len(finite(forecasting.demand_forecast_planned_promotions, "predicted_qty"))
        == 3 * pairs
    )


def test_metrics_count_every_test_row(finite, pairs):
    assert finite(forecasting.demand_model_metrics, "test_rows") == [10 * pairs]


def test_recursive_forecast_covers_every_pair(finite, pairs):
    assert (
        len(finite(forecasting.demand_forecast_recursive, "predicted_qty")) == 3 * pairs
    )


def test_residual_histogram_counts_every_test_row(finite, pairs):
    assert sum(finite(forecasting.demand_residual_histogram, "row_count")) == 10 * pairs


def test_every_test_row_has_a_residual(finite, pairs):
    assert len(finite(forecasting.demand_test_residuals, "residual")) == 10 * pairs


def test_saved_model_is_evaluated_per_week(finite, pairs):
    row_counts = finite(
        forecasting.saved_demand_model_evaluation_job, "test_rows", model_age_days=10
    )
    assert sorted(row_counts) == [3 * pairs, 7 * pairs, 10 * pairs]


def test_nightly_batch_publishes_every_pair(spark, awkward_dir, pairs):
    settings = {"demand": SETTINGS, "recommender": RecommenderSettings(epochs=1)}
    counts = nightly.nightly_batch_run(spark, awkward_dir, **settings).collect()
    assert (
        len(counts) == 3 and ("demand_forecast", pairs, 3 * pairs, 3 * pairs) in counts
    )


def test_saved_model_forecasts_every_pair(finite, pairs):
    query = forecasting.saved_demand_model_forecast_job
    assert len(finite(query, "predicted_qty", model_age_days=10)) == 3 * pairs


def test_product_trends_cover_every_test_day(finite):
    ranks = finite(forecasting.top_product_trends, "product_rank")
    assert sorted(ranks) == sorted([*range(1, max(ranks) + 1)] * 10)


def test_summary_counts_every_training_row(spark, awkward_dir, finite, pairs):
    row_count = pairs * (
        get_demand_span(RetailTables(spark, awkward_dir).sales).days - 14 - 10
    )
    assert finite(forecasting.train_demand_model, "train_rows") == [
        row_count - row_count // 10
    ]


@pytest.fixture(scope="module")
def study(spark, awkward_dir):
    return DemandExperiment.fit(RetailTables(spark, awkward_dir), SETTINGS)


def test_experiment_materializes_features_for_only_two_days(spark, study, pairs):
    staging_dir = study.rows_of("last").inputFiles()[0].partition("/period=")[0]
    assert spark.read.parquet(staging_dir).count() == 2 * pairs
    assert study.rows_of("between", "last").count() == 10 * pairs
    assert rows_of(study.rows_of("cutoff").select("date").distinct()) == [
        (study.cutoff,)
    ]


def test_residuals_join_categories_once_per_series(study, monkeypatch):
    monkeypatch.setattr(demand_study, "checkpoint", lambda df: df)
    residuals = replace(study).residuals
    plan = residuals._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\w+Join", plan.partition("Generate posexplode")[0])) == 2
    per_row_predictions = study.model.predict(study.rows_of("between", "last"))
    assert rows_of(residuals) == rows_of(forecast_errors.residuals(per_row_predictions))


def test_recursive_forecast_stores_static_attributes_once_per_series(
    study, monkeypatch
):
    daily_fields = set()
    checkpoint = forecasts.checkpoint

    def checkpoint_spy(df):
        daily_fields.update(df.schema["_days"].dataType.elementType.names)
        return checkpoint(df)

    monkeypatch.setattr(forecasts, "checkpoint", checkpoint_spy)
    last_day_forecast = study.recursive_forecast().filter("horizon_day = 3")
    assert "is_on_promo" in daily_fields and not daily_fields & {
        "price",
        "region",
        "region_code",
    }
    attributes = "product_id", "store_id", "price", "region"
    assert rows_of(last_day_forecast, *attributes) == rows_of(
        study.rows_of("last"), *attributes
    )


def test_evaluation_joins_categories_once_per_series(study):
    scored = demand_evaluation._compute_daily_residuals(
        study.model, study.inputs, study.inputs.span.tail(10)
    )
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\w+Join", plan.partition("Generate posexplode")[0])) == 2
    assert rows_of(scored, *study.residuals.columns) == rows_of(study.residuals)


def test_metrics_do_not_materialize_forecast_snapshots(
    spark, awkward_dir, study, tmp_path, monkeypatch
):
    study.model.save(str(tmp_path))
    monkeypatch.delattr(demand_study, "stage_as_parquet")
    metrics = forecasting.demand_model_metrics(
        spark, awkward_dir, str(tmp_path), SETTINGS
    )
    assert metrics.first().asDict() == pytest.approx(study.metrics().first().asDict())


@pytest.mark.parametrize("kind, joins", [("forecast", 0), ("planned_forecast", 2)])
def test_forecasts_join_categories_once_per_series(study, monkeypatch, kind, joins):
    monkeypatch.setattr(forecasts, "flag_high_demand", lambda df: df)
    plan = getattr(study, kind)()._jdf.queryExecution().executedPlan().toString()
    after_explode, _ = plan.split("Generate explode", 1)
    assert len(re.findall(r"\w+Join", after_explode)) == joins


def test_saved_model_joins_categories_once_per_series(finite, monkeypatch):
    plans, checkpoint = [], forecasts.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    monkeypatch.setattr(forecasts, "checkpoint", checkpoint_spy)
    finite(
        forecasting.saved_demand_model_forecast_job, "predicted_qty", model_age_days=10
    )
    after_explode, _ = plans[-1].split("Generate explode", 1)
    assert "Join" not in after_explode
