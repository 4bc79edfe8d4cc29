"""Tests for the forecasting operators, using a formula as a stub for the demand model."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.comparison import (
    assert_matches_sql,
    collect_ordered_column,
    rows_of,
    run_sql,
)
from tests.sample_tables import (
    SALES_DAYS,
    timestamp_at,
    make_edge_case_tables,
    day,
    make_sale,
    write_tables,
)
from tillwise.functions.calendar import calendar_columns
from tillwise.operators import forecast_errors, forecasts
from tillwise.operators.demand_features import DemandInputs, build_demand_features
from tillwise.operators.expiry import EXPIRY_FEATURES
from tillwise.operators.promotions import PROMOTION_FEATURES
from tillwise.plans.features_sql import DEMAND_FEATURES
from tillwise.plans.forecasting import approx_high_demand_flags
from tillwise.plans.forecasting_sql import BASELINE_DEMAND_FORECAST
from tillwise.plans.shared_sql import DEMAND_PANEL
from tillwise.settings import DemandSettings
from tillwise.sources.tables import RetailTables


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return DemandInputs.from_tables(RetailTables(spark, awkward_dir))


@pytest.mark.parametrize(
    "actual, predicted, expected",
    [
        ([0, 2, 4, 10], [1, 2, 2, 7], (4, 3.5**0.5, 1.5, 80 / 3, 37.5, 0.75)),
        ([0, 0], [0, 0], (2, 0, 0, None, None, 1)),
        ([2, 2], [1, 3], (2, 1, 1, 50, 50, 0)),
    ],
)
def test_regression_metrics(frame, actual, predicted, expected):
    df = frame("actual int, predicted double", *zip(actual, predicted))
    metrics_df = df.agg(*forecast_errors.regression_metrics(df.actual, df.predicted))
    assert tuple(metrics_df.first()) == pytest.approx(expected)


@pytest.mark.parametrize(
    "predictions, flags",
    [(range(10), [0] * 9 + [1]), ([0.01] * 3, [0] * 3), ([1] * 3, [1] * 3), ([], [])],
)
def test_high_demand_flag_requires_p90_and_minimum_quantity(frame, predictions, flags):
    flagged_df = forecasts.flag_high_demand(
        frame("predicted_qty double", *zip(predictions))
    )
    assert (
        collect_ordered_column(flagged_df, "high_demand_flag", "predicted_qty") == flags
    )


def test_approximate_p90_is_within_rank_error_tolerance(spark, medium_dir):
    result_df = approx_high_demand_flags(spark, medium_dir)
    expected_sql = (
        f"SELECT * EXCLUDE (high_demand_flag) FROM ({BASELINE_DEMAND_FORECAST})"
    )
    assert_matches_sql(
        result_df.drop("p90_estimate", "high_demand_flag"), expected_sql, medium_dir
    )

    pdf = result_df.toPandas()
    (estimate,), predicted = set(pdf["p90_estimate"]), pdf["predicted_qty"]
    assert (predicted < estimate).sum() <= 0.901 * len(pdf) + 1
    assert (predicted <= estimate).sum() >= 0.899 * len(pdf) - 1
    assert (pdf["high_demand_flag"] == (predicted >= max(estimate, 0.05))).all()


def test_horizon_features_match_historical_features_for_same_dates(inputs, tmp_path):
    tables = make_edge_case_tables()
    tables["sales_transactions"].append(
        make_sale("much-later", timestamp_at(SALES_DAYS + 30))
    )
    extended_dir = write_tables(tmp_path, tables)

    horizon_df = forecasts.build_horizon_features(
        build_demand_features(inputs, last_days=1), inputs, 14
    )
    future_covariates = [
        *calendar_columns("date"),
        *PROMOTION_FEATURES,
        *EXPIRY_FEATURES,
    ]
    columns = ["product_id", "store_id", "date", *future_covariates]
    horizon = inputs.span.following(14)
    expected_sql = (
        f"SELECT {', '.join(columns)} FROM ({DEMAND_FEATURES}) "
        f"WHERE date BETWEEN '{horizon.first}' AND '{horizon.last}'"
    )
    assert_matches_sql(horizon_df.select(*columns), expected_sql, extended_dir)


def test_recursive_forecast_uses_previous_predictions_as_history(inputs, awkward_dir):
    formula = "lag_1 / 2 + lag_3 + rolling_mean_7 - rolling_std_28 / 4 + is_weekend"
    result_df = forecasts.recursive_forecast(
        lambda df: df.withColumn("predicted_qty", expr(formula)),
        forecasts.build_horizon_features(
            build_demand_features(inputs, last_days=1), inputs, 5
        ),
        inputs,
        DemandSettings(horizon_days=5),
    )

    expected = []
    group_and_order = "GROUP BY product_id, store_id ORDER BY product_id, store_id"
    history_sql = f"SELECT list(daily_qty ORDER BY date) AS days FROM ({DEMAND_PANEL}) {group_and_order}"
    for history in run_sql(history_sql, awkward_dir)["days"].to_pylist():
        for horizon_day in range(1, 6):
            is_weekend = (inputs.span.last.weekday() + horizon_day) % 7 >= 5
            level = np.mean(history[-7:]) - np.std(history[-28:], ddof=1) / 4
            history.append(max(history[-1] / 2 + history[-3] + level + is_weekend, 0))
        expected += history[-5:]
    assert min(expected) == 0 < max(expected)
    assert collect_ordered_column(
        result_df, "predicted_qty", *forecasts.FORECAST_KEY
    ) == pytest.approx(expected)


def test_trends_sum_across_stores_and_compute_seven_day_rolling_mean(frame):
    df = frame(
        "product_id string, store_id string, date date, actual_qty bigint, predicted_qty double",
        *[
            ("best", store, day(n), n, 0.5)
            for store in ("s1", "s2")
            for n in range(1, 9)
        ],
        ("tied-b", "s1", day(1), 3, 0.0),
        ("tied-a", "s1", day(1), 3, 0.0),
    )
    trends = rows_of(forecast_errors.top_product_trends(df, count=2))
    assert [row[5] for row in trends[:8]] == [2, 3, 4, 5, 6, 7, 8, 10]
    assert trends[7:] == [
        ("best", day(8), 1, 16, 1, 10, 1),
        ("tied-a", day(1), 2, 3, 0, 3, 0),
    ]
