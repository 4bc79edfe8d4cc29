"""Error metrics that compare predicted demand with actual sales."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    datediff,
    desc,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillwise.functions.calendar import DateSpan
from tillwise.functions.columns import total
from tillwise.operators.demand_model import PREDICTION
from tillwise.operators.forecasts import FORECAST_KEY
from tillwise.operators.history import date_ordered_window
from tillwise.operators.panel import SERIES_DAY_KEYS, TARGET
from tillwise.workspace import create_local_dataframe

ACTUAL = "actual_qty"
TOP_PRODUCTS = 5
SMOOTHING_DAYS = 7

_WEEK_DAYS = 7


def root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the aggregates ``test_rows``, ``rmse``, ``mae``, ``mape``, ``wmape`` and ``r2``.

    MAPE skips zero actuals, and both MAPE and WMAPE are null if all actuals are zero. With constant
    actuals, R-squared is 1 for a perfect fit and 0 otherwise.
    """
    actual = actual.cast("double")
    error = actual - predicted
    mse = avg(error * error)
    r2 = when(F.max(actual) > F.min(actual), 1 - mse / var_pop(actual)).otherwise(
        (mse == 0).cast("double")
    )
    return [
        F.count("*").alias("test_rows"),
        root_mean_square(error).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        (100 * avg(F.abs(try_divide(error, actual)))).alias("mape"),
        try_divide(100 * F.sum(F.abs(error)), F.sum(F.abs(actual))).alias("wmape"),
        r2.alias("r2"),
    ]


def compare_predictors(
    df: DataFrame, actual: Column, predictors: Mapping[str, Column]
) -> DataFrame:
    """Compute `regression_metrics` in a single scan, returning one row per named predictor."""
    metric_structs = (
        struct(lit(name).alias("predictor"), *regression_metrics(actual, predicted))
        for name, predicted in predictors.items()
    )
    return df.agg(array(*metric_structs).alias("reports")).select(inline("reports"))


def residuals(predictions: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select actual demand, predicted demand and the residual (actual minus predicted)."""
    residual = col(TARGET) - col(PREDICTION)
    return predictions.select(
        *SERIES_DAY_KEYS,
        col(TARGET).alias(ACTUAL),
        PREDICTION,
        residual.alias("residual"),
        *extra_columns,
    )


def weekly_metrics(residuals_df: DataFrame, span: DateSpan) -> DataFrame:
    """Compute error metrics per ``week`` of ``span`` (1-based), with overall metrics as week 0.

    Expects the output of `residuals` with ``is_unseen`` and the baseline prediction
    ``baseline_qty``. All rows come from one scan, so weekly and overall totals are consistent.
    """
    actual = col(ACTUAL)
    week = (span.position_of("date") / _WEEK_DAYS).cast("int") + 1
    test_rows, *error_metrics = regression_metrics(actual, col(PREDICTION))
    return (
        residuals_df.withColumn("week", week)
        .rollup("week")
        .agg(
            test_rows,
            count_if("is_unseen").alias("unseen_rows"),
            F.sum(ACTUAL).alias(ACTUAL),
            F.sum(PREDICTION).alias(PREDICTION),
            *error_metrics,
            root_mean_square(actual - col("baseline_qty")).alias("baseline_rmse"),
        )
        .fillna({"week": 0})
    )


def join_actuals(past_forecast: DataFrame, panel: DataFrame) -> DataFrame:
    """Join a forecast made from an earlier snapshot to actual sales and compute its error."""
    actuals = panel.select(*SERIES_DAY_KEYS, TARGET).toDF(*FORECAST_KEY, ACTUAL)
    return past_forecast.join(actuals, FORECAST_KEY).select(
        *FORECAST_KEY,
        datediff("forecast_date", "snapshot_date").alias("horizon_day"),
        ACTUAL,
        PREDICTION,
        (col(ACTUAL) - col(PREDICTION)).alias("error"),
    )


def top_products(
    df: DataFrame, quantity_column: str, count: int = TOP_PRODUCTS
) -> DataFrame:
    """Rank the top ``count`` products by total quantity, breaking ties by lowest id."""
    totals = df.groupBy("product_id").agg(total(quantity_column).alias("total_qty"))
    top_rows = totals.orderBy(desc("total_qty"), "product_id").limit(count).collect()
    return create_local_dataframe(
        df.sparkSession,
        [(rank, *row) for rank, row in enumerate(top_rows, start=1)],
        "product_rank int, product_id string, total_qty bigint",
    )


def top_product_trends(residuals_df: DataFrame, count: int = TOP_PRODUCTS) -> DataFrame:
    """Compute the best sellers' daily actual and predicted totals and their moving averages."""
    rolling_window = date_ordered_window(["product_id"]).rowsBetween(
        1 - SMOOTHING_DAYS, 0
    )
    return (
        residuals_df.join(
            broadcast(top_products(residuals_df, ACTUAL, count)), "product_id"
        )
        .groupBy("product_id", "date", "product_rank")
        .agg(F.sum(ACTUAL).alias(ACTUAL), F.sum(PREDICTION).alias(PREDICTION))
        .withColumns(
            {
                f"actual_mean_{SMOOTHING_DAYS}": avg(ACTUAL).over(rolling_window),
                f"predicted_mean_{SMOOTHING_DAYS}": avg(PREDICTION).over(
                    rolling_window
                ),
            }
        )
    )
