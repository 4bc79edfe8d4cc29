"""Model-based and baseline demand forecasts, and their high-demand flags."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_list,
    datediff,
    explode,
    first,
    get,
    greatest,
    inline,
    lit,
    percentile_approx,
    reverse,
    sequence,
    sort_array,
    struct,
    weekday,
    when,
)

from tillwise.functions.arrays import densify
from tillwise.functions.calendar import DateSpan
from tillwise.functions.columns import flag, total
from tillwise.operators.demand_features import (
    DemandInputs,
    add_date_features,
    carry_forward,
)
from tillwise.operators.demand_model import PREDICTION
from tillwise.operators.history import build_next_day_features
from tillwise.operators.ordering import exact_quantiles
from tillwise.operators.panel import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    TARGET,
    build_demand_series,
    filter_product_sales,
)
from tillwise.settings import HORIZON_DAYS, DemandSettings
from tillwise.workspace import checkpoint

# The high-demand threshold is the forecast's 90th percentile, subject to a floor in units per day.
HIGH_DEMAND_SHARE = Fraction(9, 10)
HIGH_DEMAND_FLOOR = 0.05

BASELINE_WEEKS = 4
FORECAST_KEY = [*SERIES_KEYS, "forecast_date"]

Predictor = Callable[[DataFrame], DataFrame]
"""A function that adds ``predicted_qty`` to feature rows, such as `DemandModel.predict`."""


def forecast(predict: Predictor, future_features: DataFrame) -> DataFrame:
    """Score feature rows for future dates, clipping negative predictions to zero."""
    return (
        predict(future_features)
        .withColumn(PREDICTION, greatest(PREDICTION, lit(0.0)))
        .withColumnRenamed("date", "forecast_date")
    )


def forecast_with_high_demand_flags(
    predict: Predictor, snapshot: DataFrame, horizon_days: int
) -> DataFrame:
    """Forecast the days after ``snapshot`` from its feature rows, and flag high demand."""
    predictions = forecast(predict, carry_forward(snapshot, horizon_days))
    return flag_high_demand(predictions.select(*FORECAST_KEY, PREDICTION))


def build_horizon_features(
    snapshot: DataFrame, inputs: DemandInputs, horizon_days: int
) -> DataFrame:
    """Carry the snapshot forward, recomputing calendar, promotion and expiry features per day."""
    horizon = inputs.span.following(horizon_days)
    return add_date_features(carry_forward(snapshot, horizon_days), inputs, horizon)


def recursive_forecast(
    predict: Predictor,
    horizon_features: DataFrame,
    inputs: DemandInputs,
    settings: DemandSettings = DemandSettings(),
    static_features: Sequence[str] = (),
) -> DataFrame:
    """Score `build_horizon_features` rows day by day, feeding each prediction into the history.

    The state of each series is one row with its recent demand and remaining days, so a step needs
    no shuffle. The result includes the features used and numbers the days in ``horizon_day``.
    ``static_features`` must be constant within a series; they are stored once instead of per day.
    """
    lookback = inputs.span.tail(settings.lookback_days)
    latest_first = reverse(densify(TARGET, lookback.days)).cast("array<double>")
    histories = build_demand_series(inputs.sales, lookback).select(
        *SERIES_KEYS, latest_first.alias("_history")
    )
    history_features = build_next_day_features(
        col("_history"), settings.lags, settings.windows
    )
    known_columns = horizon_features.drop(*SERIES_DAY_KEYS, *history_features).columns
    static_columns = [
        name for name in known_columns if name in ("snapshot_date", *static_features)
    ]
    day_struct = struct(
        "date", *(name for name in known_columns if name not in static_columns)
    )
    packed_features = horizon_features.groupBy(*SERIES_KEYS).agg(
        sort_array(collect_list(day_struct)).alias("_days"),
        first(struct(*static_columns)).alias("_fixed"),
    )

    state = checkpoint(histories.join(packed_features.hint("merge"), SERIES_KEYS))
    daily_forecasts = []
    for _ in range(settings.horizon_days):
        day_features = state.select(
            *SERIES_KEYS,
            "_fixed",
            "_fixed.*",
            inline(F.slice("_days", 1, 1)),
            F.slice("_days", 2, settings.horizon_days).alias("_days"),
            "_history",
        ).select(*SERIES_DAY_KEYS, *known_columns, "_fixed", "_days", "_history")
        day_forecast = checkpoint(
            forecast(predict, day_features.withColumns(history_features))
        )
        state = day_forecast.withColumn(
            "_history", array_prepend("_history", col(PREDICTION))
        )
        daily_forecasts.append(day_forecast.drop("_fixed", "_days", "_history"))
    horizon_day = datediff("forecast_date", "snapshot_date")
    return reduce(DataFrame.union, daily_forecasts).withColumn(
        "horizon_day", horizon_day
    )


def forecast_by_weekday_mean(
    sales: DataFrame, span: DateSpan, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast a baseline: each series' mean demand per weekday over the last four weeks."""
    lookback = span.tail(7 * BASELINE_WEEKS)
    lookback_weekday = when(lookback.contains("date"), weekday("date"))
    weekday_totals = (
        total(when(lookback_weekday == day, col("qty"))) for day in range(7)
    )
    forecast_date = span.following(horizon_days).date_at("ahead")
    mean = greatest(get("weekday_qty", weekday(forecast_date)), lit(0)) / BASELINE_WEEKS
    return (
        filter_product_sales(sales)
        .groupBy(*SERIES_KEYS)
        .agg(array(*weekday_totals).alias("weekday_qty"))
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .select(
            *SERIES_KEYS, forecast_date.alias("forecast_date"), mean.alias(PREDICTION)
        )
    )


def flag_high_demand(predictions: DataFrame) -> DataFrame:
    """Add ``high_demand_flag`` using the exact global 90th percentile. Ties are all flagged."""
    checkpointed = checkpoint(predictions)
    percentile = exact_quantiles(checkpointed, [PREDICTION], [HIGH_DEMAND_SHARE])[
        PREDICTION
    ]
    threshold = max([HIGH_DEMAND_FLOOR, *percentile])
    return checkpointed.withColumn(
        "high_demand_flag", flag(col(PREDICTION) >= threshold)
    )


def flag_high_demand_approx(
    predictions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Like `flag_high_demand`, but using ``p90_estimate``, with rank error ``1 / accuracy``."""
    checkpointed = checkpoint(predictions)
    approx_percentile = percentile_approx(
        PREDICTION, float(HIGH_DEMAND_SHARE), accuracy
    )
    estimate = lit(checkpointed.agg(approx_percentile).first()[0]).cast("double")
    is_high = col(PREDICTION) >= greatest(estimate, lit(HIGH_DEMAND_FLOOR))
    return checkpointed.withColumns(
        {"p90_estimate": estimate, "high_demand_flag": flag(is_high)}
    )
