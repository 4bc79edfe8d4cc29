"""Feature table for the demand model, covering historical and future dates."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from tillwise.functions.calendar import DateSpan, calendar_columns, sale_date
from tillwise.operators.encoding import CategoryCodes
from tillwise.operators.expiry import (
    EXPIRY_FEATURES,
    add_expiry_features,
    join_expiry_calendars,
    read_expiry_calendars,
)
from tillwise.operators.history import (
    drop_warmup_rows,
    roll_and_unpack,
    can_share_rolling_block,
    unpack_with_history,
)
from tillwise.operators.masters import add_product_attributes
from tillwise.operators.panel import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    TARGET,
    add_master_attributes,
    build_demand_series,
    get_demand_span,
    spread_series,
    unpack_days,
)
from tillwise.operators.promotions import PROMOTION_FEATURES, add_promotion_features
from tillwise.operators.supply import get_lot_transfers
from tillwise.settings import HORIZON_DAYS, DemandSettings
from tillwise.sources.tables import RetailTables

# The only features recomputed for each date when a snapshot is carried over the forecast horizon.
MOVING_CALENDAR_FEATURES = ("day_of_week", "day_of_month", "month", "is_weekend")


@dataclass(frozen=True)
class DemandInputs:
    """Source tables for the demand features, and the date range covered by the sales."""

    sales: DataFrame
    products: DataFrame
    stores: DataFrame
    promotions: DataFrame
    batches: DataFrame
    span: DateSpan

    @classmethod
    def from_tables(
        cls, tables: RetailTables, end_date: dt.date | None = None
    ) -> DemandInputs:
        """Build the inputs, dropping sales after ``end_date``. Other tables are not filtered."""
        sales_df = (
            tables.sales
            if end_date is None
            else tables.sales.filter(sale_date() <= end_date)
        )
        return cls(
            sales=sales_df,
            products=add_product_attributes(tables.products),
            stores=tables.stores,
            promotions=tables.promotions,
            batches=get_lot_transfers(tables.orders, tables.movements),
            span=get_demand_span(sales_df),
        )


def build_panel_with_attributes(
    sales_df: DataFrame,
    products_df: DataFrame,
    stores_df: DataFrame,
    span: DateSpan,
    partitions: int | None = None,
) -> DataFrame:
    """Build the demand panel, joining product and store attributes once per series."""
    series_df = add_master_attributes(
        build_demand_series(sales_df, span), products_df, stores_df
    )
    return unpack_days(series_df, span, partitions=partitions)


def add_date_features(
    df: DataFrame, inputs: DemandInputs, span: DateSpan, partitions: int | None = None
) -> DataFrame:
    """Add or replace the features that are known in advance: calendar, expiry and promotions."""
    with_expiry_df = add_expiry_features(
        df, inputs.batches, span, partitions=partitions
    )
    return _add_promotions_and_calendar(with_expiry_df, inputs, span)


def build_demand_features(
    inputs: DemandInputs,
    settings: DemandSettings = DemandSettings(),
    last_days: int | None = None,
    partitions: int | None = None,
    codes: CategoryCodes | None = None,
    any_order: bool = False,
) -> DataFrame:
    """Build the target and all features for each product, store and day after the warm-up period.

    If ``last_days`` is set, only those days and their lookback window are expanded. If ``codes`` is
    set, the `CategoryCodes.apply` columns are added too, with one lookup per series. Each partition
    is sorted by series; ``any_order`` skips that sort when the rolling windows allow it.
    """
    output_span = inputs.span if last_days is None else inputs.span.tail(last_days)
    history_span = inputs.span.tail(output_span.days + settings.lookback_days)
    packed_df = build_demand_series(inputs.sales, history_span)
    series_df = add_master_attributes(packed_df, inputs.products, inputs.stores)
    series_df = codes.apply(series_df) if codes else series_df
    series_columns = series_df.drop(*SERIES_KEYS).columns
    if (
        skip_sort := any_order
        and history_span.days > 0
        and can_share_rolling_block(settings.windows)
    ):
        partitioned_df = spread_series(series_df, partitions)
        series_df = join_expiry_calendars(
            partitioned_df, inputs.batches, output_span, partitions=partitions
        )
    unpack = roll_and_unpack if skip_sort else unpack_with_history
    history_df = unpack(
        series_df, history_span, settings.lags, settings.windows, partitions
    )
    df = drop_warmup_rows(history_df, settings.lags).filter(
        col("date") >= output_span.first
    )
    if skip_sort:
        df = _add_promotions_and_calendar(
            read_expiry_calendars(df, output_span), inputs, output_span
        )
    else:
        df = add_date_features(df, inputs, output_span, partitions)
    return df.select(
        *SERIES_DAY_KEYS,
        *series_columns,
        *calendar_columns("date"),
        *history_df.drop("date", *series_df.columns).columns,
        *PROMOTION_FEATURES,
        *EXPIRY_FEATURES,
    )


def carry_forward(
    snapshot_df: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Repeat a single-day feature snapshot for each day of the forecast horizon.

    ``date`` becomes the forecast date and ``snapshot_date`` holds the original date. All features
    except `MOVING_CALENDAR_FEATURES` keep their snapshot values.
    """
    feature_columns = snapshot_df.drop(*SERIES_DAY_KEYS, TARGET).columns
    calendar_exprs = calendar_columns("date")
    return (
        spread_series(snapshot_df)
        .withColumn("_ahead", explode(sequence(lit(1), lit(horizon_days))))
        .select(
            *SERIES_KEYS,
            date_add("date", "_ahead").alias("date"),
            col("date").alias("snapshot_date"),
            *feature_columns,
        )
        .withColumns({name: calendar_exprs[name] for name in MOVING_CALENDAR_FEATURES})
    )


def _add_promotions_and_calendar(
    df: DataFrame, inputs: DemandInputs, span: DateSpan
) -> DataFrame:
    with_promotions_df = add_promotion_features(df, inputs.promotions, span)
    return with_promotions_df.withColumns(calendar_columns("date"))
