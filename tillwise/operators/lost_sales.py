"""Stockout periods and estimated lost sales per store and product.

Stock is tracked only on dates when something changes, so neither lots nor series are ever expanded
to one row per day. Sales and deliveries are aggregated by day before any window function, so each
window partition is bounded by the number of dates, however many rows a series has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from tillwise.functions.calendar import sale_date
from tillwise.functions.columns import flag, total
from tillwise.operators.history import date_ordered_window
from tillwise.operators.panel import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    TARGET,
    filter_product_sales,
)
from tillwise.operators.stock import LOT_STORE_KEYS, get_store_deliveries


def get_sellable_periods(
    orders: DataFrame,
    movements: DataFrame,
    sales: DataFrame,
    as_of_date: dt.date | Column,
) -> DataFrame:
    """Return each lot's sellable periods per store. A null ``last_day`` means open-ended.

    A lot is sellable from its first delivery through its expiry, on days when cumulative deliveries
    exceed the units sold before that day. A return can make a lot sellable again, and a lot may
    have several periods. Sales are matched on lot and store, regardless of product.
    """
    inflows = get_store_deliveries(movements, as_of_date).select(
        *LOT_STORE_KEYS,
        col("transfer_date").alias("date"),
        "qty",
        lit(True).alias("arrival"),
    )
    outflows = sales.dropna(subset=LOT_STORE_KEYS).select(
        *LOT_STORE_KEYS, date_add(sale_date(), 1), -col("qty").cast("long"), lit(False)
    )
    running_window = date_ordered_window(LOT_STORE_KEYS)
    last_day = least(date_sub("next_change", 1), "expire_date")
    return (
        inflows.union(outflows)
        .groupBy(*LOT_STORE_KEYS, "date")
        .agg(total("qty").alias("qty"), F.max("arrival").alias("arrival"))
        .select(
            *LOT_STORE_KEYS,
            col("date").alias("first_day"),
            lead("date").over(running_window).alias("next_change"),
            (
                F.max("arrival").over(running_window)
                & (F.sum("qty").over(running_window) > 0)
            ).alias("has_units"),
        )
        .filter("has_units")
        .join(orders.select("po_id", "product_id", "expire_date"), "po_id")
        .select("po_id", *SERIES_KEYS, "first_day", last_day.alias("last_day"))
        .filter(
            "product_id IS NOT NULL AND (last_day IS NULL OR last_day >= first_day)"
        )
    )


def find_stockout_periods(sales: DataFrame, sellable_periods: DataFrame) -> DataFrame:
    """Find each maximal run of days without a sellable lot between a series' first and last sale.

    Each stockout has its dates, ``days`` and any ``sold_qty`` recorded during it. It also has the
    series' ``stocked_days`` and the ``stocked_qty`` sold on them, both null if never in stock.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    is_stocked = col("stocked")
    window_columns = {
        "spell": F.sum(flag(is_stocked)).over(date_ordered_window()),
        "stocked_days": F.sum(when(is_stocked, col("days"))).over(series_window),
        "stocked_qty": F.sum(when(is_stocked, col(TARGET))).over(series_window),
    }
    return (
        _split_at_change_dates(sales, sellable_periods)
        .withColumns(window_columns)
        .filter(~is_stocked)
        .groupBy(*SERIES_KEYS, *window_columns)
        .agg(
            F.min("date").alias("start_date"),
            F.max(date_add("date", col("days") - 1)).alias("end_date"),
            F.sum("days").cast("int").alias("days"),
            F.sum(TARGET).alias("sold_qty"),
        )
        .drop("spell")
    )


def estimate_lost_sales(stockouts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each stockout's loss as expected sales at the in-stock rate minus actual sales.

    The loss is floored at 0 and valued at list price. It is null for a series that was never in
    stock; ``lost_revenue`` is also null when the price is missing.
    """
    stocked_qty = col("stocked_qty")
    stocked_days = col("stocked_days")
    # Use integer arithmetic until the final division so that a stockout with no loss is exactly 0.
    lost_qty = (
        greatest(col("days") * stocked_qty - col("sold_qty") * stocked_days, lit(0))
        / stocked_days
    )
    return stockouts.join(
        products.select("product_id", "price"), "product_id", "left"
    ).select(
        *stockouts.drop(stocked_qty, stocked_days).columns,
        (stocked_qty / stocked_days).alias("usual_daily_qty"),
        lost_qty.alias("lost_qty"),
        (lost_qty * col("price")).alias("lost_revenue"),
    )


def _split_at_change_dates(sales: DataFrame, sellable_periods: DataFrame) -> DataFrame:
    """Split each series, from first to last sale, on every sale date or change in sellable lots."""
    boundaries = array(
        struct(col("first_day").alias("date"), lit(1).alias("lots")),
        struct(date_add("last_day", 1).alias("date"), lit(-1).alias("lots")),
    )
    lot_changes = sellable_periods.select(*SERIES_KEYS, inline(boundaries)).dropna()
    sale_events = filter_product_sales(sales).select(
        *SERIES_DAY_KEYS, "qty", col("date").alias("sale")
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    running_window = date_ordered_window()
    interval_days = datediff(least("next_date", date_add("last_sale", 1)), "date")
    return (
        sale_events.unionByName(lot_changes, allowMissingColumns=True)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            total("qty").alias(TARGET),
            total("lots").alias("lots"),
            F.max("sale").alias("sale"),
        )
        .select(
            *SERIES_DAY_KEYS,
            TARGET,
            (F.sum("lots").over(running_window) > 0).alias("stocked"),
            lead("date").over(running_window).alias("next_date"),
            F.min("sale").over(series_window).alias("first_sale"),
            F.max("sale").over(series_window).alias("last_sale"),
        )
        .filter("date BETWEEN first_sale AND last_sale")
        .select(*SERIES_DAY_KEYS, TARGET, "stocked", interval_days.alias("days"))
    )
