"""Store inventory: deliveries, sell-through, stock balances, and stockout and expiry risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    lit,
    try_divide,
    when,
)

from tillwise.functions.columns import flag, null_to_zero, total
from tillwise.functions.money import from_cents, to_cents
from tillwise.operators.history import date_ordered_window
from tillwise.operators.panel import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    TARGET,
    build_demand_series,
    get_demand_span,
    pack_days,
    filter_product_sales,
    unpack_days,
)
from tillwise.settings import HORIZON_DAYS

RATE_OF_SALE_DAYS = 28
LOT_STORE_KEYS = ["po_id", "store_id"]


def get_store_deliveries(movements: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Return deduplicated stock movements delivered to a store on or before ``as_of``."""
    is_delivered = col("store_id").isNotNull() & (col("transfer_date") <= lit(as_of))
    columns = "stock_movement_id", *LOT_STORE_KEYS, "transfer_date", "qty"
    return movements.filter(is_delivered).select(*columns).distinct()


def compute_batch_sell_through(
    orders: DataFrame, movements: DataFrame, sales: DataFrame, as_of: dt.date | Column
) -> DataFrame:
    """Compute delivered, sold and remaining units and expired stock cost per lot and store."""
    as_of = lit(as_of)
    deliveries = get_store_deliveries(movements, as_of)
    delivered = deliveries.groupBy(*LOT_STORE_KEYS).agg(
        total("qty").alias("delivered_qty")
    )
    sold = sales.groupBy(*LOT_STORE_KEYS).agg(F.sum("qty").alias("sold_qty"))
    lots = orders.select("po_id", "product_id", "expire_date", "po_price_per_unit")

    remaining_qty = greatest(col("delivered_qty") - null_to_zero("sold_qty"), lit(0))
    is_expired = col("expire_date") < as_of
    waste_cost = from_cents(remaining_qty * to_cents("po_price_per_unit"))
    return (
        delivered.join(sold, LOT_STORE_KEYS, "left")
        .join(lots, "po_id")
        .select(
            *LOT_STORE_KEYS,
            "product_id",
            "expire_date",
            "delivered_qty",
            null_to_zero("sold_qty").alias("sold_qty"),
            remaining_qty.alias("remaining_qty"),
            flag(is_expired).alias("expired"),
            when(is_expired, waste_cost).otherwise(0.0).alias("waste_cost"),
        )
    )


def compute_daily_stock_balance(sales: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the demand panel with daily deliveries and a running balance (delivered minus sold).

    Deliveries before the first sale form the opening stock. Expired stock is not deducted.
    """
    span = get_demand_span(sales)
    daily_deliveries = batches.groupBy(
        *SERIES_KEYS, col("available_from").alias("date")
    ).agg(total("qty").alias("delivered_qty"))
    opening_qty = F.sum(when(col("date") < span.first, col("delivered_qty")))
    deliveries = pack_days(
        daily_deliveries, span, "delivered_qty", opening_qty.alias("opening_qty")
    )
    series = (
        build_demand_series(sales, span)
        .join(deliveries, SERIES_KEYS, "left")
        .withColumn("delivered_qty", coalesce("delivered_qty", array()))
    )
    running_window = date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    balance = null_to_zero("opening_qty") + F.sum(
        col("delivered_qty") - col(TARGET)
    ).over(running_window)
    return unpack_days(series, span, [TARGET, "delivered_qty"]).select(
        *SERIES_DAY_KEYS, TARGET, "delivered_qty", balance.alias("balance")
    )


def compute_stockout_risk(
    sales: DataFrame,
    sell_through: DataFrame,
    as_of: dt.date | Column,
    horizon_days: int = HORIZON_DAYS,
    lookback_days: int = RATE_OF_SALE_DAYS,
) -> DataFrame:
    """Compare unexpired stock with expected demand for each product-store pair.

    Demand over the horizon is projected from the recent rate of sale.
    """
    unexpired_stock = (
        sell_through.filter(col("expired") == 0)
        .groupBy(*SERIES_KEYS)
        .agg(F.sum("remaining_qty").alias("on_hand_qty"))
    )
    on_hand_qty = null_to_zero("on_hand_qty")
    expected_qty = col("recent_qty") * horizon_days / lookback_days
    recent_sales = _aggregate_recent_sales(sales, as_of, lookback_days)
    return recent_sales.join(unexpired_stock, SERIES_KEYS, "left").select(
        *SERIES_KEYS,
        on_hand_qty.alias("on_hand_qty"),
        expected_qty.alias("expected_qty"),
        greatest(expected_qty - on_hand_qty, lit(0.0)).alias("shortfall_qty"),
        flag(expected_qty > on_hand_qty).alias("at_risk"),
        try_divide(horizon_days * on_hand_qty, expected_qty).alias("days_of_cover"),
    )


def compute_expiring_stock_risk(
    sales: DataFrame,
    sell_through: DataFrame,
    as_of: dt.date | Column,
    horizon_days: int = HORIZON_DAYS,
    lookback_days: int = RATE_OF_SALE_DAYS,
) -> DataFrame:
    """Return stock expiring within the horizon and the quantity projected to expire unsold.

    Returns one row per product, store and expiry date. Assumes stock sells at the recent rate from
    the day after ``as_of``, first-expired, first-out (FEFO). Cumulative waste is the running maximum
    of cumulative stock in excess of demand, and ``surplus_qty`` is its increase on each expiry date.
    """
    expiring_stock = (
        sell_through.withColumn("days_left", datediff("expire_date", lit(as_of)))
        .filter(col("days_left").between(0, horizon_days) & (col("remaining_qty") > 0))
        .filter(col("product_id").isNotNull())
        .groupBy(*SERIES_KEYS, "expire_date", "days_left")
        .agg(F.sum("remaining_qty").alias("remaining_qty"))
    )
    expiry_window = Window.partitionBy(*SERIES_KEYS).orderBy("expire_date")
    demand = null_to_zero("recent_qty") * col("days_left") / lookback_days
    excess = greatest(F.sum("remaining_qty").over(expiry_window) - demand, lit(0.0))
    surplus = col("waste") - lag("waste", 1, 0.0).over(expiry_window)
    return (
        expiring_stock.join(
            _aggregate_recent_sales(sales, as_of, lookback_days), SERIES_KEYS, "left"
        )
        .withColumn("excess", excess)
        .withColumn("waste", F.max("excess").over(expiry_window))
        .select(*expiring_stock.columns, surplus.alias("surplus_qty"))
    )


def _aggregate_recent_sales(
    sales: DataFrame, as_of: dt.date | Column, lookback_days: int
) -> DataFrame:
    """Sum net units over the ``lookback_days`` days ending on ``as_of``, floored at 0.

    Returns one row for every product-store pair with any sales history.
    """
    recent_qty = total(when(col("age").between(0, lookback_days - 1), col("qty")))
    return (
        filter_product_sales(sales)
        .withColumn("age", datediff(lit(as_of), "date"))
        .groupBy(*SERIES_KEYS)
        .agg(greatest(recent_qty, lit(0)).alias("recent_qty"))
    )
