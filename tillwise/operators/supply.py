"""Purchase orders and lot transfers to stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, date_sub, least, lit, when

from tillwise.functions.money import from_cents, to_cents


def add_order_cost_and_expiry(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``po_price_total`` and ``nominal_expire_date`` (manufacturing date plus shelf life)."""
    return (
        orders.join(
            products.select("product_id", "shelf_life_days"), "product_id", "left"
        )
        .withColumns(
            {
                "po_price_total": from_cents(
                    to_cents("po_price_per_unit") * col("qty")
                ),
                "nominal_expire_date": date_add(
                    "manufacturing_date", "shelf_life_days"
                ),
            }
        )
        .drop("shelf_life_days")
    )


def get_lot_transfers(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Inner-join stock movements to orders, adding each lot's product and availability dates.

    Duplicate movements are preserved; `get_store_batches` deduplicates them.
    """
    lots = orders.select("po_id", "product_id", "expire_date")
    return movements.join(lots, "po_id").select(
        "stock_movement_id",
        "po_id",
        "product_id",
        "store_id",
        col("transfer_date").alias("available_from"),
        col("expire_date").alias("available_until"),
        "qty",
    )


def get_store_batches(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the batches received by stores: `get_lot_transfers` on deduplicated movements."""
    transfers = movements.select(
        "stock_movement_id", "po_id", "store_id", "transfer_date", "qty"
    )
    return get_lot_transfers(orders, transfers.distinct())


def clamp_dates(
    promotions: DataFrame,
    orders: DataFrame,
    movements: DataFrame,
    period_end: dt.date | Column,
) -> DataFrame:
    """Return original and clamped dates for promotion ends, order arrivals and store transfers.

    Promotion end dates are capped at ``period_end`` and arrival dates at the lot's expiry. A transfer
    after expiry moves to the day before expiry, but no transfer can precede the warehouse receipt
    date. Null dates stay null and null bounds are ignored.
    """
    transfers = (
        movements.select("stock_movement_id", "po_id", "receive_date", "transfer_date")
        .distinct()
        .join(orders.select("po_id", "product_id", "expire_date"), "po_id", "left")
    )
    expire_date = col("expire_date")
    receive_date = col("receive_date")
    transfer_date = col("transfer_date")
    capped_transfer = when(
        transfer_date > expire_date, date_sub(expire_date, 1)
    ).otherwise(transfer_date)
    clamped_transfer = when(capped_transfer < receive_date, receive_date).otherwise(
        capped_transfer
    )
    clamped_end = _cap_date(col("end_date"), lit(period_end))
    clamped_arrival = _cap_date(col("arrival_date"), expire_date)
    return (
        _select_clamped_dates(
            promotions, "promotion_end", "promotion_id", col("end_date"), clamped_end
        )
        .unionByName(
            _select_clamped_dates(
                orders, "po_arrival", "po_id", col("arrival_date"), clamped_arrival
            )
        )
        .unionByName(
            _select_clamped_dates(
                transfers,
                "stock_transfer",
                "stock_movement_id",
                transfer_date,
                clamped_transfer,
            )
        )
    )


def _cap_date(date: Column, max_date: Column) -> Column:
    return when(date.isNotNull(), least(date, max_date))


def _select_clamped_dates(
    df: DataFrame, kind: str, id_column: str, original: Column, clamped: Column
) -> DataFrame:
    return df.select(
        lit(kind).alias("kind"),
        col(id_column).alias("record_id"),
        "product_id",
        original.alias("original_date"),
        clamped.alias("clamped_date"),
    )
