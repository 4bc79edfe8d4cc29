"""Allocate warehouse stock to stores with a projected shortfall."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, last, lead, lit, struct, when

from tillwise.functions.columns import null_to_zero


def get_available_warehouse_stock(
    orders: DataFrame, movements: DataFrame, as_of: dt.date | Column
) -> DataFrame:
    """Return lots received by ``as_of`` and expiring after it, with their unshipped ``free_qty``."""
    as_of = lit(as_of)
    shipped_totals = (
        movements.filter(col("transfer_date") <= as_of)
        .select("stock_movement_id", "po_id", "qty")
        .distinct()
        .groupBy("po_id")
        .agg(F.sum("qty").alias("sent_qty"))
    )
    free_qty = (null_to_zero("qty") - null_to_zero("sent_qty")).alias("free_qty")
    return (
        orders.filter((col("arrival_date") <= as_of) & (col("expire_date") > as_of))
        .join(shipped_totals, "po_id", "left")
        .select("product_id", "po_id", "warehouse_id", "expire_date", free_qty)
        .filter(col("product_id").isNotNull() & (col("free_qty") > 0))
    )


def allocate_stock(risk: DataFrame, lots: DataFrame) -> DataFrame:
    """Allocate ``lots`` to `compute_stockout_risk` shortfalls; unmet demand becomes a ``reorder``.

    Per product, the store with the fewest days of cover is filled first, from the earliest-expiring
    lot (FEFO). The running totals of demand and supply are merged, and each interval between
    consecutive totals becomes one allocation row. This takes one sort and avoids a cross join of
    stores and lots.
    """

    def compute_running_total(units: Column, *order: str) -> Column:
        return (
            F.sum(units)
            .over(Window.partitionBy("product_id").orderBy(*order))
            .alias("end")
        )

    demand = risk.filter(col("shortfall_qty") > 0).select(
        "product_id",
        "store_id",
        compute_running_total(ceil("shortfall_qty"), "days_of_cover", "store_id"),
    )
    supply = lots.select(
        "product_id",
        struct("po_id", "warehouse_id", "expire_date").alias("lot"),
        compute_running_total(col("free_qty"), "expire_date", "po_id"),
    )
    descending_window = Window.partitionBy("product_id").orderBy(desc("end"))
    intervals = demand.unionByName(supply, allowMissingColumns=True).select(
        "product_id",
        last("store_id", ignorenulls=True).over(descending_window).alias("store_id"),
        last("lot", ignorenulls=True).over(descending_window).alias("lot"),
        (col("end") - lead("end", 1, 0).over(descending_window)).alias("qty"),
    )
    return intervals.filter(col("store_id").isNotNull() & (col("qty") > 0)).select(
        "product_id",
        "store_id",
        "lot.po_id",
        when(col("lot").isNull(), "reorder").otherwise("transfer").alias("action"),
        "lot.warehouse_id",
        "lot.expire_date",
        "qty",
    )
