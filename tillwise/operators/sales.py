"""Pricing, time attributes and reports for sales transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, month, struct, trunc

from tillwise.functions.calendar import is_weekend, sale_date, weekday_name
from tillwise.functions.columns import null_to_zero, total
from tillwise.functions.money import divide_half_even, from_cents, sale_cents, to_cents
from tillwise.operators.masters import cost_cents
from tillwise.sources.schemas import SALE_COLUMNS


def add_list_pricing(
    sales: DataFrame, products: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Compute each sale's expected price from the list price and its promotion's discount.

    Adds ``discount_pct``, ``unit_price`` (rounded half-even to the cent) and ``total_amount``.
    Compare these with the charged ``price`` to find point-of-sale pricing discrepancies.
    """
    list_prices = products.select("product_id", to_cents("price").alias("list_cents"))
    discounts = promotions.select("promotion_id", "product_id", "discount")
    discount = null_to_zero("discount")
    unit_cents = divide_half_even(
        col("list_cents") * (100 - discount.cast("long")), 100
    )
    return (
        sales.join(list_prices, "product_id", "left")
        .join(discounts, ["promotion_id", "product_id"], "left")
        .withColumns(
            {
                "discount_pct": discount,
                "unit_price": from_cents(unit_cents),
                "total_amount": from_cents(unit_cents * col("qty")),
            }
        )
        .drop("list_cents", "discount")
    )


def add_time_attributes(sales: DataFrame) -> DataFrame:
    """Add the English weekday name, hour, weekend flag and month from each sale's local time."""
    return sales.withColumns(
        {
            "day_of_week": weekday_name(sale_date()),
            "hour_of_day": hour("datetime"),
            "is_weekend": is_weekend(sale_date()),
            "month": month(sale_date()),
        }
    )


def latest_versions(sales: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each transaction and add ``times_seen``.

    Ties on ``load_date`` are broken by the remaining fields, so the result does not depend on row
    order. Partial aggregation combines duplicates before the shuffle, even for skewed ids.
    Supports streaming DataFrames.
    """
    key, *fields = SALE_COLUMNS
    return (
        sales.groupBy(key)
        .agg(
            F.max(struct("load_date", *fields)).alias("row"),
            count("*").alias("times_seen"),
        )
        .select(
            key, *(f"row.{field}" for field in fields), "row.load_date", "times_seen"
        )
    )


def compute_monthly_gross_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units, revenue and gross profit by month, store and category.

    Sales of products without a cost price add revenue but no profit; ``uncosted_rows`` counts them.
    """
    costs = products.select("product_id", "category", cost_cents().alias("cost_cents"))
    profit_cents = (to_cents("price") - col("cost_cents")) * col("qty")
    return (
        sales.filter(col("price").isNotNull() & col("qty").isNotNull())
        .join(costs, "product_id", "left")
        .groupBy(
            trunc(sale_date(), "month").alias("month_start"), "store_id", "category"
        )
        .agg(
            F.sum("qty").alias("units"),
            from_cents(F.sum(sale_cents())).alias("revenue"),
            from_cents(total(profit_cents)).alias("gross_profit"),
            count_if(col("cost_cents").isNull()).alias("uncosted_rows"),
        )
    )


def build_weekday_hour_profile(sales: DataFrame) -> DataFrame:
    """Aggregate sales by store, weekday and hour, with each group's share of the store's rows."""
    store_row_count = F.sum("sales_rows").over(Window.partitionBy("store_id"))
    return (
        add_time_attributes(sales)
        .groupBy("store_id", "day_of_week", "hour_of_day")
        .agg(
            count("*").alias("sales_rows"),
            total("qty").alias("units"),
            from_cents(total(sale_cents())).alias("revenue"),
        )
        .withColumn("store_share", col("sales_rows") / store_row_count)
    )
