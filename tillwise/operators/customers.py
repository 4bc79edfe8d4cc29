"""Purchase behaviour metrics per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, extract, lit

from tillwise.functions.calendar import sale_date
from tillwise.functions.columns import null_to_zero
from tillwise.functions.money import (
    divide_half_even,
    from_cents,
    rounded_ratio,
    sale_cents,
)

NEVER_BOUGHT = -1


def filter_card_sales(sales_df: DataFrame) -> DataFrame:
    """Return the sales with a non-null ``customer_id``."""
    return sales_df.filter(col("customer_id").isNotNull())


def promoted_share() -> Column:
    """Return an aggregate expression for the share of sales with a promotion, to four decimals."""
    return rounded_ratio(count("promotion_id"), count("*"), 4)


def compute_customer_behaviour(sales_df: DataFrame) -> DataFrame:
    """Compute nine behaviour metrics for each customer with at least one purchase.

    Nulls are ignored, and a metric with no values defaults to 0. ``purchase_frequency`` is the
    number of sales per active day. ``days_since_last_purchase`` counts whole 24-hour periods back
    from the latest sale in the dataset.
    """
    spend_cents = F.sum(sale_cents())
    metrics = {
        "total_purchases": count("*"),
        "total_spend": null_to_zero(from_cents(spend_cents)),
        "avg_basket_size": null_to_zero(
            from_cents(divide_half_even(spend_cents, count(sale_cents())))
        ),
        "purchase_frequency": rounded_ratio(count("*"), count_distinct(sale_date()), 2),
        "last_purchase": F.max("datetime"),
        "unique_products": count_distinct("product_id"),
        "unique_stores": count_distinct("store_id"),
        "avg_qty_per_txn": null_to_zero(rounded_ratio(F.sum("qty"), count("qty"), 2)),
        "promo_sensitivity": promoted_share(),
    }
    recency = sales_df.agg(F.max("datetime")).scalar() - col("last_purchase")
    return (
        filter_card_sales(sales_df)
        .groupBy("customer_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("last_purchase", extract(lit("DAY"), recency).cast("long"))
        .withColumnRenamed("last_purchase", "days_since_last_purchase")
    )


def refresh_profiles(customers_df: DataFrame, behaviour_df: DataFrame) -> DataFrame:
    """Join `compute_customer_behaviour` metrics to the customer master, replacing existing ones.

    Customers with no purchases get -1 for ``days_since_last_purchase`` and 0 for all other metrics.
    """
    defaults = dict.fromkeys(behaviour_df.drop("customer_id").columns, 0)
    defaults["days_since_last_purchase"] = NEVER_BOUGHT
    return (
        customers_df.drop(*defaults)
        .join(behaviour_df, "customer_id", "left")
        .fillna(defaults)
    )
