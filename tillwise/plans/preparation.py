"""Derived columns and data cleaning for master data, sales, orders and promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions.calendar import last_sale_date
from tillwise.operators import masters, promotions, sales, supply
from tillwise.sources.tables import RetailTables


def product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's cost price, perishable flag and price tier."""
    products = masters.add_product_attributes(RetailTables(spark, data_dir).products)
    return products.select("product_id", "cost_price", "is_perishable", "price_tier")


def taxonomy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hierarchy path of every product, store, customer and warehouse."""
    tables = RetailTables(spark, data_dir)
    return masters.build_taxonomy_paths(
        tables.products, tables.stores, tables.customers, tables.warehouses
    )


def sale_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's charged price and the price expected from its list price and promotion."""
    tables = RetailTables(spark, data_dir)
    return sales.add_list_pricing(
        tables.sales, tables.products, tables.promotions
    ).select(
        "transaction_id",
        "product_id",
        "qty",
        col("price").alias("charged_price"),
        "discount_pct",
        "unit_price",
        "total_amount",
    )


def sale_time_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's weekday name, hour, weekend flag and month."""
    sale_timestamps = RetailTables(spark, data_dir).sales.select(
        "transaction_id", "datetime"
    )
    return sales.add_time_attributes(sale_timestamps)


def po_cost_and_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase order's total cost and nominal expiry date based on shelf life."""
    tables = RetailTables(spark, data_dir)
    orders = supply.add_order_cost_and_expiry(tables.orders, tables.products)
    return orders.select("po_id", "product_id", "po_price_total", "nominal_expire_date")


def clamp_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp promotion end, order arrival and store transfer dates to their valid ranges."""
    tables = RetailTables(spark, data_dir)
    period_end = last_sale_date(tables.sales)
    return supply.clamp_dates(
        tables.promotions, tables.orders, tables.movements, period_end
    )


def store_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches each store received, with their sellable date ranges."""
    tables = RetailTables(spark, data_dir)
    return supply.get_store_batches(tables.orders, tables.movements)


def attribute_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale to the highest-discount promotion active for its product on that date."""
    tables = RetailTables(spark, data_dir)
    transactions = tables.sales.select("transaction_id", "datetime", "product_id")
    attributed = promotions.attribute_promotions(transactions, tables.promotions)
    return attributed.select(
        *transactions.columns, "attributed_promotion_id", "discount_pct"
    )


def open_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotions that are active or upcoming as of the last sale date."""
    tables = RetailTables(spark, data_dir)
    campaigns = tables.promotions.select(
        "promotion_id",
        "product_id",
        "promotion_type",
        "discount",
        "start_date",
        "end_date",
    )
    return promotions.filter_open_promotions(campaigns, last_sale_date(tables.sales))
