"""Sales, margin, promotion and inventory reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.calendar import last_sale_date
from tillwise.operators import (
    baskets,
    profiling,
    promotions,
    replenishment,
    sales,
    stock,
)
from tillwise.operators.lost_sales import (
    get_sellable_periods,
    find_stockout_periods,
    estimate_lost_sales,
)
from tillwise.operators.supply import get_store_batches
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables
from tillwise.workspace import checkpoint


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's daily demand during a promotion with its non-promotion baseline."""
    tables = RetailTables(spark, data_dir)
    return promotions.compute_promotion_uplift(tables.sales, tables.promotions)


def gross_profit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and gross profit by month, store and category."""
    tables = RetailTables(spark, data_dir)
    return sales.compute_monthly_gross_profit(tables.sales, tables.products)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each store's sales by weekday and hour to show weekend and rush-hour peaks."""
    return sales.build_weekday_hour_profile(RetailTables(spark, data_dir).sales)


def basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often two products share a basket, to identify bundle candidates."""
    return baskets.compute_basket_affinity(RetailTables(spark, data_dir).sales)


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product, by month and over the full history."""
    return profiling.approx_product_reach(RetailTables(spark, data_dir).sales)


def batch_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sell-through per batch and store, including the cost of expired unsold stock."""
    tables = RetailTables(spark, data_dir)
    as_of_date = last_sale_date(tables.sales)
    return stock.compute_batch_sell_through(
        tables.orders, tables.movements, tables.sales, as_of_date
    )


def daily_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily running balance of units delivered minus sold, per product and store."""
    tables = RetailTables(spark, data_dir)
    return stock.compute_daily_stock_balance(
        tables.sales, get_store_batches(tables.orders, tables.movements)
    )


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether unexpired stock covers the next 14 days of demand, per product and store."""
    sales_df = RetailTables(spark, data_dir).sales
    return stock.compute_stockout_risk(
        sales_df, batch_sell_through(spark, data_dir), last_sale_date(sales_df)
    )


def expiring_stock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock expiring within 14 days and the projected surplus to mark down."""
    sales_df = RetailTables(spark, data_dir).sales
    batches_df = batch_sell_through(spark, data_dir)
    return stock.compute_expiring_stock_risk(
        sales_df, batches_df, last_sale_date(sales_df)
    )


def store_replenishment_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the warehouse transfers and reorders needed to cover the next 14 days."""
    tables = RetailTables(spark, data_dir)
    as_of_date = last_sale_date(tables.sales)
    warehouse_stock_df = replenishment.get_available_warehouse_stock(
        tables.orders, tables.movements, as_of_date
    )
    allocations_df = checkpoint(
        replenishment.allocate_stock(stockout_risk(spark, data_dir), warehouse_stock_df)
    )
    Outputs(spark, output_dir, data_dir).publish("store_replenishment", allocations_df)
    return allocations_df


def stockout_lost_sales_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all historical stockout periods with their estimated lost units and revenue."""
    tables = RetailTables(spark, data_dir)
    as_of_date = last_sale_date(tables.sales)
    sellable_df = get_sellable_periods(
        tables.orders, tables.movements, tables.sales, as_of_date
    )
    lost_sales_df = checkpoint(
        estimate_lost_sales(
            find_stockout_periods(tables.sales, sellable_df), tables.products
        )
    )
    Outputs(spark, output_dir, data_dir).publish("stockout_lost_sales", lost_sales_df)
    return lost_sales_df
