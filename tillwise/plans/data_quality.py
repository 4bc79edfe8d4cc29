"""Data quality checks and summary statistics for an input dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import quality
from tillwise.sources.tables import RetailTables


def data_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PASS or FAIL, with a count, for orphan key, promotion date and lot date order checks."""
    tables = RetailTables(spark, data_dir)
    master_keys = quality.get_master_keys(
        tables.products, tables.stores, tables.customers
    )
    return quality.build_quality_report(
        tables.sales, master_keys, tables.promotions, tables.orders
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts, the sales date range, total revenue and the mean sale amount."""
    tables = RetailTables(spark, data_dir)
    other_tables = {
        "product": tables.products,
        "store": tables.stores,
        "customer": tables.customers,
        "warehouse": tables.warehouses,
        "promotion": tables.promotions,
        "purchase_order": tables.orders,
        "stock_movement": tables.movements,
    }
    return quality.summarise_dataset(tables.sales, other_tables)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product, store and customer ids that sales use but the masters lack."""
    tables = RetailTables(spark, data_dir)
    master_keys = quality.get_master_keys(
        tables.products, tables.stores, tables.customers
    )
    return quality.orphan_keys(tables.sales, master_keys)


def promo_window_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promoted sales whose date or product is not covered by their promotion."""
    tables = RetailTables(spark, data_dir)
    return quality.find_promo_window_violations(tables.sales, tables.promotions).select(
        "transaction_id",
        "product_id",
        "promotion_id",
        "sale_date",
        "problem",
        "days_outside",
    )


def po_date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase orders whose dates are missing or out of order."""
    return quality.find_po_date_order_violations(RetailTables(spark, data_dir).orders)


def sale_batch_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that reference an incorrect, undelivered or expired lot."""
    tables = RetailTables(spark, data_dir)
    violations = quality.find_sale_batch_violations(
        tables.sales, tables.orders, tables.movements
    )
    return violations.select(
        "transaction_id", "store_id", "po_id", "sale_date", "problem"
    )
