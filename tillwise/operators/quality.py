"""Data quality checks across sales, master data, promotions, purchase orders and stock movements.

Ids are compared exactly: differences in case or whitespace are errors that should be reported.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from tillwise.functions.calendar import sale_date
from tillwise.functions.columns import flag, total
from tillwise.functions.money import from_cents, sale_cents
from tillwise.workspace import prepare_lookup_table

KEY_KINDS = ("product", "store", "customer")
_KEY_COLUMNS = ["key_kind", "key_value"]


def get_master_keys(
    products: DataFrame, stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return all ids from the three master tables as ``(key_kind, key_value)``."""
    keys = (
        master.select(lit(kind), f"{kind}_id").toDF(*_KEY_COLUMNS)
        for kind, master in zip(KEY_KINDS, (products, stores, customers))
    )
    return reduce(DataFrame.unionByName, keys)


def orphan_keys(
    sales: DataFrame, master_keys: DataFrame, *group_columns: str
) -> DataFrame:
    """Find ids used in sales but missing from `get_master_keys`.

    Reports row counts and first and last timestamps, per ``group_columns`` if given. One scan
    covers all three key kinds, and ids are aggregated before the anti-join with the master keys.
    """
    stacked_keys = stack(
        lit(len(KEY_KINDS)),
        *(column for kind in KEY_KINDS for column in (lit(kind), col(f"{kind}_id"))),
    )
    return (
        sales.select(*group_columns, "datetime", stacked_keys.alias(*_KEY_COLUMNS))
        .filter(col("key_value").isNotNull())
        .groupBy(*_KEY_COLUMNS, *group_columns)
        .agg(
            count("*").alias("sales_rows"),
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
        )
        .join(master_keys, _KEY_COLUMNS, "left_anti")
    )


def find_promo_window_violations(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Find promoted sales outside their campaign's dates, or for a product it does not cover."""
    campaigns = promotions.select(
        "promotion_id",
        "product_id",
        "start_date",
        "end_date",
        lit(True).alias("covered"),
    )
    days_early = datediff("start_date", sale_date())
    days_late = datediff(sale_date(), "end_date")
    violation_type = (
        when(col("covered").isNull(), "unmatched")
        .when(days_early > 0, "before_start")
        .when(days_late > 0, "after_end")
    )
    return (
        sales.filter(col("promotion_id").isNotNull())
        .join(campaigns, ["promotion_id", "product_id"], "left")
        .select(
            *sales.columns,
            sale_date().alias("sale_date"),
            violation_type.alias("problem"),
            when(days_early > 0, days_early)
            .when(days_late > 0, days_late)
            .alias("days_outside"),
        )
        .filter(col("problem").isNotNull())
    )


def find_po_date_order_violations(orders: DataFrame) -> DataFrame:
    """Find purchase orders with missing or out-of-sequence dates, flagged by violation type.

    The expected sequence is manufacturing, order, arrival, expiry.
    """
    manufacturing_date, po_date, arrival_date, expire_date = map(
        col, ("manufacturing_date", "po_date", "arrival_date", "expire_date")
    )
    violations = {
        "missing_date": manufacturing_date.isNull()
        | po_date.isNull()
        | arrival_date.isNull()
        | expire_date.isNull(),
        "ordered_before_made": po_date < manufacturing_date,
        "arrived_before_ordered": arrival_date < po_date,
        "expired_before_arrival": expire_date < arrival_date,
    }
    flagged = orders.select(
        "po_id",
        *(flag(condition).alias(name) for name, condition in violations.items()),
    )
    return flagged.filter(greatest(*violations) == 1)


def find_sale_batch_violations(
    sales: DataFrame, orders: DataFrame, movements: DataFrame
) -> DataFrame:
    """Find sales whose lot is unknown, for another product, not yet in the store, or expired."""
    lots = orders.select(
        "po_id",
        col("product_id").alias("lot_product"),
        "expire_date",
        lit(True).alias("known"),
    )
    first_transfers = movements.groupBy("po_id", "store_id").agg(
        F.min("transfer_date").alias("first_transfer"), lit(True).alias("delivered")
    )
    violation_type = (
        when(col("known").isNull(), "unknown_order")
        .when(col("product_id") != col("lot_product"), "wrong_product")
        .when(col("delivered").isNull(), "not_delivered")
        .when(sale_date() < col("first_transfer"), "before_transfer")
        .when(sale_date() > col("expire_date"), "after_expiry")
    )
    return (
        sales.filter(col("po_id").isNotNull())
        .join(lots, "po_id", "left")
        .join(prepare_lookup_table(first_transfers), ["po_id", "store_id"], "left")
        .select(
            *sales.columns,
            sale_date().alias("sale_date"),
            violation_type.alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )


def build_quality_report(
    sales: DataFrame, master_keys: DataFrame, promotions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the status and failure count for each of the five checks.

    A promotion that does not cover the product sold has no date range to validate against. Such
    sales are counted as ``unmatched`` and do not fail the check.
    """
    is_unmatched = col("problem") == "unmatched"
    orphan_checks = (
        _build_check_result(f"{kind}_orphans", count_if(col("key_kind") == kind))
        for kind in KEY_KINDS
    )
    checks = [
        orphan_keys(sales, master_keys).agg(array(*orphan_checks)),
        find_promo_window_violations(sales, promotions).agg(
            array(
                _build_check_result(
                    "promo_dates", count_if(~is_unmatched), count_if(is_unmatched)
                )
            )
        ),
        find_po_date_order_violations(orders).agg(
            array(_build_check_result("po_date_order", count("*")))
        ),
    ]
    return reduce(DataFrame.union, checks).toDF("verdicts").select(inline("verdicts"))


def count_violations_by_load_date(
    sales: DataFrame, master_keys: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Count total, orphan-key, out-of-promotion-window and late-arriving rows per ``load_date``."""
    is_late = datediff("load_date", sale_date()) > 1
    load_counts = sales.groupBy("load_date").agg(
        count("*").alias("sales_rows"), count_if(is_late).alias("late_rows")
    )
    orphan_columns = {
        f"unknown_{kind}_rows": when(col("key_kind") == kind, col("sales_rows"))
        for kind in KEY_KINDS
    }
    orphan_counts = orphan_keys(sales, master_keys, "load_date").select(
        "load_date",
        *(row_count.alias(name) for name, row_count in orphan_columns.items()),
    )
    promo_violations = (
        find_promo_window_violations(sales, promotions)
        .filter(col("problem") != "unmatched")
        .select("load_date", lit(1).alias("promo_date_rows"))
    )
    count_columns = ["sales_rows", *orphan_columns, "promo_date_rows", "late_rows"]
    return (
        load_counts.unionByName(orphan_counts, allowMissingColumns=True)
        .unionByName(promo_violations, allowMissingColumns=True)
        .groupBy("load_date")
        .agg(*(total(name).alias(name) for name in count_columns))
    )


def summarise_dataset(
    sales: DataFrame, other_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row with ``<name>_rows`` per table, plus the sales date range and revenue."""
    sales_summary = sales.agg(
        count("*").alias("sales_rows"),
        F.min("datetime").cast("date").alias("first_sale_date"),
        F.max("datetime").cast("date").alias("last_sale_date"),
        from_cents(total(sale_cents())).alias("total_revenue"),
        try_divide(F.sum(sale_cents()), 100 * count(sale_cents())).alias("mean_amount"),
    )
    row_counts = (
        table.agg(count("*")).scalar().alias(f"{name}_rows")
        for name, table in other_tables.items()
    )
    return sales_summary.select(*row_counts, "*")


def _build_check_result(
    name: str, failure_count: Column, unmatched_count: Column | int = 0
) -> Column:
    return struct(
        lit(name).alias("check_name"),
        when(failure_count == 0, "PASS").otherwise("FAIL").alias("status"),
        failure_count.alias("failures"),
        lit(unmatched_count).cast("long").alias("unmatched"),
    )
