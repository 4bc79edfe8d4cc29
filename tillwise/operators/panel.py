"""The demand panel: one row per product, store and day, including zero-demand days.

The dense panel is many times larger than the sparse daily sales, so it is built on demand. Sales
are aggregated per day and packed into one compact row per series, with at most one entry per
calendar day regardless of sales volume. Those rows are repartitioned across the cluster before
being exploded. Windows and joins by series reuse that partitioning and need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, get, lit, posexplode, when

from tillwise.functions.arrays import collect_sparse, densify
from tillwise.functions.calendar import DateSpan, date_span, sale_date
from tillwise.functions.columns import total
from tillwise.workspace import get_full_parallelism

SERIES_KEYS = ["product_id", "store_id"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "date"]
TARGET = "daily_qty"

PRODUCT_ATTRIBUTES = (
    "category",
    "subcategory",
    "price",
    "cost_price",
    "profit_margin",
    "is_perishable",
    "price_tier",
)
STORE_ATTRIBUTES = ("store_type", "region", "size_sqm")


def filter_product_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null ``product_id`` and add their ``date``."""
    return sales.filter(col("product_id").isNotNull()).withColumn("date", sale_date())


def get_demand_span(sales: DataFrame) -> DateSpan:
    """Return the date span from the first to the last product sale."""
    return date_span(filter_product_sales(sales), col("date"))


def daily_demand(sales: DataFrame, *aggregates: Column) -> DataFrame:
    """Sum units, net of returns, per product, store and day with a sale. Supports streaming."""
    return (
        filter_product_sales(sales)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(total("qty").alias(TARGET), *aggregates)
    )


def get_product_store_pairs(sales: DataFrame) -> DataFrame:
    """Return the distinct product-store pairs with at least one sale."""
    # Put store_id first: with the usual key order, Spark would reuse this shuffle for
    # `spread_series` and, as it is small, coalesce it into a few partitions just before the explode.
    return (
        filter_product_sales(sales)
        .select("store_id", "product_id")
        .distinct()
        .select(*SERIES_KEYS)
    )


def spread_series(frame: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repartition by series, at full parallelism by default. Spark skips a redundant shuffle."""
    return frame.repartition(
        partitions or get_full_parallelism(frame.sparkSession), *SERIES_KEYS
    )


def pack_days(
    daily: DataFrame, span: DateSpan, value_column: str, *aggregates: Column
) -> DataFrame:
    """Return one row per series, with its daily values in ``span`` packed into ``value_column``.

    A series is retained even if all its days fall outside the span.
    """
    position = when(span.contains("date"), span.position_of("date"))
    sparse_values = collect_sparse(position, value_column).alias(value_column)
    return spread_series(daily).groupBy(*SERIES_KEYS).agg(sparse_values, *aggregates)


def unpack_days(
    series: DataFrame,
    span: DateSpan,
    values: Sequence[str] = (TARGET,),
    partitions: int | None = None,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Explode packed series to one row per day of ``span``, filling missing days with 0.

    ``derived`` columns are computed once per series, and see ``values`` as dense daily arrays.
    """
    derived = dict(derived or {})
    static_columns = [
        name for name in series.columns if name not in (*SERIES_KEYS, *values)
    ]
    day_positions = posexplode(array_repeat(lit(0), span.days)).alias(
        "_position", "_filler"
    )
    return (
        spread_series(series, partitions)
        .withColumns({name: densify(name, span.days) for name in values})
        .withColumns(derived)
        .select("*", day_positions)
        .select(
            *SERIES_KEYS,
            span.date_at("_position").alias("date"),
            *(get(name, "_position").alias(name) for name in values),
            *static_columns,
            *derived,
        )
    )


def build_demand_series(sales: DataFrame, span: DateSpan) -> DataFrame:
    """Pack demand during ``span`` into ``daily_qty`` for every product-store pair that ever sold."""
    # Sales outside the span only establish that a pair exists. Nulling their timestamps lets
    # partial aggregation combine them before the shuffle.
    time_in_span = when(span.contains(sale_date()), col("datetime"))
    return pack_days(
        daily_demand(sales.withColumn("datetime", time_in_span)), span, TARGET
    )


def build_demand_panel(sales: DataFrame, span: DateSpan) -> DataFrame:
    """Return ``daily_qty`` on each day of ``span`` for every product-store pair that ever sold."""
    return unpack_days(build_demand_series(sales, span), span)


def build_panel_keys(sales: DataFrame, span: DateSpan) -> DataFrame:
    """Return only the key columns of `build_demand_panel`, which is cheaper than the full panel."""
    return unpack_days(get_product_store_pairs(sales), span, values=())


def add_master_attributes(
    frame: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Join the available product and store master attributes. Unmatched ids get nulls."""
    product_columns = [name for name in PRODUCT_ATTRIBUTES if name in products.columns]
    store_columns = [name for name in STORE_ATTRIBUTES if name in stores.columns]
    return (
        frame.join(
            products.select("product_id", *product_columns), "product_id", "left"
        )
        .join(stores.select("store_id", *store_columns), "store_id", "left")
        .select(*frame.columns, *product_columns, *store_columns)
    )
