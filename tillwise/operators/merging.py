"""Compute the rows to upsert into a stored table for an incremental load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    greatest,
    inline,
    lit,
    size,
    struct,
    substring,
    when,
)

from tillwise.functions.columns import null_to_zero, total
from tillwise.operators.panel import SERIES_DAY_KEYS, filter_product_sales
from tillwise.operators.sales import latest_versions
from tillwise.sources.schemas import SALE_COLUMNS
from tillwise.sources.till_exports import LINE_KEYS


def build_initial_sales(sales: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, before any till export is applied."""
    null_source_line = lit(None).cast("struct<file_name: string, line_no: bigint>")
    return latest_versions(sales).select(
        *SALE_COLUMNS,
        lit("kept").alias("origin"),
        null_source_line.alias("source_line"),
    )


def get_sales_upserts(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return each transaction's latest accepted line, unless the stored row is at least as recent.

    Applying exports is therefore idempotent and order-independent.
    ``origin`` is ``inserted`` for a transaction that only appears in exports, else ``updated``.
    """
    key, *fields = SALE_COLUMNS
    sortable_row = struct(struct(*LINE_KEYS).alias("source_line"), *fields)
    latest_lines = (
        accepted.groupBy(key).agg(F.max(sortable_row).alias("row")).select(key, "row.*")
    )
    existing = stored.select(key, "origin", col("source_line").alias("stored_line"))
    is_newer = col("stored_line").isNull() | (col("source_line") > col("stored_line"))
    origin = when(col("origin") != "inserted", "updated").otherwise("inserted")
    return (
        latest_lines.join(existing, key, "left")
        .filter(is_newer)
        .select(*SALE_COLUMNS, origin.alias("origin"), "source_line")
    )


def month_partition() -> Column:
    """Return the ``yyyy-MM`` partition value for the ``date`` column of a daily table."""
    return substring(col("date").cast("string"), 1, len("yyyy-MM"))


def aggregate_demand_by_load_date(sales: DataFrame) -> DataFrame:
    """Collect each load date's quantity into a ``deliveries`` array per product, store and day."""
    load_totals = (
        filter_product_sales(sales)
        .groupBy(*SERIES_DAY_KEYS, "load_date")
        .agg(total("qty").alias("qty"))
    )
    contributions = collect_list(struct("load_date", "qty")).alias("deliveries")
    return load_totals.groupBy(*SERIES_DAY_KEYS).agg(contributions)


def replace_load_contributions(
    stored: DataFrame, incoming: DataFrame, load_dates: Sequence[dt.date]
) -> DataFrame:
    """Return the rows that change when ``incoming`` replaces all contributions from ``load_dates``.

    A day with no remaining contributions is returned with an empty array.
    """
    other_loads = F.filter(
        "deliveries", lambda entry: ~entry["load_date"].isin(load_dates)
    )
    existing = stored.select(
        *SERIES_DAY_KEYS, other_loads.alias("others"), size("deliveries").alias("had")
    )
    merged = concat(*(coalesce(name, array()) for name in ("others", "deliveries")))
    return (
        incoming.join(existing, SERIES_DAY_KEYS, "full")
        .filter(col("deliveries").isNotNull() | (size("others") < col("had")))
        .select(*SERIES_DAY_KEYS, merged.alias("deliveries"))
    )


def has_load_date(load_dates: Sequence[dt.date]) -> Column:
    """Check whether a stored daily row has a contribution from any of ``load_dates``."""
    return exists("deliveries", lambda entry: entry["load_date"].isin(load_dates))


def delivered_qty(contributions: Column) -> Column:
    """Sum ``qty`` over an array of load contributions; return null for an empty array."""
    total_qty = aggregate(
        contributions["qty"], lit(0).cast("long"), lambda acc, qty: acc + qty
    )
    return when(size(contributions) > 0, total_qty)


def version_changes(
    stored: DataFrame, added: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two `latest_versions` results for the transactions in ``added``.

    Keeps the later version and sums ``times_seen``.
    """
    version = struct("load_date", *added.drop(*keys, "load_date", "times_seen").columns)
    existing = stored.select(
        *keys, version.alias("before"), col("times_seen").alias("seen_before")
    )
    return (
        added.join(existing, list(keys), "left")
        .select(
            *keys,
            inline(array(greatest(version, "before"))),
            (col("times_seen") + null_to_zero("seen_before")).alias("times_seen"),
        )
        .select(*added.columns)
    )


def count_changes(
    stored: DataFrame, added: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum stored and added counts for the keys in ``added``. All non-key columns must be counts."""
    count_columns = added.drop(*keys).columns
    existing = stored.select(*keys, struct(*count_columns).alias("before"))
    return added.join(existing, list(keys), "left").select(
        *keys,
        *(
            (col(name) + null_to_zero(f"before.{name}")).alias(name)
            for name in count_columns
        ),
    )
