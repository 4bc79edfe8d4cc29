"""Promotion calendars, attribution, features and demand uplift.

A campaign is active for a product in all stores from ``start_date`` to ``end_date`` inclusive, and
is never active if either is null. Campaigns are exploded to their active days and aggregated to one
row per product and day. A date lookup is then an equi-join that cannot fan out, and that limits
skew by distributing a best-selling product's rows across dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_date,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tillwise.functions.calendar import DateSpan, date_span, sale_date
from tillwise.functions.columns import null_to_zero, total
from tillwise.workspace import prepare_lookup_table

PROMOTION_FEATURES = (
    "is_on_promo",
    "promo_discount",
    "days_into_promo",
    "days_until_promo_end",
)
_PRODUCT_DAY_KEYS = ["product_id", "date"]


def explode_promotion_days(promotions: DataFrame, span: DateSpan) -> DataFrame:
    """Explode each promotion to one row per active ``date`` within ``span``."""
    first_date = greatest("start_date", lit(span.first))
    last_date = least("end_date", lit(span.last))
    positions = sequence(span.position_of(first_date), span.position_of(last_date))
    return (
        promotions.filter(
            (col("start_date") <= col("end_date")) & (first_date <= last_date)
        )
        .withColumn("position", explode(positions))
        .select(*promotions.columns, span.date_at("position").alias("date"))
    )


def filter_open_promotions(
    promotions: DataFrame, as_of: dt.date | Column | None = None
) -> DataFrame:
    """Keep promotions that are active or upcoming on ``as_of``, which defaults to today."""
    as_of = current_date() if as_of is None else lit(as_of)
    return promotions.withColumn("reference_date", as_of).filter(
        col("end_date") >= col("reference_date")
    )


def get_max_discount_promotions(promotions: DataFrame, keys: list[str]) -> DataFrame:
    """Return the highest-discount promotion per key. Null counts as 0; ties go to the lowest id."""
    discount = null_to_zero("discount")
    sort_key = struct(
        -discount.cast("long"), "promotion_id", discount.alias("discount")
    )
    return (
        promotions.groupBy(*keys)
        .agg(F.min(sort_key).alias("best"))
        .select(*keys, "best.promotion_id", "best.discount")
    )


def attribute_promotions(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add ``attributed_promotion_id`` and ``discount_pct`` from the day's highest-discount campaign."""
    promotion_days = explode_promotion_days(promotions, date_span(sales, sale_date()))
    best_promotions = get_max_discount_promotions(
        promotion_days, _PRODUCT_DAY_KEYS
    ).withColumnsRenamed(
        {"promotion_id": "attributed_promotion_id", "discount": "discount_pct"}
    )
    return (
        sales.withColumn("date", sale_date())
        .join(prepare_lookup_table(best_promotions), _PRODUCT_DAY_KEYS, "left")
        .withColumn("discount_pct", null_to_zero("discount_pct"))
        .drop("date")
    )


def add_promotion_features(
    df: DataFrame, promotions: DataFrame, span: DateSpan
) -> DataFrame:
    """Add promotion feature columns for each ``product_id`` and ``date`` in ``span``.

    For overlapping campaigns, the maximum discount, maximum days since start and minimum days until
    end are aggregated independently. Without a campaign all four columns are 0.
    """
    daily_features = (
        explode_promotion_days(promotions, span)
        .groupBy(*_PRODUCT_DAY_KEYS)
        .agg(
            lit(1).alias("is_on_promo"),
            F.max("discount").alias("promo_discount"),
            F.max(datediff("date", "start_date")).alias("days_into_promo"),
            F.min(datediff("end_date", "date")).alias("days_until_promo_end"),
        )
    )
    base_df = df.drop(*PROMOTION_FEATURES)
    return base_df.join(
        prepare_lookup_table(daily_features), _PRODUCT_DAY_KEYS, "left"
    ).select(
        *base_df.columns,
        *(null_to_zero(name).alias(name) for name in PROMOTION_FEATURES),
    )


def compute_promotion_uplift(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Compare mean daily demand during each campaign with the product's non-promotion baseline."""
    span = date_span(sales, sale_date())
    demand = sales.groupBy("product_id", sale_date().alias("date")).agg(
        total("qty").alias("qty")
    )
    promo_demand = explode_promotion_days(promotions, span).join(
        demand, _PRODUCT_DAY_KEYS, "left"
    )

    campaign_totals = promo_demand.groupBy("promotion_id", "product_id").agg(
        count("*").alias("campaign_days"), total("qty").alias("campaign_qty")
    )
    product_promo_totals = (
        promo_demand.select(*_PRODUCT_DAY_KEYS, "qty")
        .distinct()
        .groupBy("product_id")
        .agg(count("*").alias("promoted_days"), F.sum("qty").alias("promoted_qty"))
    )
    product_totals = demand.groupBy("product_id").agg(F.sum("qty").alias("overall_qty"))

    baseline_days = span.days - null_to_zero("promoted_days")
    baseline_mean = try_divide(
        null_to_zero("overall_qty") - null_to_zero("promoted_qty"), baseline_days
    )
    promo_mean = col("campaign_qty") / col("campaign_days")
    return (
        promotions.join(campaign_totals, ["promotion_id", "product_id"], "left")
        .join(product_promo_totals, "product_id", "left")
        .join(product_totals, "product_id", "left")
        .select(
            "promotion_id",
            "product_id",
            null_to_zero("campaign_days").cast("int").alias("promo_days"),
            baseline_days.cast("int").alias("baseline_days"),
            promo_mean.alias("promo_mean_qty"),
            baseline_mean.alias("baseline_mean_qty"),
            when(baseline_mean > 0, promo_mean / baseline_mean).alias("uplift_ratio"),
        )
    )
