"""Build customer promotion offers from ranked product recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tillwise.functions.columns import flag, null_to_zero
from tillwise.operators.promotions import get_max_discount_promotions
from tillwise.operators.segments import FULL_PRICE_SEGMENT
from tillwise.workspace import prepare_lookup_table


def build_promotion_offers(
    recommendations: DataFrame, promotions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per recommendation and matching open promotion, scored ``1 / rank``.

    A product without a promotion is still offered once, with discount 0. ``extra_columns`` are
    passed through from the recommendations.
    """
    has_promotion = col("promotion_id").isNotNull()
    return recommendations.join(promotions, "product_id", "left").select(
        "customer_id",
        "product_id",
        *extra_columns,
        col("promotion_id").alias("recommended_promotion_id"),
        when(has_promotion, col("discount")).otherwise(0).alias("discount"),
        col("promotion_type").alias("promo_type"),
        (1 / col("rank")).alias("score"),
    )


def add_product_names(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name``, which is null for products missing from the master table."""
    product_names = products.select("product_id", "product_name")
    return offers.join(product_names, "product_id", "left").select(
        *offers.columns, "product_name"
    )


def build_margin_protected_offers(
    recommendations: DataFrame, promotions: DataFrame, segments: DataFrame
) -> DataFrame:
    """Attach each product's highest open discount, except for loyal full-price customers."""
    best_promotions = prepare_lookup_table(
        get_max_discount_promotions(promotions, ["product_id"])
    )
    withheld_flag = flag(
        col("promotion_id").isNotNull() & (col("segment") == FULL_PRICE_SEGMENT)
    )
    is_eligible = withheld_flag == 0
    return (
        recommendations.join(
            segments.select("customer_id", "segment"), "customer_id", "left"
        )
        .join(best_promotions, "product_id", "left")
        .select(
            "customer_id",
            "rank",
            "product_id",
            "segment",
            when(is_eligible, col("promotion_id")).alias("promotion_id"),
            null_to_zero(when(is_eligible, col("discount"))).alias("discount"),
            withheld_flag.alias("withheld"),
        )
    )


def count_campaign_audience(
    recommendations: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Count offers and customers per open campaign, with zeros for campaigns that have none."""
    audience_counts = (
        recommendations.join(
            promotions.select("promotion_id", "product_id"), "product_id"
        )
        .groupBy("promotion_id")
        .agg(
            count("*").alias("offers"),
            count_distinct("customer_id").alias("customers"),
            count_if(col("rank") == 1).alias("first_choice_customers"),
        )
    )
    product_counts = promotions.groupBy("promotion_id").agg(
        count("*").alias("products")
    )
    return product_counts.join(audience_counts, "promotion_id", "left").fillna(0)
