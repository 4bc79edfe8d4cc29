"""Columns derived from product, store, customer and warehouse master data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from tillwise.functions.money import divide_half_even, from_cents, to_cents, to_units

# Maximum shelf life of a perishable product, and minimum list prices of the mid and premium tiers.
PERISHABLE_MAX_DAYS = 30
MID_TIER_PRICE = 50
PREMIUM_TIER_PRICE = 200

PATH_SEPARATOR = " > "
_MARGIN_DECIMALS = 4


def cost_cents() -> Column:
    """Return a product's list price minus its profit margin, in cents rounded half to even."""
    scale = 10**_MARGIN_DECIMALS
    scaled_cost_ratio = scale - to_units("profit_margin", _MARGIN_DECIMALS)
    return divide_half_even(to_cents("price") * scaled_cost_ratio, scale)


def add_product_attributes(products: DataFrame) -> DataFrame:
    """Add ``cost_price``, ``is_perishable`` and ``price_tier``; null where an input is null."""
    price = col("price")
    return products.withColumns(
        {
            "cost_price": from_cents(cost_cents()),
            "is_perishable": (col("shelf_life_days") <= PERISHABLE_MAX_DAYS).cast(
                "int"
            ),
            "price_tier": when(price < MID_TIER_PRICE, "budget")
            .when(price < PREMIUM_TIER_PRICE, "mid")
            .when(price >= PREMIUM_TIER_PRICE, "premium"),
        }
    )


def build_taxonomy_paths(
    products: DataFrame, stores: DataFrame, customers: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Build the three-level hierarchy path for each master record, skipping null levels."""
    floor_area = concat(col("size_sqm").cast("string"), lit("sqm"))
    capacity = concat(lit("cap:"), col("capacity_units").cast("string"))
    hierarchies = [
        ("product", products, ["category", "subcategory", "brand"]),
        ("store", stores, ["region", "store_type", floor_area]),
        ("customer", customers, ["gender", "age_group", "membership_tier"]),
        ("warehouse", warehouses, ["region", "warehouse_type", capacity]),
    ]
    paths = (
        master_df.select(
            lit(entity).alias("entity"),
            col(f"{entity}_id").alias("entity_id"),
            concat_ws(PATH_SEPARATOR, *levels).alias("path"),
        )
        for entity, master_df, levels in hierarchies
    )
    return reduce(DataFrame.unionByName, paths)
