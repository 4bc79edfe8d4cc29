"""Market basket analysis of products bought on the same visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from tillwise.functions.calendar import sale_date
from tillwise.workspace import prepare_lookup_table, checkpoint

BASKET_KEY = ["customer_id", "store_id", "date"]


def get_basket_items(sales: DataFrame) -> DataFrame:
    """Return products with a positive quantity, net of returns, per customer, store and day."""
    return (
        sales.dropna(subset=["customer_id", "product_id"])
        .withColumn("date", sale_date())
        .groupBy(*BASKET_KEY, "product_id")
        .agg(F.sum("qty").alias("qty"))
        .filter(col("qty") > 0)
        .drop("qty")
    )


def compute_basket_affinity(sales: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for every ordered pair of products that share a basket.

    Uses a self-join instead of collecting baskets, so adaptive query execution can split the skewed
    basket of a shared counter card. Each pair is counted once, then emitted in both directions.
    """
    items = checkpoint(get_basket_items(sales))
    basket_count = items.select(*BASKET_KEY).distinct().count()
    baskets_per_product = prepare_lookup_table(items.groupBy("product_id").count())

    product = col("product_id")
    other_product = col("other_product_id")
    ordered_pairs = array(array(product, other_product), array(other_product, product))
    confidence = col("shared_baskets") / col("holding_one")
    return (
        items.join(
            items.toDF(*BASKET_KEY, "other_product_id").hint("merge"), BASKET_KEY
        )
        .filter(product < other_product)
        .groupBy(product, other_product)
        .count()
        .select(explode(ordered_pairs).alias("pair"), "count")
        .select(col("pair")[0], col("pair")[1], "count")
        .toDF("product_id", "other_product_id", "shared_baskets")
        .join(baskets_per_product.toDF("product_id", "holding_one"), "product_id")
        .join(
            baskets_per_product.toDF("other_product_id", "holding_other"),
            "other_product_id",
        )
        .select(
            product,
            other_product,
            "shared_baskets",
            (col("shared_baskets") / basket_count).alias("support"),
            confidence.alias("confidence"),
            (confidence / (col("holding_other") / basket_count)).alias("lift"),
        )
    )
