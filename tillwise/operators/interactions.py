"""Customer-product purchase interactions used as input to the recommender."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_sub,
    lit,
    log1p,
    try_divide,
    xxhash64,
)

from tillwise.functions.arrays import collect_sparse, densify
from tillwise.functions.calendar import last_sale_date, sale_date
from tillwise.functions.columns import flag, null_to_zero, total
from tillwise.operators.ordering import add_row_index
from tillwise.settings import RecommenderSettings
from tillwise.workspace import prepare_lookup_table, checkpoint, get_full_parallelism

PAIR_KEYS = ["customer_id", "product_id"]


class QuantityMatrix(NamedTuple):
    """``rows`` has one array per customer; ``products`` maps array positions to product ids."""

    rows: DataFrame
    products: DataFrame


def aggregate_pair_totals(sales: DataFrame, *aggregates: Column) -> DataFrame:
    """Sum net ``total_qty`` per customer and product, ignoring sales where either id is null."""
    valid_sales = sales.dropna(subset=PAIR_KEYS)
    return valid_sales.groupBy(*PAIR_KEYS).agg(
        total("qty").alias("total_qty"), *aggregates
    )


def build_interactions(totals: DataFrame) -> DataFrame:
    """Rate purchased pairs as ``ln(1 + total_qty)``, excluding fully returned products."""
    return totals.filter(col("total_qty") > 0).withColumn(
        "interaction", log1p("total_qty")
    )


def compute_interaction_stats(totals: DataFrame) -> DataFrame:
    """Compute the dimensions, density and sparsity of the customer-product matrix."""
    cell_count = col("customers").cast("double") * col("products")
    density = null_to_zero(try_divide(100 * col("positive_cells"), cell_count))
    return totals.agg(
        count_distinct("customer_id").alias("customers"),
        count_distinct("product_id").alias("products"),
        count_if(col("total_qty") > 0).alias("positive_cells"),
    ).withColumns({"density_pct": density, "sparsity": 1 - density / 100})


def assign_dense_ids(sales: DataFrame) -> DataFrame:
    """Assign consecutive 0-based indices to customers and products separately, ordered by id."""
    entity_types = ["customer", "product"]
    ids = (
        sales.select(*PAIR_KEYS)
        .dropna()
        .toDF(*entity_types)
        .unpivot([], entity_types, "side", "entity_id")
    )
    return add_row_index(ids.distinct(), ["entity_id"], "idx", within="side").rows


def build_quantity_matrix(sales: DataFrame) -> QuantityMatrix:
    """Pivot `aggregate_pair_totals` to one array per customer, with 0 for products never bought."""
    product_ids = sales.dropna(subset=PAIR_KEYS).select("product_id").distinct()
    products, product_count = add_row_index(product_ids, ["product_id"], "position")
    rows = (
        aggregate_pair_totals(sales)
        .join(prepare_lookup_table(products), "product_id")
        .repartition(get_full_parallelism(sales.sparkSession), "customer_id")
        .groupBy("customer_id")
        .agg(collect_sparse("position", "total_qty").alias("entries"))
        .select("customer_id", densify("entries", product_count).alias("quantities"))
    )
    return QuantityMatrix(rows, products)


def add_random_holdout(
    interactions: DataFrame, settings: RecommenderSettings = RecommenderSettings()
) -> DataFrame:
    """Add ``is_test``, 1 for exactly ``holdout_percent`` of pairs (rounded down, at least one).

    Pairs are ordered by a seeded hash of their ids, so the split is independent of input row order.
    """
    sort_keys = [xxhash64(lit(settings.seed), *PAIR_KEYS), *PAIR_KEYS]
    indexed, pair_count = add_row_index(interactions, sort_keys, "_draw")
    test_size = max(pair_count * settings.holdout_percent // 100, 1)
    return indexed.withColumn("is_test", flag(col("_draw") < test_size)).drop("_draw")


def build_temporal_holdout(sales: DataFrame, holdout_days: int) -> DataFrame:
    """Build interactions with ``is_test`` 1 for pairs first sold in the last ``holdout_days``."""
    interactions = build_interactions(
        aggregate_pair_totals(sales, F.min(sale_date()).alias("first_sale_date"))
    )
    is_test = col("first_sale_date") > date_sub(last_sale_date(sales), holdout_days)
    return checkpoint(
        interactions.select(*PAIR_KEYS, "interaction", flag(is_test).alias("is_test"))
    )
