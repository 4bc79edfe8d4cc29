"""Queries for daily demand, individual feature groups and the combined feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.functions.calendar import calendar_columns, date_span, sale_date
from tillwise.functions.columns import flag
from tillwise.operators import panel
from tillwise.operators.demand_features import (
    DemandInputs,
    build_panel_with_attributes,
    carry_forward,
    build_demand_features,
)
from tillwise.operators.encoding import CategoryCodes, feature_names
from tillwise.operators.expiry import add_expiry_features
from tillwise.operators.history import add_lag_features, add_rolling_features
from tillwise.operators.masters import add_product_attributes
from tillwise.operators.panel import SERIES_DAY_KEYS, TARGET
from tillwise.operators.promotions import add_promotion_features
from tillwise.operators.supply import get_lot_transfers
from tillwise.operators.time_split import fitting_days, plan_time_split
from tillwise.settings import TEST_DAYS, DemandSettings
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables
from tillwise.workspace import create_local_dataframe


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product, store and day."""
    return panel.daily_demand(RetailTables(spark, data_dir).sales)


def daily_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with product and store attributes, zero-filling days without sales."""
    tables = RetailTables(spark, data_dir)
    products = add_product_attributes(tables.products)
    return build_panel_with_attributes(
        tables.sales, products, tables.stores, panel.get_demand_span(tables.sales)
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar and cyclical features for every day of the sales history."""
    span = date_span(RetailTables(spark, data_dir).sales, sale_date())
    day_offsets = spark.range(span.days, numPartitions=1)
    dates = day_offsets.select(span.date_at(col("id").cast("int")).alias("date"))
    return dates.withColumns(calendar_columns("date"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand lagged by 1, 3, 7, 14 and 28 days for each product, store and day."""
    sales = RetailTables(spark, data_dir).sales
    return add_lag_features(
        panel.build_demand_panel(sales, panel.get_demand_span(sales))
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling demand mean, stddev, max and min over the previous 7, 14 and 28 days."""
    sales = RetailTables(spark, data_dir).sales
    return add_rolling_features(
        panel.build_demand_panel(sales, panel.get_demand_span(sales))
    )


def promotion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotion status, discount, and days elapsed and left per product, store and day."""
    tables = RetailTables(spark, data_dir)
    span = panel.get_demand_span(tables.sales)
    return add_promotion_features(
        panel.build_panel_keys(tables.sales, span), tables.promotions, span
    )


def expiry_features(
    spark: SparkSession, data_dir: str, respect_transfer_date: bool = False
) -> DataFrame:
    """Return days to the next batch expiry, with 7- and 14-day flags, per product, store and day."""
    tables = RetailTables(spark, data_dir)
    span = panel.get_demand_span(tables.sales)
    batches = get_lot_transfers(tables.orders, tables.movements)
    panel_keys = panel.build_panel_keys(tables.sales, span)
    return add_expiry_features(panel_keys, batches, span, respect_transfer_date)


def expiry_features_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expiry features using only batches already delivered, to avoid look-ahead bias."""
    return expiry_features(spark, data_dir, respect_transfer_date=True)


def demand_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 51-column table of keys, demand and 47 features per product, store and day."""
    return build_demand_features(
        DemandInputs.from_tables(RetailTables(spark, data_dir))
    )


def demand_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row of the demand panel as warm-up, train, validation or test."""
    sales = RetailTables(spark, data_dir).sales
    span = panel.get_demand_span(sales)
    split = plan_time_split(panel.get_product_store_pairs(sales), span)
    return panel.build_demand_panel(sales, span).withColumn("split", split.label())


def encode_categoricals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit category codes on data before the test period, save them and encode all days with sales."""
    tables = RetailTables(spark, data_dir)
    master_tables = (add_product_attributes(tables.products), tables.stores)
    cutoff = panel.get_demand_span(tables.sales).drop_last(TEST_DAYS).last

    training_pairs = panel.get_product_store_pairs(
        tables.sales.filter(sale_date() <= cutoff)
    )
    codes = CategoryCodes.fit(
        panel.add_master_attributes(training_pairs, *master_tables)
    )
    run = Outputs(spark, output_dir, data_dir).start_run("encode_categoricals")
    run.keep("category_codes", codes.table)
    run.finish({"cutoff": cutoff}, {})

    enriched_demand = panel.add_master_attributes(
        panel.daily_demand(tables.sales), *master_tables
    )
    return codes.apply(enriched_demand).select(
        *SERIES_DAY_KEYS,
        flag(col("date") > cutoff).alias("is_test"),
        *(f"{name}_code" for name in codes.attributes),
    )


def demand_model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble features into numeric arrays, and save the feature order and category codes."""
    inputs = DemandInputs.from_tables(RetailTables(spark, data_dir))

    # The panel is dense, so the product-store pairs have the same categories as the training rows.
    train_span = fitting_days(inputs.span, DemandSettings())
    training_pairs = panel.get_product_store_pairs(inputs.sales).filter(
        lit(train_span.days > 0)
    )
    enriched_pairs = panel.add_master_attributes(
        training_pairs, inputs.products, inputs.stores
    )
    codes = CategoryCodes.fit(enriched_pairs)
    features = build_demand_features(inputs, codes=codes)
    names = feature_names(features.drop(*codes.code_columns))

    run = Outputs(spark, output_dir, data_dir).start_run("demand_model_matrix")
    run.keep("category_codes", codes.table)
    run.keep(
        "feature_names",
        create_local_dataframe(spark, enumerate(names), "position int, feature string"),
    )
    run.finish({"cutoff": train_span.last}, {"feature_count": len(names)})

    return features.select(
        *SERIES_DAY_KEYS,
        TARGET,
        flag(col("date") > train_span.last).alias("is_test"),
        codes.feature_array(names).alias("features"),
    )


def latest_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features for each product-store pair as of the last sale date."""
    return build_demand_features(
        DemandInputs.from_tables(RetailTables(spark, data_dir)), last_days=1
    )


def forecast_horizon_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the latest features forward over the 14-day forecast horizon.

    The day of week, day of month, month and weekend flag are updated for each forecast date.
    """
    snapshot = latest_feature_snapshot(spark, data_dir)
    return carry_forward(snapshot).withColumnRenamed("date", "forecast_date")
