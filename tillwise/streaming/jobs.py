"""Streaming jobs that maintain tables from incoming sales and score requests.

No job uses a watermark, because rows can arrive weeks late and must still be included. Results do
not depend on arrival order, micro-batch boundaries or restarts. Rerun a job with the same
``output_dir`` to process the files that have arrived since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from tillwise.functions.calendar import date_span
from tillwise.functions.columns import total
from tillwise.functions.money import from_cents, sale_cents
from tillwise.operators.customers import filter_card_sales
from tillwise.operators.factors import FactorModel
from tillwise.operators.interactions import PAIR_KEYS
from tillwise.operators.merging import month_partition, version_changes
from tillwise.operators.panel import SERIES_DAY_KEYS, daily_demand
from tillwise.operators.promotions import add_promotion_features
from tillwise.operators.quality import count_violations_by_load_date, get_master_keys
from tillwise.operators.sales import latest_versions
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables
from tillwise.streaming.runner import (
    accumulate_stream,
    append_stream,
    deduplicate_stream,
    read_stream,
    upsert_stream,
)


def stream_daily_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate units sold and sales row counts per product, store and day."""
    return accumulate_stream(
        read_stream(spark, data_dir, "sales_transactions"),
        Outputs(spark, output_dir, data_dir).path("streams", "daily_demand"),
        SERIES_DAY_KEYS,
        lambda sales: daily_demand(sales, count("*").alias("sales_rows")),
        part=month_partition(),
    )


def stream_latest_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each transaction, handling duplicates and later corrections."""
    sales = read_stream(spark, data_dir, "sales_transactions")
    folder = Outputs(spark, output_dir, data_dir).path("streams", "latest_transactions")
    return accumulate_stream(
        sales, folder, ["transaction_id"], latest_versions, version_changes
    )


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's last purchase time, transaction count and spend.

    Recency changes daily for every customer, so it is computed at read time. Anonymous sales are
    stored under a null customer ID because they can also determine the latest sale date.
    """
    sales = read_stream(spark, data_dir, "sales_transactions")
    amounts = sales.select("customer_id", "datetime", sale_cents().alias("cents"))
    new_transactions = deduplicate_stream(
        filter_card_sales(sales).select("customer_id", "transaction_id")
    )
    metrics = (
        amounts.unionByName(new_transactions, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max("datetime").alias("last_purchase"),
            count("transaction_id").alias("frequency"),
            from_cents(total("cents")).alias("monetary"),
        )
    )
    folder = Outputs(spark, output_dir, data_dir).path("streams", "customer_rfm")
    stored_metrics = upsert_stream(metrics, folder, ["customer_id"])

    last_purchase_date = col("last_purchase").cast("date")
    recency = (
        datediff(
            stored_metrics.agg(F.max(last_purchase_date)).scalar(), last_purchase_date
        )
        + 1
    )
    return stored_metrics.filter(col("customer_id").isNotNull()).select(
        "customer_id",
        "last_purchase",
        recency.alias("recency"),
        "frequency",
        "monetary",
    )


def stream_sale_quality_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming sales against master data and update violation counts per load date."""
    tables = RetailTables(spark, data_dir)
    master_keys = get_master_keys(tables.products, tables.stores, tables.customers)
    return accumulate_stream(
        read_stream(spark, data_dir, "sales_transactions"),
        Outputs(spark, output_dir, data_dir).path("streams", "sale_quality_counts"),
        ["load_date"],
        lambda sales: count_violations_by_load_date(
            sales, master_keys, tables.promotions
        ),
    )


def stream_pair_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score requests with the saved recommender and add the best discount on the request date."""
    model = FactorModel.load(spark, data_dir)
    promotions = RetailTables(spark, data_dir).promotions

    def score_batch(requests: DataFrame) -> DataFrame:
        with_date = requests.withColumn("date", col("requested_at").cast("date"))
        enriched = add_promotion_features(
            with_date, promotions, date_span(with_date, col("date"))
        )
        discount = col("promo_discount").alias("discount")
        return model.score(enriched).select(
            "request_id", *PAIR_KEYS, "predicted_score", discount
        )

    requests = read_stream(spark, data_dir, "score_requests")
    folder = Outputs(spark, output_dir, data_dir).path("streams", "pair_scores")
    return append_stream(requests, folder, score_batch)
