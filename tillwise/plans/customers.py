"""Customer profiles and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import customers, segments
from tillwise.plans.data_quality import data_quality_report_job
from tillwise.plans.loading import export_tables
from tillwise.settings import RFM_QUANTILES
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables
from tillwise.workspace import checkpoint

SEGMENTS_TABLE = "customer_segments"
SCORECARD_JOB = "customer_scorecard"
SCORECARD_INPUTS = (
    "sales_transactions",
    "customer_master",
    "product_master",
    "store_master",
    "promotion_master",
    "purchase_orders",
)
MIGRATION_DAYS = 60


def publish_customer_segments(
    tables: RetailTables, outputs: Outputs, quantiles: int = RFM_QUANTILES
) -> DataFrame:
    """Segment all buyers and publish the result."""
    segmented = segments.customer_segments(tables.sales, quantiles)
    outputs.publish(SEGMENTS_TABLE, segmented)
    return segmented


def customer_segments_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quantiles: int = RFM_QUANTILES,
) -> DataFrame:
    """Publish each buyer's RFM scores, RFM segment and promotion-affinity segment."""
    tables = RetailTables(spark, data_dir)
    outputs = Outputs(spark, output_dir, data_dir)
    return publish_customer_segments(tables, outputs, quantiles)


def csv_customer_scorecard_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quantiles: int = 5,
) -> DataFrame:
    """Validate the input CSV files and publish each cardholder's metrics, scores and segments.

    Parquet tables are first exported to CSV, and all later steps read the export. The data quality
    report is published alongside the scorecard; a failed check does not stop the job. Scores are
    relative to all buyers and are null for cardholders with no purchases.
    """
    tables = RetailTables(spark, data_dir)
    outputs = Outputs(spark, output_dir, data_dir)
    if tables.folder.file_format != "csv":
        tables = export_tables(tables, outputs, SCORECARD_INPUTS)
    report = data_quality_report_job(spark, tables.folder)
    outputs.publish("data_quality_report", report)

    behaviour = customers.compute_customer_behaviour(tables.sales)
    profiles = customers.refresh_profiles(tables.customers, behaviour).select(
        "customer_id",
        "customer_name",
        "membership_tier",
        "total_purchases",
        "avg_basket_size",
        "promo_sensitivity",
    )
    scores = (
        segments.customer_segments(tables.sales, quantiles)
        .drop("rfm_score", "promo_sensitivity")
        .withColumnsRenamed(
            dict(zip(segments.RFM_SCORE_COLUMNS, ("r_score", "f_score", "m_score")))
        )
    )
    scorecard = checkpoint(profiles.join(scores, "customer_id", "left"))
    outputs.publish(SCORECARD_JOB, scorecard)
    return scorecard


def customer_profile_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the customer master with nine refreshed behaviour metrics, including non-buyers."""
    tables = RetailTables(spark, data_dir)
    behaviour = customers.compute_customer_behaviour(tables.sales)
    profiles = checkpoint(customers.refresh_profiles(tables.customers, behaviour))
    Outputs(spark, output_dir, data_dir).publish("customer_profiles", profiles)
    return profiles


def customer_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nine behaviour metrics per buyer, including buyers not in the customer master."""
    return customers.compute_customer_behaviour(RetailTables(spark, data_dir).sales)


def rfm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency in days, transaction count and net spend."""
    return segments.compute_rfm_values(RetailTables(spark, data_dir).sales)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and spend from 1 to 4 using exact quartiles."""
    return segments.add_rfm_scores(rfm_values(spark, data_dir))


def rfm_segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's three-digit RFM score and segment label, from Champions to Lost."""
    labelled = segments.add_rfm_labels(rfm_scores(spark, data_dir))
    return labelled.select("customer_id", "rfm_score", "rfm_segment")


def measured_promo_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers by purchase frequency and observed promotion usage."""
    return segments.build_measured_promo_segments(RetailTables(spark, data_dir).sales)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in each RFM and promotion-affinity segment."""
    return segments.segment_counts(
        segments.customer_segments(RetailTables(spark, data_dir).sales)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between RFM segments over the last 60 days."""
    return segments.compute_segment_migration(
        RetailTables(spark, data_dir).sales, MIGRATION_DAYS
    )


def approx_rfm_quartile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the RFM quartile edges in a single pass."""
    return segments.approx_quartile_edges(rfm_values(spark, data_dir))
