"""The nightly batch: forecast demand, recommend promotions, segment customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, struct

from tillwise.operators.forecasts import FORECAST_KEY
from tillwise.operators.interactions import PAIR_KEYS
from tillwise.operators.panel import SERIES_KEYS
from tillwise.plans.customers import SEGMENTS_TABLE
from tillwise.plans.demand_study import DEMAND_JOB, publish_demand_forecast
from tillwise.plans.recommender_training import RECOMMENDER_JOB, publish_recommendations
from tillwise.settings import RFM_QUANTILES, DemandSettings, RecommenderSettings
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables
from tillwise.workspace import create_local_dataframe, run_concurrently

# Maps each published table to the (entity keys, record keys) used for its distinct counts.
_OUTPUT_COUNT_KEYS = {
    DEMAND_JOB: (SERIES_KEYS, FORECAST_KEY),
    RECOMMENDER_JOB: (["customer_id"], PAIR_KEYS),
    SEGMENTS_TABLE: (["customer_id"], ["customer_id"]),
}


def nightly_batch_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    demand_only: bool = False,
    promo_only: bool = False,
    demand: DemandSettings = DemandSettings(),
    recommender: RecommenderSettings = RecommenderSettings(),
    quantiles: int = RFM_QUANTILES,
) -> DataFrame:
    """Run the nightly batch and return distinct key and row counts for each published table."""
    tables = RetailTables(spark, data_dir)
    outputs = Outputs(spark, output_dir, data_dir)
    job_flags = demand_only, promo_only
    return run_nightly_batch(
        tables, outputs, *job_flags, demand, recommender, quantiles
    )


def run_nightly_batch(
    tables: RetailTables,
    outputs: Outputs,
    demand_only: bool = False,
    promo_only: bool = False,
    demand_settings: DemandSettings = DemandSettings(),
    recommender_settings: RecommenderSettings = RecommenderSettings(),
    quantiles: int = RFM_QUANTILES,
) -> DataFrame:
    """Load all tables, run both jobs concurrently, then read back and count the published output.

    ``demand_only`` and ``promo_only`` each skip the other job, so no job runs if both are set.
    Errors propagate to the caller.
    """
    tables.load_all()
    jobs, output_names = [], []
    if not promo_only:
        jobs.append(lambda: publish_demand_forecast(tables, outputs, demand_settings))
        output_names += [DEMAND_JOB]
    if not demand_only:
        settings = recommender_settings, quantiles
        jobs.append(lambda: publish_recommendations(tables, outputs, *settings))
        output_names += [RECOMMENDER_JOB, SEGMENTS_TABLE]

    run_concurrently(tables.spark, jobs)
    return create_local_dataframe(
        tables.spark,
        [(name, *_count_published(outputs, name)) for name in output_names],
        "output_name string, subjects bigint, entries bigint, row_count bigint",
    )


def _count_published(outputs: Outputs, name: str) -> tuple[int, int, int]:
    entity_keys, record_keys = _OUTPUT_COUNT_KEYS[name]
    df = outputs.published(
        name, ", ".join(f"{column} string" for column in record_keys)
    )
    distinct_counts = (
        count_distinct(struct(*keys)) for keys in (entity_keys, record_keys)
    )
    return df.agg(*distinct_counts, count("*")).first()
