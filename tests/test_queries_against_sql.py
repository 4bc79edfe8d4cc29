"""Tests comparing each exact query with its reference SQL on typical, edge-case and missing data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillwise.plans import (
    customers,
    customers_sql,
    data_quality,
    data_quality_sql,
    features,
    features_sql,
    forecasting,
    forecasting_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    recommender_scoring,
    recommender_scoring_sql,
    recommender_training,
    recommender_training_sql,
    trade,
    trade_sql,
)
from tillwise.streaming import jobs, jobs_sql

SQL_BY_QUERY = {
    preparation.product_attributes: preparation_sql.PRODUCT_ATTRIBUTES,
    preparation.taxonomy_paths: preparation_sql.TAXONOMY_PATHS,
    preparation.sale_pricing: preparation_sql.SALE_PRICING,
    preparation.sale_time_attributes: preparation_sql.SALE_TIME_ATTRIBUTES,
    preparation.po_cost_and_expiry: preparation_sql.PO_COST_AND_EXPIRY,
    preparation.clamp_dates: preparation_sql.CLAMP_DATES,
    preparation.store_batches: preparation_sql.STORE_BATCHES,
    preparation.attribute_promotions: preparation_sql.ATTRIBUTE_PROMOTIONS,
    preparation.open_promotions: preparation_sql.OPEN_PROMOTIONS,
    data_quality.data_quality_report_job: data_quality_sql.DATA_QUALITY_REPORT,
    data_quality.dataset_summary: data_quality_sql.DATASET_SUMMARY,
    data_quality.orphan_keys: data_quality_sql.ORPHAN_KEYS,
    data_quality.promo_window_violations: data_quality_sql.PROMO_WINDOW_VIOLATIONS,
    data_quality.po_date_order_violations: data_quality_sql.PO_DATE_ORDER_VIOLATIONS,
    data_quality.sale_batch_violations: data_quality_sql.SALE_BATCH_VIOLATIONS,
    loading.retail_tables_csv_export_load: loading_sql.EXPORTED_COLUMN_PROFILES,
    loading.sales_csv_ingest: loading_sql.SALES_CSV_INGEST,
    loading.sales_csv_upsert: loading_sql.SALES_CSV_UPSERT,
    loading.daily_demand_nightly_merge: loading_sql.DAILY_DEMAND_NIGHTLY_MERGE,
    features.daily_demand: features_sql.DAILY_DEMAND,
    features.daily_demand_panel: features_sql.DAILY_DEMAND_PANEL,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.lag_features: features_sql.LAG_FEATURES,
    features.rolling_features: features_sql.ROLLING_FEATURES,
    features.promotion_features: features_sql.PROMOTION_FEATURES,
    features.expiry_features: features_sql.EXPIRY_FEATURES,
    features.expiry_features_delivered: features_sql.EXPIRY_FEATURES_DELIVERED,
    features.demand_features_job: features_sql.DEMAND_FEATURES,
    features.demand_time_split: features_sql.DEMAND_TIME_SPLIT,
    features.encode_categoricals: features_sql.ENCODE_CATEGORICALS,
    features.demand_model_matrix: features_sql.DEMAND_MODEL_MATRIX,
    features.latest_feature_snapshot: features_sql.LATEST_FEATURE_SNAPSHOT,
    features.forecast_horizon_inputs: features_sql.FORECAST_HORIZON_INPUTS,
    forecasting.top_products: forecasting_sql.TOP_PRODUCTS,
    forecasting.baseline_forecast_metrics: forecasting_sql.BASELINE_FORECAST_METRICS,
    forecasting.baseline_demand_forecast: forecasting_sql.BASELINE_DEMAND_FORECAST,
    customers.customer_segments_job: customers_sql.CUSTOMER_SEGMENTS,
    customers.csv_customer_scorecard_job: customers_sql.CUSTOMER_SCORECARD,
    customers.customer_profile_refresh_job: customers_sql.CUSTOMER_PROFILES,
    customers.customer_behaviour: customers_sql.CUSTOMER_BEHAVIOUR,
    customers.rfm_values: customers_sql.RFM_VALUES,
    customers.rfm_scores: customers_sql.RFM_SCORES,
    customers.rfm_segment_labels: customers_sql.RFM_SEGMENT_LABELS,
    customers.measured_promo_segments: customers_sql.MEASURED_PROMO_SEGMENTS,
    customers.segment_counts: customers_sql.SEGMENT_COUNTS,
    customers.segment_migration: customers_sql.SEGMENT_MIGRATION,
    recommender_training.customer_product_matrix: recommender_training_sql.CUSTOMER_PRODUCT_MATRIX,
    recommender_training.interactions: recommender_training_sql.INTERACTIONS,
    recommender_training.interaction_stats: recommender_training_sql.INTERACTION_STATS,
    recommender_training.dense_ids: recommender_training_sql.DENSE_IDS,
    recommender_scoring.saved_model_scoring_job: recommender_scoring_sql.SCORED_REQUESTS,
    recommender_scoring.saved_model_loss: recommender_scoring_sql.SAVED_MODEL_LOSS,
    recommender_scoring.score_all_pairs: recommender_scoring_sql.SCORE_ALL_PAIRS,
    recommender_scoring.score_histogram: recommender_scoring_sql.SCORE_HISTOGRAM,
    recommender_scoring.recommend_top_k: recommender_scoring_sql.RECOMMEND_TOP_K,
    recommender_scoring.recommend_promotions: recommender_scoring_sql.RECOMMEND_PROMOTIONS,
    recommender_scoring.saved_model_ranking_metrics: (
        recommender_scoring_sql.SAVED_MODEL_RANKING_METRICS
    ),
    recommender_scoring.popularity_ranking_metrics: (
        recommender_scoring_sql.POPULARITY_RANKING_METRICS
    ),
    recommender_scoring.margin_protected_offers: recommender_scoring_sql.MARGIN_PROTECTED_OFFERS,
    recommender_scoring.campaign_audience: recommender_scoring_sql.CAMPAIGN_AUDIENCE,
    trade.promotion_uplift: trade_sql.PROMOTION_UPLIFT,
    trade.gross_profit_by_month: trade_sql.GROSS_PROFIT_BY_MONTH,
    trade.weekday_hour_profile: trade_sql.WEEKDAY_HOUR_PROFILE,
    trade.batch_sell_through: trade_sql.BATCH_SELL_THROUGH,
    trade.daily_stock_balance: trade_sql.DAILY_STOCK_BALANCE,
    trade.stockout_risk: trade_sql.STOCKOUT_RISK,
    trade.expiring_stock_risk: trade_sql.EXPIRING_STOCK_RISK,
    trade.store_replenishment_job: trade_sql.STORE_REPLENISHMENT,
    trade.stockout_lost_sales_job: trade_sql.STOCKOUT_LOST_SALES,
    trade.basket_affinity: trade_sql.BASKET_AFFINITY,
    jobs.stream_daily_demand: jobs_sql.DAILY_DEMAND_WITH_ROWS,
    jobs.stream_latest_transactions: jobs_sql.LATEST_TRANSACTIONS,
    jobs.stream_customer_rfm: jobs_sql.CUSTOMER_RFM,
    jobs.stream_sale_quality_counts: jobs_sql.SALE_QUALITY_COUNTS,
    jobs.stream_pair_scoring: jobs_sql.PAIR_SCORES,
}
CASES = [
    (query, folder)
    for folder in ("small_dir", "odd_dir", "awkward_dir", "no_sales_dir")
    for query in SQL_BY_QUERY
    if (query, folder) != (features.demand_time_split, "no_sales_dir")
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases in a thread pool, since each mostly waits on small Spark jobs."""

    def compare_with_sql(query, data_dir):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    items = (item for item in request.session.items if item.path == request.path)
    selected = [
        (item.callspec.params["query"], item.callspec.params["folder"])
        for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (query, folder): pool.submit(
            compare_with_sql, query, request.getfixturevalue(folder)
        )
        for query, folder in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query, folder", CASES)
def test_query_matches_reference_sql(comparisons, query, folder):
    comparisons[query, folder].result()
