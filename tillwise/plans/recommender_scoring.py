"""Batch scoring and evaluation with a saved recommender.

The model's two factor tables are read from ``model_dir`` (for example, a model version directory),
which defaults to ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import offers, recommend
from tillwise.operators.catalogue_index import IndexSettings, indexed_top_k
from tillwise.operators.factors import FactorModel
from tillwise.operators.interactions import PAIR_KEYS, build_temporal_holdout
from tillwise.operators.ranking_metrics import (
    evaluate_best_sellers,
    evaluate_recommender,
)
from tillwise.operators.segments import customer_segments
from tillwise.plans.preparation import open_promotions
from tillwise.plans.recommender_training import interactions
from tillwise.settings import TEST_DAYS
from tillwise.sources.tables import RetailTables


def saved_model_scoring_job(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score the requested customer-product pairs, returning 0 for IDs not in the model."""
    requests = (
        RetailTables(spark, data_dir)
        .load("score_requests")
        .select("request_id", *PAIR_KEYS)
    )
    return FactorModel.load(spark, model_dir or data_dir).score(requests)


def saved_model_loss(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved model's MSE on current interactions, which indicates when to retrain."""
    return FactorModel.load(spark, model_dir or data_dir).loss(
        interactions(spark, data_dir)
    )


def score_all_pairs(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every customer-product pair."""
    return recommend.score_all_pairs(FactorModel.load(spark, model_dir or data_dir))


def score_histogram(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute a 60-bin histogram of all customer-product scores."""
    return recommend.score_histogram(FactorModel.load(spark, model_dir or data_dir))


def recommend_top_k(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the five highest-scoring unpurchased products for each customer."""
    model = FactorModel.load(spark, model_dir or data_dir)
    return recommend.recommend_top_k(model, interactions(spark, data_dir))


def approx_recommend_top_k(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return approximate top-5 unpurchased products without fully scoring a large catalogue."""
    model = FactorModel.load(spark, model_dir or data_dir)
    return indexed_top_k(model, interactions(spark, data_dir), settings=settings)


def recommend_promotions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Join the top-5 recommendations to product names and all active or upcoming promotions."""
    recommendations = recommend_top_k(spark, data_dir, model_dir)
    offers_df = offers.build_promotion_offers(
        recommendations, open_promotions(spark, data_dir)
    )
    return offers.add_product_names(offers_df, RetailTables(spark, data_dir).products)


def saved_model_ranking_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the top-5 recommendations against first-time purchases in the last 60 days."""
    split = build_temporal_holdout(RetailTables(spark, data_dir).sales, TEST_DAYS)
    model = FactorModel.load(spark, model_dir or data_dir)
    return evaluate_recommender(model, split).drop("held_out_pairs")


def popularity_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the popularity baseline on the same holdout as `saved_model_ranking_metrics`."""
    tables = RetailTables(spark, data_dir)
    split = build_temporal_holdout(tables.sales, TEST_DAYS)
    return evaluate_best_sellers(tables.load("customer_factors"), split).drop(
        "held_out_pairs"
    )


def margin_protected_offers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Add the highest discount to each top-5 offer, except for loyal full-price customers."""
    return offers.build_margin_protected_offers(
        recommend_top_k(spark, data_dir, model_dir),
        open_promotions(spark, data_dir),
        customer_segments(RetailTables(spark, data_dir).sales),
    )


def campaign_audience(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count offers and customers in the top-5 recommendations per active or upcoming campaign."""
    recommendations = recommend_top_k(spark, data_dir, model_dir)
    return offers.count_campaign_audience(
        recommendations, open_promotions(spark, data_dir)
    )
