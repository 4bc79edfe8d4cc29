"""Offer publishing from versioned recommender models, with rollback support."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.functions.calendar import last_sale_date
from tillwise.operators.factors import FactorModel
from tillwise.operators.interactions import build_interactions, aggregate_pair_totals
from tillwise.operators.offers import add_product_names, build_promotion_offers
from tillwise.operators.promotions import filter_open_promotions
from tillwise.operators.recommend import recommend_top_k
from tillwise.plans.recommender_training import (
    RECOMMENDER,
    RECOMMENDER_JOB,
    warm_start_model,
)
from tillwise.settings import TOP_K
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import RetailTables

PUBLICATION_JOB = "offer_publication"
ROLLBACK_JOB = "serving_model_offers"


def save_version(
    model_store: Outputs,
    job: str,
    model: FactorModel,
    metrics: Mapping[str, float] | None = None,
) -> int:
    """Save a model under a new run of ``job``, register it and return its version number."""
    run = model_store.start_run(job)
    model.save(run.model_folder)
    run.finish({"rank": model.rank}, metrics or {})
    return model_store.model_versions(RECOMMENDER).register(run)


def publish_offers(
    tables: RetailTables,
    outputs: Outputs,
    models_dir: str,
    version: int | str = "serving",
    top_k: int = TOP_K,
) -> DataFrame:
    """Overwrite the published offers using a model version from ``models_dir``, without training.

    ``version`` is ``serving``, ``latest`` or a number. It is resolved once, so a concurrent
    rollback cannot mix two models. If the version does not exist, `FileNotFoundError` is raised
    and the published offers are unchanged. The returned rows are saved with the run and also
    include ``model_version``, ``rank`` and ``raw_score``.
    """
    registry = Outputs(tables.spark, models_dir).model_versions(RECOMMENDER)
    version_number = registry.number(version)
    model = FactorModel.load(tables.spark, registry.folder(version_number))
    recommendations = recommend_top_k(
        model, build_interactions(aggregate_pair_totals(tables.sales)), top_k
    )
    promotions = filter_open_promotions(tables.promotions, last_sale_date(tables.sales))
    offers = build_promotion_offers(recommendations, promotions, "rank", "raw_score")
    enriched_offers = add_product_names(offers, tables.products)

    run = outputs.start_run(PUBLICATION_JOB)
    columns = (
        *recommendations.columns,
        *enriched_offers.drop(*recommendations.columns).columns,
    )
    saved_offers = run.keep(
        "offers",
        enriched_offers.select(lit(version_number).alias("model_version"), *columns),
    )
    outputs.publish(
        RECOMMENDER_JOB, saved_offers.drop("model_version", "rank", "raw_score")
    )
    run.finish(
        {"models_dir": models_dir, "model_version": version_number},
        {"offers": saved_offers.count()},
    )
    return saved_offers


def serving_model_offers_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Deploy a warm-started recommender and publish its offers, then roll back and republish.

    The saved and warm-started models are registered as two versions in ``models_dir``. It defaults
    to this run's directory, in which case they are versions 1 and 2 on every run.
    Returns the union of both sets of published offers.
    """
    tables = RetailTables(spark, data_dir)
    outputs = Outputs(spark, output_dir, data_dir)
    run = outputs.start_run(ROLLBACK_JOB)
    model_store = Outputs(spark, models_dir or run.folder)
    saved_model = FactorModel.load(spark, data_dir)
    old_version = save_version(model_store, "recommender_import", saved_model)
    fit = warm_start_model(
        saved_model, build_interactions(aggregate_pair_totals(tables.sales))
    )
    new_version = save_version(
        model_store, "als_warm_start", fit.model, {"final_training_mse": fit.final_mse}
    )

    def deploy_and_publish(publication: int, version: int) -> DataFrame:
        model_store.model_versions(RECOMMENDER).put_in_service(version)
        offers = publish_offers(tables, outputs, model_store.folder)
        return offers.select(lit(publication).alias("publication"), "*")

    all_offers = deploy_and_publish(1, new_version).union(
        deploy_and_publish(2, old_version)
    )
    run.finish(
        {
            "models_dir": model_store.folder,
            "serving": old_version,
            "latest": new_version,
        },
        {},
    )
    return all_offers
