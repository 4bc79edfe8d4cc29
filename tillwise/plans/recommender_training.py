"""Recommender training pipeline: build interactions from sales, fit ALS and publish offers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions.calendar import last_sale_date
from tillwise.operators import interactions as purchases
from tillwise.operators.als import training as als
from tillwise.operators.factors import FactorModel
from tillwise.operators.interactions import PAIR_KEYS
from tillwise.operators.offers import add_product_names, build_promotion_offers
from tillwise.operators.promotions import filter_open_promotions
from tillwise.operators.ranking_metrics import evaluate_recommender
from tillwise.operators.recommend import recommend_top_k, score_histogram
from tillwise.operators.segments import segment_counts
from tillwise.plans.customers import publish_customer_segments
from tillwise.settings import RFM_QUANTILES, RecommenderSettings
from tillwise.sources.outputs import JobRun, Outputs
from tillwise.sources.tables import RetailTables
from tillwise.workspace import checkpoint, create_local_dataframe, run_concurrently

RECOMMENDER_JOB = "promotion_recommendations"
SELECTION_JOB = "recommender_selection"
RECOMMENDER = "recommender"
WARM_START_EPOCHS = 5
CANDIDATE_SETTINGS = tuple(
    RecommenderSettings(rank=rank, penalty=penalty)
    for rank in (30, 10)
    for penalty in (0.1, 1.0)
)

_COMPARISON_SCHEMA = (
    "run_no int, n_factors int, reg_lambda double, precision_at_k double, recall_at_k double, "
    "ndcg_at_k double, hit_rate_at_k double, coverage double, evaluated_users bigint, "
    "held_out_pairs bigint, final_training_mse double, selected int"
)


@dataclass(frozen=True)
class RecommenderExperiment:
    """Customer-product totals, a random train/test split and a model fitted on the training set."""

    settings: RecommenderSettings
    totals: DataFrame
    split: DataFrame
    training: als.AlsFit

    @classmethod
    def fit(
        cls, sales: DataFrame, settings: RecommenderSettings = RecommenderSettings()
    ) -> RecommenderExperiment:
        totals = checkpoint(purchases.aggregate_pair_totals(sales))
        split = purchases.add_random_holdout(
            purchases.build_interactions(totals), settings
        )
        training = als.train_als(split.filter(col("is_test") == 0), totals, settings)
        return cls(settings, totals, split, training)

    def metrics(self) -> DataFrame:
        """Compute ranking metrics on the held-out purchases."""
        return evaluate_recommender(
            self.training.model, self.split, self.settings.top_k
        )

    def recommendations(self) -> DataFrame:
        """Return each customer's top-k products, excluding both training and held-out purchases."""
        return recommend_top_k(self.training.model, self.split, self.settings.top_k)


def publish_recommendations(
    tables: RetailTables,
    outputs: Outputs,
    settings: RecommenderSettings = RecommenderSettings(),
    quantiles: int = RFM_QUANTILES,
) -> DataFrame:
    """Train, evaluate and save the recommender; publish offers and segments; log the run.

    The model is registered as a new version and promoted to serving, since its offers are now live.
    """
    run = outputs.start_run(RECOMMENDER_JOB)
    experiment = RecommenderExperiment.fit(tables.sales, settings)
    experiment.training.model.save(run.model_folder)
    promotions = filter_open_promotions(tables.promotions, last_sale_date(tables.sales))
    offers = build_promotion_offers(experiment.recommendations(), promotions)
    publish_segments = partial(publish_customer_segments, tables, outputs, quantiles)
    artifacts = run.keep_all(
        offers=lambda: add_product_names(offers, tables.products),
        segment_counts=lambda: segment_counts(publish_segments()),
        metrics=experiment.metrics,
        loss_curve=experiment.training.loss_curve,
        score_histogram=lambda: score_histogram(experiment.training.model),
        matrix_size=lambda: purchases.compute_interaction_stats(experiment.totals),
    )
    outputs.publish(RECOMMENDER_JOB, artifacts["offers"])

    metrics = (
        artifacts["metrics"].first().asDict()
        | artifacts["matrix_size"].first().asDict()
    )
    run.finish(
        asdict(settings),
        metrics | {"final_training_mse": experiment.training.final_mse},
    )
    registry = outputs.model_versions(RECOMMENDER)
    registry.put_in_service(registry.register(run))
    return artifacts["offers"]


def promotion_recommendation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Train the recommender and publish five unpurchased products per customer with promotions."""
    tables = RetailTables(spark, data_dir)
    outputs = Outputs(spark, output_dir, data_dir)
    return publish_recommendations(tables, outputs, settings)


def recommender_selection_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[RecommenderSettings] = CANDIDATE_SETTINGS,
) -> DataFrame:
    """Train one recommender per candidate, compare them on a shared holdout and promote the best.

    The holdout uses the first candidate's settings. Every model is logged and registered as a
    version. The one with the highest NDCG is promoted to serving; ties go to the earlier candidate.
    """
    outputs = Outputs(spark, output_dir, data_dir)
    totals = checkpoint(
        purchases.aggregate_pair_totals(RetailTables(spark, data_dir).sales)
    )
    split = purchases.add_random_holdout(
        purchases.build_interactions(totals), candidates[0]
    )

    def run_trial(settings: RecommenderSettings) -> tuple[JobRun, dict]:
        run = outputs.start_run(SELECTION_JOB)
        training = als.train_als(split.filter(col("is_test") == 0), totals, settings)
        training.model.save(run.model_folder)
        metrics = (
            evaluate_recommender(training.model, split, settings.top_k).first().asDict()
        )
        metrics["final_training_mse"] = (
            training.final_mse if training.observed_pairs else None
        )
        run.finish(asdict(settings), metrics)
        return run, metrics

    runs, results = zip(
        *run_concurrently(
            spark, (partial(run_trial, candidate) for candidate in candidates)
        )
    )
    best_idx = max(range(len(runs)), key=lambda idx: results[idx]["ndcg_at_k"])
    registry = outputs.model_versions(RECOMMENDER)
    version_numbers = [registry.register(run) for run in runs]
    registry.put_in_service(version_numbers[best_idx])
    rows = [
        (
            idx + 1,
            settings.rank,
            float(settings.penalty),
            *metrics.values(),
            int(idx == best_idx),
        )
        for idx, (settings, metrics) in enumerate(zip(candidates, results))
    ]
    return create_local_dataframe(spark, rows, _COMPARISON_SCHEMA)


def customer_product_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an array of total quantities per customer and save the product-to-index mapping."""
    matrix = purchases.build_quantity_matrix(RetailTables(spark, data_dir).sales)
    run = Outputs(spark, output_dir, data_dir).start_run("customer_product_matrix")
    run.keep("product_positions", matrix.products)
    run.finish({"data_dir": data_dir}, {})
    return matrix.rows


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recommender's input: the log-scaled purchase quantity per customer and product."""
    return purchases.build_interactions(
        purchases.aggregate_pair_totals(RetailTables(spark, data_dir).sales)
    )


def interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, density and sparsity of the customer-product matrix."""
    return purchases.compute_interaction_stats(
        purchases.aggregate_pair_totals(RetailTables(spark, data_dir).sales)
    )


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous integer IDs to the customers and products in the interaction matrix."""
    return purchases.assign_dense_ids(RetailTables(spark, data_dir).sales)


def interaction_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interactions with a reproducible sample of exactly 20% flagged as the test set."""
    return purchases.add_random_holdout(
        interactions(spark, data_dir).select(*PAIR_KEYS, "interaction")
    )


def train_als(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit customer and product factors on all purchases, save them and return the saved factors."""
    run = Outputs(spark, output_dir, data_dir).start_run(RECOMMENDER_JOB)
    training = _fit_all_purchases(spark, data_dir)
    training.model.save(run.model_folder)
    run.finish(
        asdict(RecommenderSettings()), {"final_training_mse": training.final_mse}
    )
    return FactorModel.load(spark, run.model_folder).vectors()


def als_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommender's training error and objective after each of its 50 epochs."""
    return _fit_all_purchases(spark, data_dir).loss_curve()


def als_holdout_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Train on 80% of the interactions and evaluate the top-5 recommendations on the rest."""
    return RecommenderExperiment.fit(
        RetailTables(spark, data_dir).sales, settings
    ).metrics()


def weighted_als_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `als_holdout_metrics` with regularization weighted by each vector's rating count."""
    return als_holdout_metrics(
        spark, data_dir, RecommenderSettings(weighted_penalty=True)
    )


def warm_start_model(
    saved_model: FactorModel, interactions_df: DataFrame
) -> als.AlsFit:
    """Train a few more epochs on ``interactions_df``, starting from the saved product factors."""
    rank = saved_model.rank or RecommenderSettings.rank
    return als.refine_als(
        interactions_df,
        saved_model.products,
        RecommenderSettings(rank, WARM_START_EPOCHS),
    )


def als_warm_start(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Warm-start from the saved recommender and train for five epochs on current sales."""
    saved_model = FactorModel.load(spark, model_dir or data_dir)
    return warm_start_model(saved_model, interactions(spark, data_dir)).model.vectors()


def fold_in_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for purchasing customers missing from the saved model, without retraining."""
    saved_model = FactorModel.load(spark, data_dir)
    interactions_df = interactions(spark, data_dir)
    return als.fold_in_customers(
        interactions_df, saved_model, RecommenderSettings().penalty
    )


def _fit_all_purchases(spark: SparkSession, data_dir: str) -> als.AlsFit:
    totals = checkpoint(
        purchases.aggregate_pair_totals(RetailTables(spark, data_dir).sales)
    )
    return als.train_als(purchases.build_interactions(totals), totals)
