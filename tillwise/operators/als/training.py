"""ALS training, warm-start refinement and fold-in of new customers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    transform,
    when,
    xxhash64,
)

from tillwise.functions.arrays import random_normal_vector
from tillwise.functions.matrices import Penalty
from tillwise.operators.als import by_broadcast, by_joins
from tillwise.operators.factors import EpochLoss, FactorModel
from tillwise.operators.interactions import PAIR_KEYS
from tillwise.settings import RecommenderSettings
from tillwise.workspace import checkpoint, create_local_dataframe, stage_as_parquet

logger = logging.getLogger(__name__)

_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class AlsFit:
    """A fitted model and its training loss after every epoch."""

    model: FactorModel
    observed_pairs: int
    penalty: float
    losses: Sequence[EpochLoss]

    @property
    def final_mse(self) -> float:
        return self.losses[-1].squared_error / max(self.observed_pairs, 1)

    def loss_curve(self) -> DataFrame:
        """Return the mean squared error and the non-increasing penalised objective per epoch."""
        pair_count = self.observed_pairs
        rows = [
            (
                epoch,
                pair_count,
                error / max(pair_count, 1),
                error + self.penalty * l2_term,
            )
            for epoch, (error, l2_term) in enumerate(self.losses, start=1)
        ]
        schema = "epoch int, observed_pairs bigint, mse double, objective double"
        return create_local_dataframe(self.model.products.sparkSession, rows, schema)


def train_als(
    ratings: DataFrame,
    known_pairs: DataFrame,
    settings: RecommenderSettings = RecommenderSettings(),
) -> AlsFit:
    """Fit an ALS model to ``ratings`` from randomly initialised vectors.

    Every id in ``known_pairs``, which includes all rated ids, gets a vector. Unrated ids keep
    their small random initial vector.
    """

    def init_factors(key: str) -> DataFrame:
        seed = xxhash64(lit(settings.seed), lit(key), key)
        vector = random_normal_vector(seed, settings.rank, settings.start_deviation)
        # Stage as Parquet, as the optimiser can otherwise infer an invalid filter from the vector
        # expression when joining on the id. A checkpoint would retain that expression.
        vectors = known_pairs.select(key).distinct().withColumn("features", vector)
        return stage_as_parquet(vectors, "start-vectors")

    products = init_factors("product_id")
    fit = refine_als(ratings, products, settings)
    unrated = FactorModel(
        checkpoint(
            init_factors("customer_id").join(
                fit.model.customers, "customer_id", "left_anti"
            )
        ),
        checkpoint(products.join(fit.model.products, "product_id", "left_anti")),
    )
    unrated_l2 = 0.0 if settings.weighted_penalty else unrated.squared_length()
    model = FactorModel(
        fit.model.customers.unionByName(unrated.customers),
        fit.model.products.unionByName(unrated.products),
    )
    losses = [EpochLoss(error, l2_term + unrated_l2) for error, l2_term in fit.losses]
    return AlsFit(model, fit.observed_pairs, settings.penalty, losses)


def refine_als(
    ratings: DataFrame, products: DataFrame, settings: RecommenderSettings
) -> AlsFit:
    """Run the configured epochs from the given product vectors, using zeros for missing ones.

    The result has a vector for exactly the customers and products that have a rating.
    """
    ratings = checkpoint(ratings.select(*PAIR_KEYS, "interaction"))
    pair_count, product_count = ratings.agg(
        count("*"), count_distinct("product_id")
    ).first()
    zeros = array_repeat(lit(0.0), settings.rank)
    initial_factors = (
        ratings.groupBy("product_id")
        .agg(count("*").alias("ratings"))
        .join(products, "product_id", "left")
        .select("product_id", "ratings", coalesce("features", zeros).alias("features"))
    )
    if pair_count == 0:
        empty_factors = initial_factors.drop("ratings")
        model = FactorModel(
            empty_factors.toDF("customer_id", "features"), empty_factors
        )
        losses = [EpochLoss(0.0, 0.0)] * settings.epochs
    elif by_broadcast.can_broadcast(product_count, settings.rank):
        model, losses = by_broadcast.run_epochs(
            ratings, pair_count, initial_factors, settings
        )
    else:
        model, losses = by_joins.alternate(ratings, initial_factors, settings)
    logger.info("Fitted %d ratings in %d epochs", pair_count, settings.epochs)
    return AlsFit(model, pair_count, settings.penalty, losses)


def fold_in_customers(
    ratings: DataFrame, model: FactorModel, penalty: float
) -> DataFrame:
    """Compute vectors for customers not in the model from their ratings of known products."""
    new_customer_ratings = ratings.join(model.customers, "customer_id", "left_anti")
    salted = by_joins.salt_skewed_keys(checkpoint(new_customer_ratings), "customer_id")
    unweighted_penalty = Penalty(penalty)
    solutions = by_joins.solve_side(
        salted, "customer_id", model.products, model.rank, unweighted_penalty
    )
    thresholded = transform(
        "features",
        lambda value: when(F.abs(value) > _ROUNDING_TOLERANCE, value).otherwise(0.0),
    )
    return solutions.select(
        "customer_id",
        col("ratings").alias("rated_products"),
        thresholded.alias("features"),
    )
