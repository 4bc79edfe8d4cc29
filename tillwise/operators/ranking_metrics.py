"""Evaluate recommendations against held-out purchases."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    element_at,
    least,
    lit,
    log2,
)

from tillwise.functions.columns import flag, null_to_zero, total
from tillwise.operators.factors import FactorModel
from tillwise.operators.interactions import PAIR_KEYS
from tillwise.operators.recommend import recommend_best_sellers, recommend_top_k
from tillwise.settings import TOP_K
from tillwise.workspace import checkpoint


def compute_ranking_metrics(
    recommendations: DataFrame, held_out: DataFrame, product_count: int, k: int
) -> DataFrame:
    """Compute precision, recall, NDCG and hit rate at ``k``, averaged over ``held_out`` customers.

    ``coverage`` is the fraction of all products recommended at least once. All metrics are 0 when
    there are no customers.
    """
    per_customer = (
        held_out.join(recommendations, PAIR_KEYS, "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("relevant"),
            count("rank").alias("hits"),
            total(1 / log2(col("rank") + 1)).alias("gain"),
        )
    )
    hits, relevant = col("hits"), col("relevant")
    ideal_dcg_values = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))
    )
    ideal_dcg = element_at(lit(ideal_dcg_values), least(relevant, lit(k)).cast("int"))
    metrics = {
        "precision_at_k": hits / k,
        "recall_at_k": hits / relevant,
        "ndcg_at_k": col("gain") / ideal_dcg,
        "hit_rate_at_k": flag(hits > 0),
    }
    recommended_product_count = recommendations.agg(
        count_distinct("product_id")
    ).scalar()
    return per_customer.agg(
        *(null_to_zero(avg(value)).alias(name) for name, value in metrics.items()),
        count("*").alias("evaluated_users"),
        total(relevant).alias("held_out_pairs"),
    ).select(
        *metrics,
        (recommended_product_count / max(product_count, 1)).alias("coverage"),
        "evaluated_users",
        "held_out_pairs",
    )


def evaluate_recommender(
    model: FactorModel, split: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Evaluate ``model`` with `compute_ranking_metrics` on the purchases marked ``is_test``.

    Only customers known to the model are evaluated, and their training purchases are excluded from
    the recommendations. ``split`` should be materialised.
    """
    held_out = split.filter(col("is_test") == 1).select(*PAIR_KEYS)
    eval_model = model.for_customers(held_out.select("customer_id").distinct())
    recommendations = checkpoint(
        recommend_top_k(eval_model, split.filter(col("is_test") == 0), k)
    )
    known_held_out = held_out.join(model.customers, "customer_id", "left_semi")
    return compute_ranking_metrics(
        recommendations, known_held_out, eval_model.product_count, k
    )


def evaluate_best_sellers(
    customers: DataFrame, split: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Compute the `evaluate_recommender` metrics for a popularity baseline ranked by buyer count."""
    train = split.filter(col("is_test") == 0)
    held_out = split.filter(col("is_test") == 1).join(
        customers, "customer_id", "left_semi"
    )
    recommendations = checkpoint(
        recommend_best_sellers(held_out.select("customer_id").distinct(), train, k)
    )
    return compute_ranking_metrics(
        recommendations, held_out, train.select("product_id").distinct().count(), k
    )
