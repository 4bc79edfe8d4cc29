"""Join-based ALS for any number of customers and products.

Each half-epoch joins the ratings to the fixed side's vectors, groups them by the other id and is
checkpointed. Skewed keys are salted: each salt bucket is reduced to a fixed-size matrix of
cross-products, and Spark sums those matrices per key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    count,
    flatten,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tillwise.functions.arrays import collect_sparse
from tillwise.functions.matrices import (
    Penalty,
    list_sizes,
    ridge_by_group,
    ridge_from_moments,
    to_lists,
    to_matrix,
)
from tillwise.operators.factors import EpochLoss, FactorModel
from tillwise.operators.interactions import PAIR_KEYS
from tillwise.settings import RecommenderSettings
from tillwise.workspace import prepare_lookup_table, checkpoint

# Keys with more ratings than this are salted. A group of this size takes about a megabyte.
MAX_GROUP_RATINGS = 5_000

_OTHER_SIDE = {"customer_id": "product_id", "product_id": "customer_id"}
_SOLUTION_SCHEMA = "struct<features: array<double>, squared_error: double>"


def alternate(
    ratings: DataFrame, start: DataFrame, settings: RecommenderSettings
) -> tuple[FactorModel, list[EpochLoss]]:
    """Run ALS from ``start``, which holds an initial vector for every rated product."""
    salted_ratings = {key: salt_skewed_keys(ratings, key) for key in PAIR_KEYS}
    penalty = Penalty(settings.penalty, settings.weighted_penalty)
    squared_norm = aggregate("features", lit(0.0), lambda acc, x: acc + x * x)
    l2_term = F.sum(squared_norm * (col("ratings") if penalty.per_example else 1))

    def run_half_epoch(key: str, fixed_factors: DataFrame) -> DataFrame:
        # Force a sort-merge join: a checkpoint's size estimate is too unreliable to auto-broadcast.
        fixed_factors = fixed_factors.select(_OTHER_SIDE[key], "features").hint("merge")
        return checkpoint(
            solve_side(salted_ratings[key], key, fixed_factors, settings.rank, penalty)
        )

    products, losses = checkpoint(start), []
    for _ in range(settings.epochs):
        customers = run_half_epoch("customer_id", products)
        products = run_half_epoch("product_id", customers)
        squared_error, product_l2 = products.agg(
            F.sum("squared_error"), l2_term
        ).first()
        losses.append(
            EpochLoss(squared_error, customers.agg(l2_term).first()[0] + product_l2)
        )
    factors = (
        df.select(key, "features") for df, key in zip((customers, products), PAIR_KEYS)
    )
    return FactorModel(*factors), losses


def salt_skewed_keys(ratings: DataFrame, key: str) -> DataFrame:
    """Add the salt column ``piece``: a bucket number for skewed ``key`` values, otherwise null."""
    skewed_keys = (
        ratings.groupBy(key)
        .agg(ceil(count("*") / MAX_GROUP_RATINGS).alias("pieces"))
        .filter(col("pieces") > 1)
    )
    salt = pmod(xxhash64(_OTHER_SIDE[key]), col("pieces")).alias("piece")
    return ratings.join(prepare_lookup_table(skewed_keys), key, "left").select(
        *PAIR_KEYS, "interaction", salt
    )


def solve_side(
    salted_ratings: DataFrame,
    key: str,
    fixed_factors: DataFrame,
    rank: int,
    penalty: Penalty,
) -> DataFrame:
    """Solve a ridge regression for each ``key`` value against the other side's ``fixed_factors``.

    Returns ``(key, ratings, features, squared_error)``.
    """
    width = rank + 1

    @arrow_udf(_SOLUTION_SCHEMA)
    def solve_from_examples(groups: pa.Array) -> pa.Array:
        examples = to_matrix(groups, width)
        sizes = list_sizes(groups) // width
        vectors = ridge_by_group(examples, sizes, penalty)
        errors = examples[:, rank] - np.vecdot(
            examples[:, :rank], vectors.repeat(sizes, axis=0)
        )
        return _to_solution_structs(
            vectors, np.add.reduceat(errors**2, np.cumsum(sizes) - sizes)
        )

    @arrow_udf("array<double>")
    def compute_moments(groups: pa.Array) -> pa.Array:
        matrices = (group.values.to_numpy().reshape(-1, width) for group in groups)
        return pa.array([(matrix.T @ matrix).ravel() for matrix in matrices])

    @arrow_udf(_SOLUTION_SCHEMA)
    def solve_from_moments(moments: pa.Array, sizes: pa.Array) -> pa.Array:
        matrices = to_matrix(moments, width).reshape(-1, width, width)
        return _to_solution_structs(
            *ridge_from_moments(matrices, sizes.to_numpy(), penalty)
        )

    example = concat("features", array("interaction"))
    grouped = (
        salted_ratings.join(fixed_factors, _OTHER_SIDE[key])
        .groupBy(key, "piece")
        .agg(
            count("*").alias("ratings"),
            flatten(collect_list(example)).alias("examples"),
        )
    )
    unsalted_solutions = grouped.filter(col("piece").isNull()).select(
        key, "ratings", solve_from_examples("examples")
    )
    salted_solutions = (
        grouped.filter(col("piece").isNotNull())
        .select(
            key,
            "ratings",
            posexplode(compute_moments("examples")).alias("place", "moment"),
        )
        .groupBy(key, "place")
        .agg(F.sum("ratings").alias("ratings"), F.sum("moment").alias("moment"))
        .groupBy(key, "ratings")
        .agg(collect_sparse("place", "moment").alias("moments"))
        .select(key, "ratings", solve_from_moments("moments.value", "ratings"))
    )
    solutions = unsalted_solutions.union(salted_solutions).toDF(
        key, "ratings", "solution"
    )
    return solutions.select(key, "ratings", "solution.*")


def _to_solution_structs(vectors: np.ndarray, errors: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [to_lists(vectors), errors], ["features", "squared_error"]
    )
