"""Broadcast ALS for any number of customers, when the catalogue fits in each task's memory.

Ratings are grouped by customer and packed into blocks once, and are never shuffled or sorted again.
Each epoch is one job: every task solves its customer vectors against the broadcast product vectors
and immediately accumulates them into per-product moment matrices. Only the moments are shuffled, so
popular products cause no skew. Customer vectors are derived from the product vectors, so they are
not stored between epochs and lineage does not grow.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, size

from tillwise.functions.arrays import collect_sparse
from tillwise.functions.matrices import (
    Penalty,
    add_moments,
    list_sizes,
    ridge_by_lookup,
    ridge_from_moments,
    to_lists,
    to_matrix,
)
from tillwise.operators.factors import EpochLoss, FactorModel
from tillwise.settings import RecommenderSettings
from tillwise.sources.schemas import SCHEMAS
from tillwise.workspace import checkpoint, compute_bounded_partition_count

# Per-task memory limit for product moment matrices: about 17,000 products at rank 30.
MAX_MOMENT_BYTES = 128 << 20
MAX_PARTITION_RATINGS = 5_000_000
# Target number of ratings per block.
CHUNK_RATINGS = 200_000

# Each partition can shuffle moments for the whole catalogue, so small partitions are inefficient.
_MIN_PARTITION_RATINGS_PER_PRODUCT = 40
_PRODUCTS_PER_SLAB = 8


def can_broadcast(product_count: int, rank: int) -> bool:
    """Return whether the moment matrices of all products fit within the per-task memory limit."""
    return product_count * (rank + 1) ** 2 * 8 <= MAX_MOMENT_BYTES


def run_epochs(
    ratings: DataFrame, pair_count: int, start: DataFrame, settings: RecommenderSettings
) -> tuple[FactorModel, list[EpochLoss]]:
    """Run ALS from ``start``, which holds each rated product's vector and ``ratings`` count."""
    spark = ratings.sparkSession
    catalogue = start.toArrow().sort_by("product_id")
    ids = catalogue["product_id"]
    vectors = to_matrix(catalogue["features"], settings.rank)
    slots = spark.createDataFrame(
        pa.table({"product_id": ids, "slot": np.arange(len(ids))})
    )

    min_ratings = _MIN_PARTITION_RATINGS_PER_PRODUCT * len(ids)
    partitions = compute_bounded_partition_count(
        spark, pair_count, min_ratings, MAX_PARTITION_RATINGS
    )
    solver_partitions = math.ceil(min(partitions / 2, len(ids) / _PRODUCTS_PER_SLAB))
    baskets = checkpoint(
        ratings.join(broadcast(slots), "product_id")
        .repartition(partitions, "customer_id")
        .groupBy("customer_id")
        .agg(collect_sparse("slot", "interaction").alias("basket"))
        .select("customer_id", "basket.position", "basket.value")
        .toDF("customer_id", "slots", "ratings")
        .sortWithinPartitions(size("slots"), "customer_id")
    )
    blocks = (
        baskets.drop("customer_id").mapInArrow(_pack_blocks, "block binary").persist()
    )

    penalty = Penalty(settings.penalty, settings.weighted_penalty)
    buyer_counts = catalogue["ratings"].to_numpy()
    losses = []
    for epoch in range(1, settings.epochs + 1):
        broadcast_vectors = spark.sparkContext.broadcast(vectors)
        vectors, loss = _run_epoch(
            blocks, broadcast_vectors, buyer_counts, solver_partitions, penalty
        )
        losses.append(loss)
        if epoch < settings.epochs:
            broadcast_vectors.destroy()

    solve_customers = partial(_solve_customers, broadcast_vectors, penalty)
    customers = checkpoint(
        baskets.mapInArrow(solve_customers, SCHEMAS["customer_factors"])
    )
    blocks.unpersist()
    products = spark.createDataFrame(
        pa.table({"product_id": ids, "features": to_lists(vectors)})
    )
    return FactorModel(customers, products), losses


def _run_epoch(
    blocks: DataFrame,
    products: Broadcast,
    buyers: np.ndarray,
    solvers: int,
    penalty: Penalty,
) -> tuple[np.ndarray, EpochLoss]:
    rank = products.value.shape[1]
    solutions = (
        blocks.mapInArrow(
            partial(_compute_product_moments, products, penalty),
            "slab bigint, moments binary, customer_length double",
        )
        .repartition(solvers, "slab")
        .mapInArrow(
            partial(_solve_products, rank, buyers, penalty),
            "slab bigint, vectors array<double>, squared_error double, squared_length double",
        )
        .toArrow()
        .sort_by("slab")
    )
    loss = EpochLoss(*(sum(solutions[name].to_pylist()) for name in EpochLoss._fields))
    return to_matrix(solutions["vectors"], rank), loss


def _iter_customer_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's customers in chunks that target ``CHUNK_RATINGS`` ratings each."""
    for batch in batches:
        step = max(
            len(batch) * CHUNK_RATINGS // int(list_sizes(batch["slots"]).sum()), 1
        )
        for offset in range(0, len(batch), step):
            yield batch.slice(offset, step)


def _flatten_baskets(
    baskets: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slots, ratings = (
        baskets[name].flatten().to_numpy() for name in ("slots", "ratings")
    )
    return slots, ratings, list_sizes(baskets["slots"])


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each chunk with its product sort order, to avoid row conversion in every epoch."""
    for slots, ratings, sizes in map(_flatten_baskets, _iter_customer_chunks(batches)):
        slots = slots.astype(np.min_scalar_type(slots.max()))
        order = np.argsort(slots, kind="stable").astype(np.int32)
        yield pa.record_batch({"block": [pickle.dumps((slots, ratings, sizes, order))]})


def _solve_customers(
    products: Broadcast, penalty: Penalty, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for baskets in _iter_customer_chunks(batches):
        vectors = to_lists(
            ridge_by_lookup(products.value, *_flatten_baskets(baskets), penalty)
        )
        yield pa.record_batch(
            {"customer_id": baskets["customer_id"], "features": vectors}
        )


def _compute_product_moments(
    products: Broadcast, penalty: Penalty, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial product moments, one row per slab (a small range of products)."""
    product_count, rank = products.value.shape
    moments = np.zeros((product_count, rank + 1, rank + 1))
    customer_squared_norm = 0.0
    has_ratings = np.zeros(product_count, bool)
    for block in (block for batch in batches for block in batch["block"]):
        slots, ratings, sizes, order = pickle.loads(block.as_buffer())
        vectors = ridge_by_lookup(products.value, slots, ratings, sizes, penalty)
        customer_indices = np.arange(len(sizes)).repeat(sizes)
        rating_counts = np.bincount(slots, minlength=product_count)
        add_moments(
            moments,
            vectors,
            customer_indices.take(order),
            ratings.take(order),
            rating_counts,
        )
        has_ratings |= rating_counts > 0
        customer_squared_norm += penalty.squared_length(vectors, sizes)

    # The moments are symmetric, so shuffle only the upper triangle. Skip slabs without ratings.
    upper_triangles = moments[:, *np.triu_indices(rank + 1)]
    slabs = np.split(
        upper_triangles, range(_PRODUCTS_PER_SLAB, product_count, _PRODUCTS_PER_SLAB)
    )
    if rated_slabs := np.unique(
        np.flatnonzero(has_ratings) // _PRODUCTS_PER_SLAB
    ).tolist():
        yield pa.record_batch(
            {
                "slab": rated_slabs,
                "moments": [slabs[slab].tobytes() for slab in rated_slabs],
                "customer_length": [customer_squared_norm]
                + [0.0] * (len(rated_slabs) - 1),
            }
        )


def _solve_products(
    rank: int, buyers: np.ndarray, penalty: Penalty, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each slab's partial moments incrementally, then solve for its product vectors."""
    moments: dict[int, np.ndarray] = defaultdict(float)
    squared_norms: dict[int, float] = defaultdict(float)
    for batch in batches:
        for record in batch.to_pylist():
            moments[record["slab"]] += np.frombuffer(record["moments"])
            squared_norms[record["slab"]] += record["customer_length"]

    rows, columns = np.triu_indices(rank + 1)
    for slab, slab_moments in moments.items():
        upper_triangles = slab_moments.reshape(-1, len(rows))
        full_moments = np.empty((len(upper_triangles), rank + 1, rank + 1))
        full_moments[:, rows, columns] = full_moments[:, columns, rows] = (
            upper_triangles
        )
        sizes = buyers[slab * _PRODUCTS_PER_SLAB :][: len(full_moments)]
        vectors, errors = ridge_from_moments(full_moments, sizes, penalty)
        yield pa.record_batch(
            {
                "slab": [slab],
                "vectors": [vectors.ravel()],
                "squared_error": [errors.sum()],
                "squared_length": [
                    squared_norms[slab] + penalty.squared_length(vectors, sizes)
                ],
            }
        )
