"""Tiled computation over the customer-product score matrix without materialising it.

The matrix is split into tiles of bounded size. Each task scores one tile at a time and emits only
the reduced result, such as the top-k products or aggregate counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
)

from tillwise.functions.matrices import list_sizes, to_matrix
from tillwise.operators.factors import FactorModel
from tillwise.operators.interactions import PAIR_KEYS
from tillwise.workspace import (
    MAX_BROADCAST_BYTES,
    get_full_parallelism,
    create_local_dataframe,
)

# Target number of customers, and of products, per shuffled block.
BLOCK_SIDE = 8192

_BLOCK_KEYS = ["row", "column"]
_MAX_SCORES_PER_TILE = 1 << 21


class Vectors(NamedTuple):
    """Ids and their factor vectors, with one matrix row per id."""

    ids: pa.Array
    matrix: np.ndarray


class Tile(NamedTuple):
    """A score matrix tile: customers, products sorted by id, and excluded (row, column) indices."""

    customers: Vectors
    products: Vectors
    excluded: tuple[np.ndarray, np.ndarray]

    def scores(self) -> np.ndarray:
        return self.customers.matrix @ self.products.matrix.T


TileFunction = Callable[[Tile], pa.RecordBatch]


def fits_broadcast(model: FactorModel) -> bool:
    """Return whether the catalogue can be broadcast, so each customer appears in only one tile."""
    return model.product_bytes <= MAX_BROADCAST_BYTES


def map_tiles(
    model: FactorModel,
    tile_fn: TileFunction,
    schema: str,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Apply ``tile_fn`` to tiles that together cover every customer-product pair exactly once.

    The distinct ``(customer_id, product_id)`` pairs in ``excluded`` are passed as tile indices.
    """
    spark = model.customers.sparkSession
    if model.product_count == 0:
        return create_local_dataframe(spark, [], schema)
    if not fits_broadcast(model):
        return _map_shuffled_tiles(model, tile_fn, schema, excluded)

    broadcast_products = spark.sparkContext.broadcast(
        model.products.toArrow().sort_by("product_id")
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product_vectors = _to_vectors(broadcast_products.value, "product_id")
        for batch in batches:
            customer_vectors = _to_vectors(pa.table(batch), "customer_id")
            excluded_rows = np.repeat(
                np.arange(len(batch)), list_sizes(batch["excluded"])
            )
            yield from map(
                tile_fn,
                _iter_tiles(
                    customer_vectors,
                    product_vectors,
                    excluded_rows,
                    batch["excluded"].flatten(),
                ),
            )

    customers = model.customers.repartition(get_full_parallelism(spark), "customer_id")
    if excluded is None:
        empty_array = array().cast("array<string>")
        return customers.withColumn("excluded", empty_array).mapInArrow(
            process_batches, schema
        )

    # Collect only catalogue products, so the broadcast size check also bounds each exclusion list.
    exclusion_lists = (
        excluded.join(broadcast(model.products.select("product_id")), "product_id")
        .repartition(get_full_parallelism(spark), "customer_id")
        .groupBy("customer_id")
        .agg(collect_list("product_id").alias("excluded"))
    )
    return customers.join(
        exclusion_lists.hint("merge"), "customer_id", "left"
    ).mapInArrow(process_batches, schema)


def _map_shuffled_tiles(
    model: FactorModel, tile_fn: TileFunction, schema: str, excluded: DataFrame | None
) -> DataFrame:
    """Hash-partition customers into block rows and products into block columns, then map tiles."""
    num_partitions = get_full_parallelism(model.customers.sparkSession)
    num_block_rows = max(math.ceil(model.customers.count() / BLOCK_SIDE), 1)
    num_block_columns = math.ceil(model.product_count / BLOCK_SIDE)
    block_row = pmod(F.hash("customer_id"), lit(num_block_rows)).alias("row")
    block_column = pmod(F.hash("product_id"), lit(num_block_columns)).alias("column")

    left = model.customers.select(
        block_row,
        _explode_range(num_block_columns).alias("column"),
        "customer_id",
        "features",
    )
    right = model.products.repartition(num_partitions, "product_id").select(
        _explode_range(num_block_rows).alias("row"),
        block_column,
        "product_id",
        "features",
    )
    # Union the excluded pairs with the product rows. Each pair's ids determine its block, which
    # avoids a join that would be skewed by best-selling products.
    right = right.withColumn("customer_id", lit(None).cast("string"))
    if excluded is not None:
        excluded_pairs = excluded.select(block_row, block_column, *PAIR_KEYS)
        right = right.unionByName(excluded_pairs, allowMissingColumns=True)

    def process_block(block_customers: pa.Table, right_table: pa.Table) -> pa.Table:
        is_exclusion = right_table["customer_id"].is_valid()
        block_products = right_table.filter(pc.invert(is_exclusion))
        exclusions = right_table.filter(is_exclusion)
        if not len(block_customers) or not len(block_products):
            return pa.table({})
        customer_vectors = _to_vectors(block_customers, "customer_id")
        product_vectors = _to_vectors(
            block_products.sort_by("product_id"), "product_id"
        )
        excluded_rows = (
            pc.index_in(exclusions["customer_id"], customer_vectors.ids)
            .fill_null(-1)
            .to_numpy()
        )
        tiles = _iter_tiles(
            customer_vectors, product_vectors, excluded_rows, exclusions["product_id"]
        )
        return pa.Table.from_batches(map(tile_fn, tiles))

    left, right = (
        side.repartition(num_partitions, *_BLOCK_KEYS).groupBy(*_BLOCK_KEYS)
        for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(process_block, schema)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _to_vectors(table: pa.Table, key: str) -> Vectors:
    rank = len(table["features"][0])
    return Vectors(table[key].combine_chunks(), to_matrix(table["features"], rank))


def _iter_tiles(
    customers: Vectors,
    products: Vectors,
    excluded_rows: np.ndarray,
    excluded_ids: pa.Array,
) -> Iterator[Tile]:
    excluded_columns = pc.index_in(excluded_ids, products.ids).fill_null(-1).to_numpy()
    has_product = excluded_columns >= 0
    rows_per_tile = max(_MAX_SCORES_PER_TILE // len(products.ids), 1)
    for start in range(0, len(customers.ids), rows_per_tile):
        row_slice = slice(start, start + rows_per_tile)
        in_tile = (
            (excluded_rows >= row_slice.start)
            & (excluded_rows < row_slice.stop)
            & has_product
        )
        excluded = (excluded_rows[in_tile] - start, excluded_columns[in_tile])
        yield Tile(
            Vectors(customers.ids[row_slice], customers.matrix[row_slice]),
            products,
            excluded,
        )
