"""Top-k recommendations from a catalogue that is too large for brute-force scoring.

The catalogue is clustered once into cells of similar products, and neighbouring cells are grouped
into blocks that fit in one task. Only cell metadata is broadcast. Each customer's query probes the
most promising block first, then only the blocks that could improve on that result. The metadata
gives true upper bounds, so the scores match an exhaustive search; how much work is pruned depends
on how well the products cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tillwise.functions.cells import (
    Cells,
    search_top_k_in_cells,
    nearest_centres,
    partition_cells,
    row_slices,
)
from tillwise.functions.matrices import to_matrix
from tillwise.operators.factors import FactorModel
from tillwise.operators.interactions import PAIR_KEYS
from tillwise.operators.recommend import (
    RANKED_SCHEMA,
    merge_top_k_lists,
    to_ranked_batch,
    recommend_top_k,
)
from tillwise.settings import TOP_K
from tillwise.workspace import (
    prepare_lookup_table,
    checkpoint,
    get_full_parallelism,
    create_local_dataframe,
)

Batches = Iterator[pa.RecordBatch]

# Memory limit for the cluster centres, regardless of catalogue size.
_MAX_CENTRE_BYTES = 16 << 20
_PROBE_SCHEMA = "customer_id string, features array<double>, floor double, block long"
_SEARCH_GROUP_KEY = ["block", "sitting"]


@dataclass(frozen=True)
class IndexSettings:
    """Cell and block sizes. These affect performance but never the scores.

    Cells hold at least ``cell_products`` products on average and grow with the square root of the
    catalogue size. Their centres are fitted in ``passes`` k-means iterations over about
    ``sample_per_cell`` products per cell. A task processes about ``block_side`` products and as
    many customers at a time.
    """

    cell_products: int = 128
    sample_per_cell: int = 64
    passes: int = 3
    block_side: int = 8192


class _IndexLayout(NamedTuple):
    """Cells grouped by proximity, with each group's start offset and a block-to-group mapping."""

    cells: Cells
    group_starts: np.ndarray
    block_groups: np.ndarray

    @classmethod
    def of(cls, shared: Broadcast) -> _IndexLayout:
        """Rebuild the layout from a broadcast variable.

        It is broadcast as plain arrays so that executors can deserialise it without this package.
        """
        *cell_arrays, group_starts, block_groups = shared.value
        return cls(Cells(*cell_arrays), group_starts, block_groups)

    def per_block(self, cell_scores: np.ndarray) -> np.ndarray:
        """Return each row's maximum over the cells of each block."""
        return np.maximum.reduceat(cell_scores, self.group_starts, axis=1)[
            :, self.block_groups
        ]


@dataclass(frozen=True)
class CatalogueIndex:
    """A reusable search index that assigns every product to a ``cell`` and a ``block``."""

    products: DataFrame
    outline: Broadcast | None
    settings: IndexSettings

    @classmethod
    def build(
        cls, model: FactorModel, settings: IndexSettings = IndexSettings()
    ) -> CatalogueIndex:
        """Cluster the model's products, hash-partitioning oversized cells across several blocks."""
        spark = model.products.sparkSession
        if not model.product_count:
            return cls(model.products, None, settings)
        centres = _fit_centres(model, settings)
        assigned_df = checkpoint(_assign_cells(model.products, centres))
        sizes, radii, max_norms = cell_stats = np.zeros((3, len(centres)))
        stats_df = assigned_df.groupBy("cell").agg(
            count("*"), F.max("distance"), F.max("length")
        )
        cell_ids, *columns = (
            column.to_numpy() for column in stats_df.toArrow().columns
        )
        cell_stats[:, cell_ids] = columns

        groups = partition_cells(centres, sizes, settings.block_side)
        order = np.concatenate(groups)
        cell_counts = np.array([*map(len, groups)])
        block_counts = np.array(
            [math.ceil(sizes[group].sum() / settings.block_side) for group in groups]
        )
        cells = Cells(centres, radii, max_norms).take(order)
        starts = np.cumsum(cell_counts) - cell_counts
        layout = *cells, starts, np.arange(len(groups)).repeat(block_counts)
        cell_lookup = {
            "cell": order,
            "place": np.arange(len(order)),
            "first_block": (np.cumsum(block_counts) - block_counts).repeat(cell_counts),
            "blocks": block_counts.repeat(cell_counts),
        }
        block = col("first_block") + pmod(F.hash("product_id"), "blocks")
        indexed_df = assigned_df.join(
            broadcast(spark.createDataFrame(pa.table(cell_lookup))), "cell"
        ).select(
            block.alias("block"), col("place").alias("cell"), "product_id", "features"
        )
        return cls(indexed_df, spark.sparkContext.broadcast(layout), settings)

    def top_k(
        self, customers_df: DataFrame, purchases_df: DataFrame, k: int = TOP_K
    ) -> DataFrame:
        """Return each customer's top ``k`` products, ranked from 1, excluding their purchases.

        A customer gets fewer than ``k`` only if there are too few candidates. Ties for the last
        rank are broken arbitrarily.
        """
        if self.outline is None:
            return create_local_dataframe(customers_df.sparkSession, [], RANKED_SCHEMA)
        blocks_df = prepare_lookup_table(self.products.select("product_id", "block"))
        excluded_df = checkpoint(
            purchases_df.select(*PAIR_KEYS).join(blocks_df, "product_id")
        )
        probes_df = checkpoint(self.first_visits(customers_df))
        ranked_df = checkpoint(self._search(probes_df, excluded_df, k))
        extra_probes_df = checkpoint(
            self.further_visits(probes_df, ranked_df.filter(col("rank") == k))
        )
        return merge_top_k_lists(
            ranked_df.union(self._search(extra_probes_df, excluded_df, k)), k
        )

    def first_visits(self, customers_df: DataFrame) -> DataFrame:
        """Return each customer's initial probe: the ``block`` with the highest-scoring centre."""
        partitioned_df = customers_df.repartition(
            get_full_parallelism(customers_df.sparkSession), "customer_id"
        )
        queries_df = partitioned_df.select(
            "customer_id", "features", lit(-math.inf).alias("floor")
        )
        return queries_df.mapInArrow(
            partial(_select_initial_blocks, self.outline), _PROBE_SCHEMA
        )

    def further_visits(
        self, initial_probes_df: DataFrame, kth_scores_df: DataFrame
    ) -> DataFrame:
        """Return a probe for every other ``block`` that could beat a customer's k-th best score."""
        thresholds_df = kth_scores_df.select("customer_id", "raw_score").hint("merge")
        queries_df = initial_probes_df.join(
            thresholds_df, "customer_id", "left"
        ).select(
            "customer_id",
            "features",
            coalesce("raw_score", "floor").alias("floor"),
            "block",
        )
        return queries_df.mapInArrow(
            partial(_select_additional_blocks, self.outline), _PROBE_SCHEMA
        )

    def _search(
        self, probes_df: DataFrame, excluded_df: DataFrame, k: int
    ) -> DataFrame:
        """Return a top-k list per probe. Heavily probed blocks are salted to reduce skew."""
        num_salts = ceil(count("*") / self.settings.block_side).alias("sittings")
        salt_counts_df = prepare_lookup_table(probes_df.groupBy("block").agg(num_salts))
        customer_salt = pmod(F.hash("customer_id"), "sittings")
        all_salts = explode(sequence(lit(0), col("sittings") - 1))
        queries_df, purchases_df, products_df = (
            df.join(salt_counts_df, "block")
            .withColumn("sitting", salt)
            .drop("sittings")
            for df, salt in (
                (probes_df, customer_salt),
                (excluded_df, customer_salt),
                (self.products, all_salts),
            )
        )
        block_data_df = products_df.unionByName(purchases_df, allowMissingColumns=True)
        num_partitions = get_full_parallelism(probes_df.sparkSession)
        broadcast_layout = self.outline

        def search(probes: pa.Table, block_data: pa.Table) -> pa.Table:
            return _search_block(
                probes, block_data, _IndexLayout.of(broadcast_layout).cells, k
            )

        def group_by_key(df: DataFrame) -> GroupedData:
            return df.repartition(num_partitions, *_SEARCH_GROUP_KEY).groupBy(
                _SEARCH_GROUP_KEY
            )

        return (
            group_by_key(queries_df)
            .cogroup(group_by_key(block_data_df))
            .applyInArrow(search, RANKED_SCHEMA)
        )


def indexed_top_k(
    model: FactorModel,
    purchases_df: DataFrame,
    k: int = TOP_K,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each customer's top ``k`` products, using an index unless all fit in one block."""
    if model.product_count <= settings.block_side:
        return recommend_top_k(model, purchases_df, k)
    return CatalogueIndex.build(model, settings).top_k(model.customers, purchases_df, k)


def _fit_centres(model: FactorModel, settings: IndexSettings) -> np.ndarray:
    """Run k-means on products sampled by ID hash, initialising from the lowest hash buckets."""
    max_cells = min(
        2 * math.isqrt(model.product_count), _MAX_CENTRE_BYTES // (8 * model.rank)
    )
    num_cells = min(math.ceil(model.product_count / settings.cell_products), max_cells)
    hash_bucket = pmod(xxhash64("product_id"), lit(model.product_count))
    seeds = model.products.orderBy(hash_bucket, "product_id").limit(num_cells).toArrow()
    centres = to_matrix(seeds["features"], model.rank).copy()
    sample_df = checkpoint(
        model.products.filter(hash_bucket < num_cells * settings.sample_per_cell)
    )
    for _ in range(settings.passes):
        exploded_df = _assign_cells(sample_df, centres).select(
            "cell", posexplode("features")
        )
        means = exploded_df.groupBy("cell", "pos").agg(avg("col")).toArrow()
        cell_ids, positions, values = (column.to_numpy() for column in means.columns)
        centres[cell_ids, positions] = values
    return centres


def _assign_cells(products_df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each product's nearest ``cell``, ``distance`` to that centre and L2 norm (``length``)."""
    broadcast_centres = products_df.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Batches) -> Batches:
        for batch in batches:
            vectors = to_matrix(batch["features"], broadcast_centres.value.shape[1])
            cell_ids = nearest_centres(vectors, broadcast_centres.value)
            distances = np.linalg.norm(
                vectors - broadcast_centres.value[cell_ids], axis=1
            )
            new_columns = cell_ids, distances, np.linalg.norm(vectors, axis=1)
            names = [*batch.schema.names, "cell", "distance", "length"]
            yield pa.record_batch([*batch.columns, *new_columns], names)

    schema = "product_id string, features array<double>, cell int, distance double, length double"
    return products_df.mapInArrow(assign, schema)


def _iter_customer_slices(
    batches: Batches, cells: Cells
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    num_cells, rank = cells.centres.shape
    for batch in batches:
        for row_slice in row_slices(len(batch), num_cells):
            yield batch[row_slice], to_matrix(batch[row_slice]["features"], rank)


def _select_initial_blocks(shared: Broadcast, batches: Batches) -> Batches:
    layout = _IndexLayout.of(shared)
    for batch, vectors in _iter_customer_slices(batches, layout.cells):
        block_scores = layout.per_block(vectors @ layout.cells.centres.T)
        yield batch.append_column("block", pa.array(block_scores.argmax(axis=1)))


def _select_additional_blocks(shared: Broadcast, batches: Batches) -> Batches:
    layout = _IndexLayout.of(shared)
    for batch, vectors in _iter_customer_slices(batches, layout.cells):
        upper_bounds = layout.per_block(layout.cells.ceilings(vectors))
        upper_bounds[np.arange(len(batch)), batch["block"].to_numpy()] = -np.inf
        row_indices, blocks = np.nonzero(
            upper_bounds > batch["floor"].to_numpy()[:, None]
        )
        yield batch.drop_columns("block").take(row_indices).append_column(
            "block", pa.array(blocks)
        )


def _search_block(
    probes: pa.Table, block_data: pa.Table, cells: Cells, k: int
) -> pa.Table:
    """Return the top ``k`` products in one block for each probe.

    ``block_data`` holds both the block's products and the purchases to exclude. Purchase rows have
    a non-null ``customer_id``.
    """
    is_purchase = block_data["customer_id"].is_valid()
    products = block_data.filter(pc.invert(is_purchase)).sort_by("product_id")
    if not len(probes) or not len(products):
        return pa.table({})
    id_arrays = [
        table[key].combine_chunks() for table, key in zip((probes, products), PAIR_KEYS)
    ]
    purchases = block_data.filter(pc.is_in(block_data["customer_id"], id_arrays[0]))
    excluded = tuple(
        pc.index_in(purchases[key], ids).to_numpy()
        for key, ids in zip(PAIR_KEYS, id_arrays)
    )

    rank = cells.centres.shape[1]
    queries, vectors = (
        to_matrix(table["features"], rank) for table in (probes, products)
    )
    cell_ids, cell_indices = np.unique(products["cell"].to_numpy(), return_inverse=True)
    thresholds = probes["floor"].to_numpy()
    top_k = search_top_k_in_cells(
        queries, thresholds, vectors, cell_indices, cells.take(cell_ids), excluded, k
    )
    return pa.table(to_ranked_batch(*id_arrays, top_k))
