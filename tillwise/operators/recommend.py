"""Scoring the whole catalogue for every customer: all scores, their spread, and the best few."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)

from tillwise.functions.matrices import RankedEntries, best_columns
from tillwise.operators.factors import FactorModel
from tillwise.operators.histogram import BIN_COUNT, EqualWidthBins
from tillwise.operators.ordering import add_row_index
from tillwise.operators.score_tiles import Tile, fits_broadcast, map_tiles
from tillwise.settings import TOP_K
from tillwise.workspace import prepare_lookup_table

RANKED_SCHEMA = "customer_id string, rank int, product_id string, raw_score double"


def score_all_pairs(model: FactorModel) -> DataFrame:
    """A ``score`` for every customer and product: as many rows as their numbers multiplied."""

    def list_scores(tile: Tile) -> pa.RecordBatch:
        scores = tile.scores()
        rows, columns = np.indices(scores.shape, dtype=np.int32).reshape(2, -1)
        return pa.record_batch(
            {
                "customer_id": tile.customers.ids.take(rows),
                "product_id": tile.products.ids.take(columns),
                "score": scores.ravel(),
            }
        )

    return map_tiles(
        model, list_scores, "customer_id string, product_id string, score double"
    )


def score_histogram(model: FactorModel, count: int = BIN_COUNT) -> DataFrame:
    """The distribution of `score_all_pairs`. Tiles yield their extremes, then their bin counts."""

    def extremes(tile: Tile) -> pa.RecordBatch:
        scores = tile.scores()
        return pa.record_batch({"score": [scores.min(), scores.max()]})

    extent = map_tiles(model, extremes, "score double").agg(
        F.min("score"), F.max("score")
    )
    bins = EqualWidthBins.covering(*extent.first(), count)
    thresholds = bins.thresholds()

    def tally(tile: Tile) -> pa.RecordBatch:
        counts, _ = np.histogram(tile.scores(), thresholds)
        return pa.record_batch({"bin": np.arange(1, count + 1), "tally": counts})

    return bins.report(
        map_tiles(model, tally, "bin bigint, tally bigint"), "pair_count"
    )


def recommend_top_k(
    model: FactorModel, bought: DataFrame | None, k: int = TOP_K
) -> DataFrame:
    """Each customer's ``k`` best-scoring products outside the ``bought`` pairs, ranked from 1.

    Purchases are masked before the cut, so a list is short only if the candidates run out. Ties go
    to the lowest product id.
    """

    def search(tile: Tile) -> pa.RecordBatch:
        best = best_columns(
            tile.customers.matrix, tile.products.matrix, tile.excluded, k
        )
        return to_ranked_batch(tile.customers.ids, tile.products.ids, best)

    lists = map_tiles(model, search, RANKED_SCHEMA, bought)
    return lists if fits_broadcast(model) else merge_top_k_lists(lists, k)


def recommend_best_sellers(
    customers: DataFrame, bought: DataFrame, k: int = TOP_K
) -> DataFrame:
    """For each of the distinct ``customers``, the ``k`` unbought products with the most buyers.

    Products are ranked once. Someone with b purchases needs only the first k + b of them.
    """
    buyers = bought.groupBy("product_id").count()
    chart = prepare_lookup_table(
        add_row_index(buyers, [desc("count"), "product_id"], "place").rows
    )
    taken = bought.join(chart, "product_id").select("customer_id", "place")
    needed = coalesce("count", lit(0)) + k
    rank = row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return (
        customers.join(taken.groupBy("customer_id").count(), "customer_id", "left")
        .select("customer_id", explode(sequence(lit(0), needed - 1)).alias("place"))
        .join(taken, ["customer_id", "place"], "left_anti")
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
        .join(chart, "place")
        .select("customer_id", "rank", "product_id")
    )


def to_ranked_batch(
    customers: pa.Array, products: pa.Array, best: RankedEntries
) -> pa.RecordBatch:
    """Inside a task: ranked places of a score matrix as rows of `RANKED_SCHEMA`."""
    return pa.record_batch(
        {
            "customer_id": customers.take(best.rows),
            "rank": best.ranks.astype(np.int32),
            "product_id": products.take(best.columns),
            "raw_score": best.values,
        }
    )


def merge_top_k_lists(lists: DataFrame, k: int) -> DataFrame:
    """One list per customer from their lists of several parts of the catalogue."""
    by_score = Window.partitionBy("customer_id").orderBy(
        desc("raw_score"), "product_id"
    )
    return lists.withColumn("rank", row_number().over(by_score)).filter(
        col("rank") <= k
    )
