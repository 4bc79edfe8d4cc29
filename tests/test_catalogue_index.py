"""Compare top-k results from the clustered index with brute-force search on synthetic data."""

import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, rows_of
from tillwise.functions import cells
from tillwise.functions.matrices import best_columns, to_lists
from tillwise.operators.catalogue_index import CatalogueIndex, IndexSettings
from tillwise.operators.factors import FactorModel
from tillwise.operators.recommend import recommend_top_k
from tillwise.operators.score_tiles import fits_broadcast
from tillwise.workspace import stage_as_parquet


def make_clustered_vectors(rng, num_clusters, cluster_size):
    centroids = np.repeat(rng.normal(size=(num_clusters, 30)), cluster_size, axis=0)
    return centroids + rng.normal(size=centroids.shape) / 10


def make_factor_model(spark, customer_factors, product_factors):
    def stage_factors(id_col, vectors):
        ids = [f"{id_col[0]}{i}" for i in range(len(vectors))]
        df = spark.createDataFrame(
            pa.table({id_col: ids, "features": to_lists(vectors)})
        )
        return stage_as_parquet(df, id_col)

    return FactorModel(
        stage_factors("customer_id", customer_factors),
        stage_factors("product_id", product_factors),
    )


def test_cell_search_prunes_most_candidates_in_block(monkeypatch):
    rng = np.random.default_rng(0)
    products = make_clustered_vectors(rng, 40, 100)
    cell_ids = np.arange(4000) // 100
    customers = rng.normal(size=(200, 30))
    exclusions = np.nonzero(rng.random((200, 4000)) < 0.1)
    members = products.reshape(40, 100, 30)
    offsets_and_vectors = members - members.mean(axis=1, keepdims=True), members
    cell_bounds = cells.Cells(
        members.mean(axis=1),
        *(np.linalg.norm(x, axis=2).max(1) for x in offsets_and_vectors),
    )
    scored_pair_counts = []

    def spy_best_columns(left, right, *args):
        scored_pair_counts.append(len(left) * len(right))
        return best_columns(left, right, *args)

    monkeypatch.setattr(cells, "best_columns", spy_best_columns)
    min_scores = np.full(200, -np.inf)
    actual = cells.search_top_k_in_cells(
        customers, min_scores, products, cell_ids, cell_bounds, exclusions, 5
    )
    np.testing.assert_array_equal(
        actual, best_columns(customers, products, exclusions, 5)
    )
    assert sum(scored_pair_counts) < 0.2 * 200 * 4000


def test_duplicate_vectors_do_not_skew_blocks(spark):
    rng = np.random.default_rng(1)
    customers = rng.normal(size=(600, 30))
    products = rng.normal(size=(900, 30))
    customers[::3], customers[1], products[::3] = products[0], 0, products[0]
    model = make_factor_model(spark, customers, products)
    purchases_df = recommend_top_k(model, None, k=3).filter("rank != 2")
    index = CatalogueIndex.build(model, IndexSettings(cell_products=20, block_side=100))

    assert index.products.groupBy("block").count().agg(F.max("count")).first()[0] <= 125
    actual_df = index.top_k(model.customers, purchases_df)
    expected_df = recommend_top_k(model, purchases_df)
    assert rows_of(actual_df.drop("product_id")) == rows_of(
        expected_df.drop("product_id")
    )
    assert actual_df.join(purchases_df, ["customer_id", "product_id"]).isEmpty()


@pytest.mark.slow
def test_index_is_faster_than_brute_force_above_broadcast_limit(spark, record_property):
    rng = np.random.default_rng(2)
    model = make_factor_model(
        spark, rng.normal(size=(60_000, 30)), make_clustered_vectors(rng, 140, 1000)
    )
    purchases_df = recommend_top_k(
        model.for_customers(model.customers.limit(300)), None, k=2
    )
    purchases_df = stage_as_parquet(purchases_df, "bought")
    assert not fits_broadcast(model)

    exact_start = time.perf_counter()
    expected = recommend_top_k(model, purchases_df).toArrow()
    indexed_start = time.perf_counter()
    index = CatalogueIndex.build(model)
    actual = index.top_k(model.customers, purchases_df).toArrow()
    seconds = {
        "exact": indexed_start - exact_start,
        "indexed": time.perf_counter() - indexed_start,
    }
    record_property("seconds", seconds)
    assert_same_table(actual, expected)
    assert seconds["indexed"] < seconds["exact"]

    kth_results_df = spark.createDataFrame(expected).filter("rank = 5")
    probes_df = index.further_visits(
        index.first_visits(model.customers), kth_results_df
    )
    # Brute-force search scores every customer against 18 blocks.
    assert 1 + probes_df.count() / 60_000 < 18 / 4
