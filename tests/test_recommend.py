"""Tests for scoring, top-k recommendations, ranking metrics and offers."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql, rows_of, run_sql
from tests.sample_tables import day
from tillwise.operators import score_tiles
from tillwise.operators.catalogue_index import CatalogueIndex, IndexSettings
from tillwise.operators.factors import FactorModel
from tillwise.operators.offers import build_promotion_offers
from tillwise.operators.promotions import filter_open_promotions
from tillwise.operators.ranking_metrics import (
    evaluate_best_sellers,
    compute_ranking_metrics,
)
from tillwise.operators.recommend import recommend_top_k, score_histogram
from tillwise.plans import recommender_scoring as scoring
from tillwise.plans import recommender_scoring_sql as scoring_sql
from tillwise.plans.recommender_training_sql import INTERACTIONS
from tillwise.plans.trade import approx_product_reach
from tillwise.sources.schemas import SCHEMAS

CUSTOMER_PRODUCT_SCHEMA = "customer_id string, product_id string"


@pytest.fixture(scope="module")
def model_of(frame):
    return lambda customer_factors, product_factors: FactorModel(
        frame(SCHEMAS["customer_factors"], *customer_factors.items()),
        frame(SCHEMAS["product_factors"], *product_factors.items()),
    )


@pytest.fixture
def large_catalogue(monkeypatch):
    """Disable catalogue broadcasting and force a small block size."""
    monkeypatch.setattr(score_tiles, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(score_tiles, "BLOCK_SIDE", 2)


def test_unknown_ids_score_zero(frame, model_of):
    model = model_of({"c": [1.0, 2.0]}, {"p": [3.0, 4.0]})
    pairs_df = frame(CUSTOMER_PRODUCT_SCHEMA, ("c", "p"), ("c", "P"), (None, "p"))
    assert rows_of(model.score(pairs_df)) == [
        (None, "p", 0.0),
        ("c", "P", 0.0),
        ("c", "p", 11.0),
    ]


def search_by_index(model, bought, k):
    return CatalogueIndex.build(model).top_k(model.customers, bought, k)


@pytest.mark.parametrize("search", [recommend_top_k, search_by_index])
def test_top_k_excludes_purchased_products_even_if_fewer_than_k_remain(
    frame, model_of, search
):
    model = model_of(
        {"all": [1.0], "most": [1.0]}, {"a": [3.0], "b": [2.0], "c": [-1.0]}
    )
    purchases_df = frame(
        CUSTOMER_PRODUCT_SCHEMA,
        *[("all", p) for p in "abcx"],
        ("most", "a"),
        ("most", "b"),
    )
    assert rows_of(search(model, purchases_df, k=2)) == [("most", 1, "c", -1.0)]


def test_identical_vectors_tie_exactly_and_rank_by_product_id(model_of):
    vector = [1 / (dim + 3) for dim in range(30)]
    customer_factors = {
        f"c{n}": [(n + dim) / 7 for dim in range(30)] for n in range(13)
    }
    model = model_of(
        customer_factors, {f"p{n:02}": vector for n in reversed(range(37))}
    )
    top_k_df = recommend_top_k(model, None, k=3)
    assert set(rows_of(top_k_df, "rank", "product_id")) == {
        (1, "p00"),
        (2, "p01"),
        (3, "p02"),
    }
    assert (
        model.score(top_k_df)
        .where(col("raw_score") != col("predicted_score"))
        .isEmpty()
    )


def test_model_without_products_returns_empty_results(model_of):
    model = model_of({"c": [1.0]}, {})
    assert recommend_top_k(model, None).isEmpty()
    assert search_by_index(model, None, 5).isEmpty()
    assert score_histogram(model).isEmpty()


@pytest.mark.usefixtures("large_catalogue")
@pytest.mark.parametrize(
    "query, sql",
    [
        (scoring.score_all_pairs, scoring_sql.SCORE_ALL_PAIRS),
        (scoring.score_histogram, scoring_sql.SCORE_HISTOGRAM),
        (scoring.recommend_top_k, scoring_sql.RECOMMEND_TOP_K),
    ],
    ids=["all_pairs", "histogram", "top_k"],
)
def test_shuffled_block_scoring_matches_reference_sql(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def assert_high_recall(top_k_df, data_dir):
    actual = top_k_df.toPandas()
    exact = (
        run_sql(scoring_sql.RECOMMEND_TOP_K, data_dir)
        .to_pandas()
        .groupby("customer_id")
    )
    candidates = run_sql(
        f"FROM ({scoring_sql.SCORE_ALL_PAIRS}) ANTI JOIN ({INTERACTIONS}) "
        "USING (customer_id, product_id)",
        data_dir,
    ).to_pandas()

    assert actual.groupby("customer_id").size().equals(exact.size())
    assert not actual.duplicated(["customer_id", "product_id"]).any()
    merged = actual.merge(candidates, how="left")
    assert (merged["raw_score"] == merged["score"]).all()
    ordered = actual.sort_values(["raw_score", "product_id"], ascending=[False, True])
    assert (ordered.groupby("customer_id").cumcount() + 1 == ordered["rank"]).all()
    assert (
        actual["raw_score"] >= actual["customer_id"].map(exact["raw_score"].min())
    ).mean() >= 0.9


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir", "odd_dir"])
def test_approx_top_k_is_valid_and_has_high_recall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_high_recall(scoring.approx_recommend_top_k(spark, data_dir), data_dir)


@pytest.mark.parametrize(
    "folder, cell, block", [("awkward_dir", 2, 2), ("odd_dir", 16, 128)]
)
def test_approx_top_k_has_high_recall_with_small_blocks(
    spark, request, folder, cell, block
):
    data_dir = request.getfixturevalue(folder)
    settings = IndexSettings(cell, block_side=block)
    top_k_df = scoring.approx_recommend_top_k(spark, data_dir, settings=settings)
    assert_high_recall(top_k_df, data_dir)


def test_best_seller_metrics_for_two_customers(frame):
    """Products rank a, b, c, d by popularity, so x is recommended c and d, and y gets b and c."""
    train = {"v": "abc", "w": "ad", "x": "ab", "y": "a"}
    held_out = {"x": "ce", "y": "d", "unknown": "a"}
    pairs = [(c, p, 0) for c in train for p in train[c]]
    pairs += [(c, p, 1) for c in held_out for p in held_out[c]]
    customers_df = frame(
        "customer_id string", *((customer_id,) for customer_id in train)
    )
    metrics_df = evaluate_best_sellers(
        customers_df, frame(f"{CUSTOMER_PRODUCT_SCHEMA}, is_test int", *pairs), k=2
    )
    ndcg = 1 / (1 + 1 / np.log2(3)) / 2
    assert tuple(metrics_df.first()) == pytest.approx(
        (1 / 4, 1 / 4, ndcg, 1 / 2, 3 / 4, 2, 3)
    )


def test_ranking_metrics_for_three_customers(frame):
    top_k = {"c1": "abc", "c2": "ade", "c3": "bga"}
    held_out = {"c1": "ac", "c2": "f", "c3": "ghij"}
    metrics_df = compute_ranking_metrics(
        frame(
            f"{CUSTOMER_PRODUCT_SCHEMA}, rank int",
            *[
                (c, p, rank)
                for c, products in top_k.items()
                for rank, p in enumerate(products, 1)
            ],
        ),
        frame(
            CUSTOMER_PRODUCT_SCHEMA,
            *[(c, p) for c, products in held_out.items() for p in products],
        ),
        product_count=10,
        k=3,
    )
    expected = (1 / 3, 5 / 12, 0.405268, 2 / 3, 0.6, 3, 7)
    assert tuple(metrics_df.first()) == pytest.approx(expected, abs=1e-6)


def test_offers_include_each_open_promotion_and_keep_unpromoted_products(frame):
    top_k_df = frame(
        f"{CUSTOMER_PRODUCT_SCHEMA}, rank int", ("c", "p1", 1), ("c", "p2", 2)
    )
    promotions_df = frame(
        SCHEMAS["promotion_master"],
        ("ending", "bundle", 10, "p1", day(1), day(2)),
        ("future", None, None, "p1", day(3), day(4)),
        ("over", "bundle", 50, "p2", day(1), day(1)),
    )
    assert rows_of(
        build_promotion_offers(top_k_df, filter_open_promotions(promotions_df, day(2)))
    ) == [
        ("c", "p1", "ending", 10, "bundle", 1.0),
        ("c", "p1", "future", None, None, 1.0),
        ("c", "p2", None, 0, None, 0.5),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_reach_is_within_tolerance_of_exact_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = run_sql(
        """
        SELECT product_id, coalesce(month, 'all') AS period, count(*) AS sales_rows,
               count(DISTINCT customer_id) AS customers
        FROM (SELECT *, strftime(datetime, '%Y-%m') AS month FROM sales_transactions)
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY product_id, ROLLUP (month)
        """,
        data_dir,
    ).to_pandas()
    merged = approx_product_reach(spark, data_dir).toPandas().merge(exact, how="outer")
    assert len(merged) == len(exact)
    abs_error = (merged["approx_customers"] - merged["customers"]).abs()
    assert (abs_error <= (0.05 * merged["customers"]).clip(lower=2)).all()
