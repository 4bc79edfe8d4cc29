"""Tests for queries on a five-sale dataset against hand-computed values. 1 January is a Monday."""

import math

import pytest
from pyspark.sql.functions import col

from tests.comparison import rows_of
from tests.sample_tables import timestamp_at, day, make_sale, write_tables
from tillwise.operators.replenishment import allocate_stock
from tillwise.plans import (
    customers,
    data_quality,
    features,
    forecasting,
    preparation,
    recommender_scoring,
    recommender_training,
    trade,
)

TABLES = {
    "product_master": [
        ("p1", "Tea", 10.0, 0.25, "drinks", "tea", "Leaf", 10),
        ("p2", "Rice", 2.5, None, None, "", "Bowl", None),
    ],
    "store_master": [("s1", "Corner", "minimart", "north", None, 80, None)],
    "customer_master": [
        ("c1", None, "F", "26-35", "gold", None, None),
        ("c4", *[None] * 6),
    ],
    "warehouse_master": [("w1", None, "central", None, 500)],
    "promotion_master": [
        ("a", "percentage_off", 15, "p1", day(1), day(40)),
        ("b", "bundle", 25, "p2", day(1), day(2)),
        ("c", "clearance", 30, "p3", day(50), day(60)),
    ],
    "purchase_orders": [
        ("o1", "w1", "p1", 1.25, "pc", day(1), day(2), day(3), day(99), 3),
        ("o2", "w1", "p9", None, "pc", day(1), day(2), day(3), day(99), 3),
    ],
    "stock_movements": [],
    "sales_transactions": [
        make_sale("t1", timestamp_at(1, 9), qty=2),
        make_sale(
            "t2",
            timestamp_at(1, 9),
            product_id="p2",
            price=2.0,
            qty=4,
            promotion_id="b",
        ),
        make_sale(
            "t3",
            timestamp_at(6, 18),
            price=8.5,
            qty=8,
            customer_id="c2",
            promotion_id="a",
        ),
        make_sale("t4", timestamp_at(32), qty=-1, customer_id="c3"),
        make_sale("t5", timestamp_at(32), qty=5),
    ],
    "customer_factors": [("c1", [1.0, 0.0]), ("c2", [0.0, 1.0])],
    "product_factors": [("p1", [6.0, 0.0]), ("p2", [1.25, 2.25]), ("p3", [3.75, 1.25])],
}

EXPECTED_ROWS_BY_QUERY = {
    preparation.taxonomy_paths: [
        ("customer", "c1", "F > 26-35 > gold"),
        ("customer", "c4", ""),
        ("product", "p1", "drinks > tea > Leaf"),
        ("product", "p2", " > Bowl"),
        ("store", "s1", "north > minimart > 80sqm"),
        ("warehouse", "w1", "central > cap:500"),
    ],
    preparation.sale_pricing: [
        ("t1", "p1", 2, 10.0, 0, 10.0, 20.0),
        ("t2", "p2", 4, 2.0, 25, 1.88, 7.52),
        ("t3", "p1", 8, 8.5, 15, 8.5, 68.0),
        ("t4", "p1", -1, 10.0, 0, 10.0, -10.0),
        ("t5", "p1", 5, 10.0, 0, 10.0, 50.0),
    ],
    preparation.sale_time_attributes: [
        ("t1", timestamp_at(1, 9), "Monday", 9, 0, 1),
        ("t2", timestamp_at(1, 9), "Monday", 9, 0, 1),
        ("t3", timestamp_at(6, 18), "Saturday", 18, 1, 1),
        ("t4", timestamp_at(32), "Thursday", 12, 0, 2),
        ("t5", timestamp_at(32), "Thursday", 12, 0, 2),
    ],
    preparation.po_cost_and_expiry: [
        ("o1", "p1", 3.75, day(11)),
        ("o2", "p9", None, None),
    ],
    data_quality.dataset_summary: [
        (2, 1, 2, 1, 3, 2, 0, 5, day(1), day(32), 136.0, 27.2)
    ],
    # RFM scores are 424, 312 and 411; estimated promo sensitivities are 0, 2/3 and 1.
    customers.segment_counts: [
        ("rfm_segment", "Loyal", 1, 2),
        ("rfm_segment", "Need Attention", 2, 1),
        ("segment", "loyal_full_price", 1, 2),
        ("segment", "promo_lover", 2, 1),
    ],
    customers.measured_promo_segments: [
        ("c1", 3, 0.3333, "promo_lover"),
        ("c2", 1, 1.0, "promo_lover"),
        ("c3", 1, 0.0, "loyal_full_price"),
    ],
    customers.csv_customer_scorecard_job: [
        (
            "c1",
            None,
            "gold",
            3,
            26.0,
            0.3333,
            1,
            3,
            78.0,
            5,
            3,
            5,
            "Champions",
            "loyal_full_price",
        ),
        ("c4", None, None, 0, 0.0, 0.0, *[None] * 8),
    ],
    recommender_training.customer_product_matrix: [
        ("c1", [7, 4]),
        ("c2", [8, 0]),
        ("c3", [-1, 0]),
    ],
    recommender_training.interactions: [
        ("c1", "p1", 7, math.log(8)),
        ("c1", "p2", 4, math.log(5)),
        ("c2", "p1", 8, math.log(9)),
    ],
    recommender_training.interaction_stats: [(3, 2, 3, 50.0, 0.5)],
    recommender_scoring.score_all_pairs: [
        ("c1", "p1", 6.0),
        ("c1", "p2", 1.25),
        ("c1", "p3", 3.75),
        ("c2", "p1", 0.0),
        ("c2", "p2", 2.25),
        ("c2", "p3", 1.25),
    ],
    recommender_scoring.recommend_promotions: [
        ("c1", "p3", "c", 30, "clearance", 1.0, None),
        ("c2", "p2", None, 0, None, 1.0, "Rice"),
        ("c2", "p3", "c", 30, "clearance", 0.5, None),
    ],
    recommender_scoring.margin_protected_offers: [
        ("c1", 1, "p3", "loyal_full_price", None, 0, 1),
        ("c2", 1, "p2", "promo_lover", None, 0, 0),
        ("c2", 2, "p3", "promo_lover", "c", 30, 0),
    ],
    recommender_scoring.campaign_audience: [("a", 1, 0, 0, 0), ("c", 1, 2, 2, 1)],
    trade.gross_profit_by_month: [
        (day(1), "s1", None, 4, 8.0, 0.0, 1),
        (day(1), "s1", "drinks", 10, 88.0, 13.0, 0),
        (day(32), "s1", "drinks", 4, 40.0, 10.0, 0),
    ],
    trade.weekday_hour_profile: [
        ("s1", "Monday", 9, 2, 6, 28.0, 0.4),
        ("s1", "Saturday", 18, 1, 8, 68.0, 0.2),
        ("s1", "Thursday", 12, 2, 4, 40.0, 0.4),
    ],
    trade.basket_affinity: [
        ("p1", "p2", 1, 1 / 3, 1 / 3, 1.0),
        ("p2", "p1", 1, 1 / 3, 1.0, 1.0),
    ],
    # With 12 units sold in the last four weeks, 6 are required; the batch supplies only 3.
    trade.store_replenishment_job: [
        ("p1", "s1", None, "reorder", None, None, 3),
        ("p1", "s1", "o1", "transfer", "w1", day(99), 3),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("five-sales"), TABLES)


def assert_rows(actual, expected):
    def approx_if_float(value):
        return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value

    assert actual == [tuple(map(approx_if_float, row)) for row in expected]


@pytest.mark.parametrize(
    "query", EXPECTED_ROWS_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert_rows(rows_of(query(spark, data_dir)), EXPECTED_ROWS_BY_QUERY[query])


def test_calendar_features_at_month_boundary(spark, data_dir):
    calendar_rows = rows_of(features.calendar_features(spark, data_dir))
    wednesday_sin_cos = (0.9749279121818, -0.2225209339563)
    thursday_sin_cos = (0.4338837391176, -0.9009688679024)
    expected = [
        (day(1), 0, 1, 1, 1, 1, 2024, 0, 1, 0, 0.0, 1.0, 0.0, 1.0),
        (day(31), 2, 31, 5, 1, 1, 2024, 0, 0, 1, *wednesday_sin_cos, 0.0, 1.0),
        (
            day(32),
            3,
            1,
            5,
            2,
            1,
            2024,
            0,
            1,
            0,
            *thursday_sin_cos,
            0.5,
            math.sqrt(3) / 2,
        ),
    ]
    assert_rows([calendar_rows[0], *calendar_rows[30:]], expected)


def test_score_histogram_uses_equal_width_bins(spark, data_dir):
    non_empty_bins_df = recommender_scoring.score_histogram(spark, data_dir).filter(
        "pair_count > 0"
    )
    expected = [(1, 0, 0.1, 1), (13, 1.2, 1.3, 2), (23, 2.2, 2.3, 1), (38, 3.7, 3.8, 1)]
    assert_rows(rows_of(non_empty_bins_df), [*expected, (60, 5.9, 6.0, 1)])


def test_baseline_forecast_uses_four_week_weekday_average(spark, data_dir):
    forecast_df = forecasting.baseline_demand_forecast(spark, data_dir)
    assert forecast_df.count() == 28
    assert rows_of(forecast_df.filter("predicted_qty + high_demand_flag > 0")) == [
        ("p1", "s1", day(day_number), qty, 1)
        for day_number, qty in [(34, 2), (39, 1), (41, 2), (46, 1)]
    ]


def test_horizon_inputs_update_date_features_and_keep_snapshot_features(
    spark, data_dir
):
    inputs_df = features.forecast_horizon_inputs(spark, data_dir)
    row = inputs_df.filter(
        (col("product_id") == "p1") & (col("forecast_date") == day(41))
    ).first()
    date_features = {"day_of_week": 5, "day_of_month": 10, "month": 2, "is_weekend": 1}
    snapshot_features = {
        "snapshot_date": day(32),
        "week_of_year": 5,
        "is_month_start": 1,
        "lag_1": 0,
    }
    snapshot_features |= {
        "rolling_mean_28": 8 / 28,
        "promo_discount": 15,
        "days_until_promo_end": 8,
    }
    assert {
        name: row[name] for name in date_features | snapshot_features
    } == date_features | snapshot_features


def test_allocates_earliest_expiring_batch_to_store_with_lowest_cover(frame):
    risk_df = frame(
        "product_id string, store_id string, shortfall_qty double, days_of_cover double",
        ("p", "late", 4.0, 9.0),
        ("p", "urgent", 4.5, 0.0),
        ("p", "stocked", 0.0, None),
    )
    batches_df = frame(
        "product_id string, po_id string, warehouse_id string, expire_date date, free_qty long",
        *[
            ("p", po_id, "w", day(n), qty)
            for po_id, n, qty in [("c", 1, 2), ("b", 2, 3), ("a", 3, 99)]
        ],
        ("q", "idle", "w", day(1), 7),
    )
    allocations = rows_of(
        allocate_stock(risk_df, batches_df), "store_id", "po_id", "qty"
    )
    assert allocations == [("late", "a", 4), ("urgent", "b", 3), ("urgent", "c", 2)]
