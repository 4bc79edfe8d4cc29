"""Example-based tests for customer behaviour metrics, RFM quartile scores and segment labels."""

from itertools import product

import pytest

from tests.comparison import collect_ordered_column, rows_of, run_sql
from tests.sample_tables import timestamp_at, day, make_sale
from tillwise.operators import segments
from tillwise.operators.customers import compute_customer_behaviour, refresh_profiles
from tillwise.plans.customers import approx_rfm_quartile_edges
from tillwise.plans.customers_sql import RFM_VALUES

RFM_SCHEMA = "recency int, frequency bigint, monetary double"

# All possible RFM scores, grouped by expected segment label.
SCORES_BY_SEGMENT = {
    "Champions": "434 443 444",
    "Loyal": "324 333 334 342 343 344 414 423 424 432 433 441 442",
    "Potential Loyalists": "224 234 242 243 244 314 323 332 341 413 422 431",
    "New Customers": "133 134 143 144",
    "Need Attention": "114 123 124 141 142 213 214 222 223 232 233 241 312 313 331 411 412 421",
    "About to Sleep": "221 231 321 322",
    "At Risk": "121 122 131 132 211 212",
    "Hibernating": "112 113 311",
    "Lost": "111",
}


@pytest.fixture(scope="module")
def two_buyers(sales_of):
    return sales_of(
        make_sale("t1", timestamp_at(1, 9)),
        make_sale("t2", timestamp_at(1, 23), qty=2),
        make_sale(
            "t3", timestamp_at(3), customer_id="c2", qty=5, price=7.0, promotion_id="b"
        ),
        make_sale(
            "t4",
            timestamp_at(4, 10),
            customer_id="c2",
            product_id="p2",
            store_id="s2",
            price=200.0,
        ),
        make_sale("t5", timestamp_at(6, 1), customer_id="c2", qty=2),
    )


def test_refresh_profiles_overwrites_stale_metrics_and_keeps_non_buyers(
    frame, two_buyers
):
    master_df = frame(
        "customer_id string, total_spend double", ("c1", 9.0), ("c2", 9.0), ("c3", 9.0)
    )
    assert rows_of(
        refresh_profiles(master_df, compute_customer_behaviour(two_buyers))
    ) == [
        ("c1", 2, 30.0, 15.0, 2.0, 4, 1, 1, 1.5, 0.0),
        ("c2", 3, 255.0, 85.0, 1.0, 0, 2, 2, 2.67, 0.3333),
        ("c3", 0, 0.0, 0.0, 0.0, -1, 0, 0, 0.0, 0.0),
    ]


def test_recency_counts_calendar_days(two_buyers):
    assert rows_of(segments.compute_rfm_values(two_buyers)) == [
        ("c1", 6, 2, 30.0),
        ("c2", 1, 3, 255.0),
    ]
    assert rows_of(
        segments.compute_rfm_values(two_buyers, as_of=day(10)), "recency"
    ) == [(4,), (9,)]


@pytest.mark.parametrize(
    "values, scores",
    [
        ([1, 2, 3, 4, 5], [1, 1, 2, 3, 4]),
        ([1, 1, 1, 1, 1, 2, 3, 4], [1, 1, 1, 1, 1, 1, 2, 2]),
        ([1, 2, 2, 2, 2, 2, 2, 9], [1, 1, 1, 1, 1, 1, 1, 2]),
        ([1, 2, 3, 9, 9, 9, 9, 9], [1, 1, 2, 2, 2, 2, 2, 2]),
        ([5, 5, 5, 5], [None] * 4),
    ],
)
def test_tied_values_get_same_score(frame, values, scores):
    scored_df = segments.add_rfm_scores(
        frame(RFM_SCHEMA, *[(value, value, value) for value in values])
    )
    assert [
        row[1:] for row in rows_of(scored_df, "recency", *segments.RFM_SCORE_COLUMNS)
    ] == [(score and 5 - score, score, score) for score in scores]


def test_all_rfm_scores_map_to_expected_segments(frame):
    all_scores = product(range(1, 5), repeat=3)
    scored_df = frame("r_quartile int, f_quartile int, m_quartile int", *all_scores)
    expected = sorted(
        (score, label)
        for label, scores in SCORES_BY_SEGMENT.items()
        for score in scores.split()
    )
    assert (
        rows_of(segments.add_rfm_labels(scored_df), "rfm_score", "rfm_segment")
        == expected
    )


def test_affinity_segments_split_at_medians(frame):
    frequencies = [8, 1, 6, 3, 7, 2, 5, 4]
    spend = [800, 700, 200, 100, 600, 500, 400, 300]
    scored_df = segments.add_rfm_scores(
        frame(RFM_SCHEMA, *zip(range(1, 9), frequencies, spend))
    )
    result_df = segments.add_affinity_segment(
        segments.add_estimated_sensitivity(scored_df)
    )
    assert collect_ordered_column(
        result_df, "promo_sensitivity", "recency"
    ) == pytest.approx([0, 0, 1, 1, 1 / 3, 1 / 3, 2 / 3, 2 / 3])
    expected_segments = [
        "loyal_full_price",
        "occasional",
        "promo_lover",
        "price_sensitive",
    ]
    assert (
        collect_ordered_column(result_df, "segment", "recency") == expected_segments * 2
    )


def test_single_customer_is_unscored_and_labelled_occasional(sales_of):
    sales_df = sales_of(make_sale("t1", timestamp_at(1)))
    result_df = segments.customer_segments(sales_df)
    assert rows_of(
        result_df, "rfm_score", "rfm_segment", "promo_sensitivity", "segment"
    ) == [(None, None, None, "occasional")]
    assert rows_of(segments.compute_segment_migration(sales_df, 60)) == [
        ("none", "unscored", 1)
    ]


def test_approx_quartile_edges_are_within_rank_error_tolerance(spark, medium_dir):
    exact_rfm = run_sql(RFM_VALUES, medium_dir)
    estimates = approx_rfm_quartile_edges(spark, medium_dir).collect()
    assert {(row.measure, row.percent) for row in estimates} == set(
        product(segments.RFM_MEASURES, (25, 50, 75))
    )
    for measure, percent, edge, customer_count in estimates:
        values = exact_rfm[measure].to_numpy()
        assert customer_count == len(values)
        assert (values < edge).sum() <= (percent / 100 + 0.001) * customer_count + 1
        assert (values <= edge).sum() >= (percent / 100 - 0.001) * customer_count - 1


def test_quartile_edges_are_empty_without_customers(spark, no_sales_dir):
    assert approx_rfm_quartile_edges(spark, no_sales_dir).isEmpty()
