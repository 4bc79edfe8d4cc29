"""Tests for lost sales, using a hand-calculated month for one product in one store."""

import pytest

from tests.comparison import rows_of
from tests.sample_tables import timestamp_at, day, make_sale
from tillwise.operators.lost_sales import (
    get_sellable_periods,
    find_stockout_periods,
    estimate_lost_sales,
)
from tillwise.plans.trade import stockout_lost_sales_job
from tillwise.sources.outputs import Outputs


@pytest.fixture(scope="module")
def sales(sales_of):
    return sales_of(
        make_sale("before any delivery", timestamp_at(1), qty=1),
        make_sale("sells the first lot out", timestamp_at(4), qty=6, po_id="first"),
        make_sale("brings a unit back", timestamp_at(7), qty=-1, po_id="first"),
        make_sale("from the second lot", timestamp_at(20), qty=18, po_id="second"),
        make_sale(
            "empties it under another name",
            timestamp_at(21),
            qty=2,
            po_id="second",
            product_id="p2",
        ),
        make_sale("from the back room", timestamp_at(30), qty=50),
    )


@pytest.fixture(scope="module")
def sellable(frame, sales):
    lots = [("first", "p1", day(9)), ("second", "p1", None), ("planned", "p1", None)]
    movements_df = frame(
        "stock_movement_id string, po_id string, store_id string, transfer_date date, qty int",
        ("m1", "first", "s1", day(3), 6),
        ("m1", "first", "s1", day(3), 6),
        ("m2", "second", "s1", day(18), 20),
        ("m3", "planned", "s1", day(31), 99),
        ("m4", "unknown", "s1", day(1), 99),
    )
    orders_df = frame("po_id string, product_id string, expire_date date", *lots)
    return get_sellable_periods(orders_df, movements_df, sales, day(30))


def test_lot_is_sellable_until_depleted_or_expired_and_again_after_return(sellable):
    assert rows_of(sellable, "first_day", "last_day", "po_id") == [
        (day(3), day(4), "first"),
        (day(8), day(9), "first"),
        (day(18), day(20), "second"),
        (day(21), day(21), "second"),
    ]


def test_lost_sales_equal_expected_demand_minus_units_sold(frame, sales, sellable):
    """The baseline rate is 3 units per day: 24 units sold over 8 in-stock days."""
    prices_df = frame("product_id string, price double", ("p1", 2.5), ("p2", 1.0))
    stockouts_df = estimate_lost_sales(
        find_stockout_periods(sales, sellable), prices_df
    ).drop("store_id")
    assert rows_of(stockouts_df) == [
        ("p1", day(1), day(2), 2, 1, 3.0, 5.0, 12.5),
        ("p1", day(5), day(7), 3, -1, 3.0, 10.0, 25.0),
        ("p1", day(10), day(17), 8, 0, 3.0, 24.0, 60.0),
        ("p1", day(22), day(30), 9, 50, 3.0, 0.0, 0.0),
        ("p2", day(21), day(21), 1, 2, None, None, None),
    ]


def test_rerun_overwrites_published_stockouts(spark, awkward_dir, tmp_path):
    for _ in range(2):
        stockouts_df = stockout_lost_sales_job(spark, awkward_dir, str(tmp_path)).drop(
            "product_id"
        )
    published_df = Outputs(spark, str(tmp_path)).published(
        "stockout_lost_sales", stockouts_df.schema
    )
    assert rows_of(published_df) == rows_of(stockouts_df) != []
