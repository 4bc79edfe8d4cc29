"""Example-based tests for promotion uplift and store inventory."""

import pytest

from tests.comparison import rows_of
from tests.sample_tables import timestamp_at, day, make_sale
from tillwise.operators import stock
from tillwise.operators.promotions import compute_promotion_uplift
from tillwise.operators.supply import get_store_batches
from tillwise.sources.schemas import SCHEMAS

TODAY = 30


@pytest.fixture(scope="module")
def orders(frame):
    expiry_days = {
        "stale": TODAY - 1,
        "soon": TODAY + 2,
        "next": TODAY + 8,
        "last": TODAY + 9,
    }
    return frame(
        "po_id string, product_id string, expire_date date, po_price_per_unit double",
        *[
            (po_id, "p1", day(expiry_day), 1.15)
            for po_id, expiry_day in expiry_days.items()
        ],
    )


@pytest.fixture(scope="module")
def movements(frame):
    return frame(
        "stock_movement_id string, po_id string, store_id string, transfer_date date, qty int",
        ("m1", "stale", "s1", day(1), 31),
        ("m1", "stale", "s1", day(1), 31),
        ("m2", "soon", "s1", day(TODAY - 1), 5),
        ("m3", "next", "s1", day(TODAY), 1),
        ("m4", "last", "s1", day(TODAY), 7),
        ("m5", "last", "s1", day(TODAY + 1), 99),
    )


@pytest.fixture(scope="module")
def sales(sales_of):
    """Return net sales of 28 units over the last 28 days, averaging one unit per day."""
    return sales_of(
        make_sale("t1", timestamp_at(TODAY - 2), qty=30, po_id="stale"),
        make_sale("t2", timestamp_at(TODAY), qty=-2, po_id="stale"),
    )


@pytest.fixture(scope="module")
def lots(orders, movements, sales):
    return stock.compute_batch_sell_through(orders, movements, sales, day(TODAY))


def test_only_expired_unsold_stock_counts_as_waste(lots):
    assert rows_of(
        lots, "po_id", "delivered_qty", "sold_qty", "remaining_qty", "waste_cost"
    ) == [
        ("last", 7, 0, 7, 0.0),
        ("next", 1, 0, 1, 0.0),
        ("soon", 5, 0, 5, 0.0),
        ("stale", 31, 28, 3, 3.45),
    ]


def test_opening_balance_includes_earlier_deliveries(orders, movements, sales):
    balances_df = stock.compute_daily_stock_balance(
        sales, get_store_batches(orders, movements)
    )
    assert [row[3:] for row in rows_of(balances_df)] == [
        (30, 0, 1),
        (0, 5, 6),
        (-2, 8, 16),
    ]


def test_stockout_risk_excludes_expired_stock(sales, lots):
    risk_df = stock.compute_stockout_risk(sales, lots, day(TODAY))
    assert rows_of(risk_df) == [("p1", "s1", 13, 14.0, 1.0, 1, 13.0)]


def test_written_off_stock_does_not_delay_sales_of_later_batches(sales, lots):
    risk_df = stock.compute_expiring_stock_risk(sales, lots, day(TODAY))
    assert [row[3:] for row in rows_of(risk_df)] == [
        (2, 5, 3.0),
        (8, 1, 0.0),
        (9, 7, 1.0),
    ]


def test_uplift_baseline_uses_non_promotion_days(frame, sales_of):
    qty_by_day = {1: 2, 2: 6, 3: 9, 5: 1}
    sales_df = sales_of(
        *(make_sale(f"t{n}", timestamp_at(n), qty=qty) for n, qty in qty_by_day.items())
    )
    promotions_df = frame(
        SCHEMAS["promotion_master"],
        ("a", None, 10, "p1", day(2), day(3)),
        ("b", None, 10, "p1", day(3), day(3)),
        ("future", None, 10, "p1", day(6), day(9)),
    )
    assert rows_of(compute_promotion_uplift(sales_df, promotions_df)) == [
        ("a", "p1", 2, 3, 7.5, 1.0, 7.5),
        ("b", "p1", 1, 3, 9.0, 1.0, 9.0),
        ("future", "p1", 0, 3, None, 1.0, None),
    ]
