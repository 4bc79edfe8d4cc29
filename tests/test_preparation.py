"""Example-based tests for pricing, price tiers, date clamping and data quality checks."""

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql.functions import current_date, date_add

from tests.comparison import collect_ordered_column, rows_of
from tests.sample_tables import timestamp_at, day, make_sale
from tillwise.operators import quality
from tillwise.operators.masters import add_product_attributes
from tillwise.operators.promotions import attribute_promotions, filter_open_promotions
from tillwise.operators.supply import clamp_dates
from tillwise.sources.schemas import SCHEMAS

PRODUCT_SCHEMA = "price double, profit_margin double, shelf_life_days int"
ORDER_DATES_SCHEMA = "po_id string, manufacturing_date date, po_date date, arrival_date date, expire_date date"


def test_price_tier_and_perishable_flag_boundaries(frame):
    products_df = frame(
        PRODUCT_SCHEMA,
        (49.99, 0.1, 30),
        (50.0, 0.1, 31),
        (200.0, None, None),
        (None, 0, 1),
    )
    assert rows_of(
        add_product_attributes(products_df), "price", "price_tier", "is_perishable"
    ) == [
        (None, None, 1),
        (49.99, "budget", 1),
        (50.0, "mid", 0),
        (200.0, "premium", None),
    ]


def test_cost_price_matches_decimal_half_even_rounding(frame):
    prices = [Decimal(cents) / 100 for cents in range(1, 3000, 7)]
    margins = [
        Decimal(text) for text in ("0.1", "0.125", "0.3", "0.3333", "0.5", "0.75")
    ]
    cases = [(price, margin) for price in prices for margin in margins]
    products_df = frame(
        PRODUCT_SCHEMA, *[(float(price), float(margin), 1) for price, margin in cases]
    )
    assert collect_ordered_column(
        add_product_attributes(products_df), "cost_price", "price", "profit_margin"
    ) == [
        float((price * (1 - margin)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for price, margin in cases
    ]


def test_late_transfer_is_clamped_before_expiry_but_not_before_receipt(frame):
    orders_df = frame(
        "po_id string, product_id string, arrival_date date, expire_date date",
        ("o1", "p1", day(11), day(10)),
    )
    movements_df = frame(
        "stock_movement_id string, po_id string, receive_date date, transfer_date date",
        ("m1", "o1", day(8), day(12)),
        ("m2", "o1", day(11), day(12)),
        ("m3", "o1", day(8), day(10)),
        ("m4", "unknown", day(8), None),
    )
    clamped_df = clamp_dates(
        frame(SCHEMAS["promotion_master"]), orders_df, movements_df, day(100)
    )
    assert rows_of(clamped_df, "record_id", "clamped_date") == [
        ("m1", day(9)),
        ("m2", day(11)),
        ("m3", day(10)),
        ("m4", None),
        ("o1", day(10)),
    ]


def test_attribution_prefers_highest_discount_then_lowest_id(frame, sales_of):
    promotions_df = frame(
        SCHEMAS["promotion_master"],
        ("a", None, None, "p1", day(2), day(5)),
        ("c", None, 30, "p1", day(3), day(4)),
        ("b", None, 30, "p1", day(4), day(4)),
    )
    sales_df = sales_of(
        *(
            make_sale(f"t{day_num}", timestamp_at(day_num, 23, 59))
            for day_num in range(1, 7)
        )
    )
    attributed_df = attribute_promotions(sales_df, promotions_df)
    assert collect_ordered_column(
        attributed_df, "attributed_promotion_id", "datetime"
    ) == [None, *"acba", None]
    assert collect_ordered_column(attributed_df, "discount_pct", "datetime") == [
        0,
        0,
        30,
        30,
        0,
        0,
    ]


def test_open_promotions_filter_defaults_to_current_date(frame):
    promotions_df = frame(
        "promotion_id string, ends_in int", ("over", -2), ("running", 2)
    )
    dated_df = promotions_df.withColumn("end_date", date_add(current_date(), "ends_in"))
    assert rows_of(filter_open_promotions(dated_df), "promotion_id") == [("running",)]


def report(frame, sales_df, *orders):
    master_keys = quality.get_master_keys(
        frame("product_id string", ("p1",), ("p2",)),
        frame("store_id string", ("s1",)),
        frame("customer_id string", ("c1",)),
    )
    promotions_df = frame(
        SCHEMAS["promotion_master"], ("b", None, 30, "p1", day(3), day(4))
    )
    return rows_of(
        quality.build_quality_report(
            sales_df, master_keys, promotions_df, frame(ORDER_DATES_SCHEMA, *orders)
        )
    )


def test_valid_tables_pass_all_quality_checks(frame, sales_of):
    sales_df = sales_of(
        make_sale("t1", timestamp_at(4, 23, 59), promotion_id="b"),
        make_sale("t2", timestamp_at(4), product_id=None, customer_id=None),
    )
    check_results = report(frame, sales_df, ("o1", *[day(1)] * 4))
    assert [result[1:] for result in check_results] == [("PASS", 0, 0)] * 5


def test_each_quality_check_detects_violations(frame, sales_of):
    sales_df = sales_of(
        make_sale("t1", timestamp_at(1), product_id="P1"),
        make_sale(
            "t2", timestamp_at(2), product_id="P1", store_id="s1 ", customer_id="p1"
        ),
        make_sale("t3", timestamp_at(5, 0), promotion_id="b"),
        make_sale("t4", timestamp_at(4), promotion_id="b", product_id="p2"),
    )
    missing_date_order = ("o1", day(1), day(1), None, day(9))
    reversed_dates_order = ("o2", day(4), day(3), day(2), day(1))
    assert report(frame, sales_df, missing_date_order, reversed_dates_order) == [
        ("customer_orphans", "FAIL", 1, 0),
        ("po_date_order", "FAIL", 2, 0),
        ("product_orphans", "FAIL", 1, 0),
        ("promo_dates", "FAIL", 1, 1),
        ("store_orphans", "FAIL", 1, 0),
    ]
