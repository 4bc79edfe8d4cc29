"""Tests for the demand panel and features: worked examples, pandas parity and leakage checks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, reverse, when

from tests.comparison import assert_same_table, collect_ordered_column, rows_of
from tests.sample_tables import timestamp_at, day, make_sale
from tillwise.functions.calendar import DateSpan
from tillwise.operators import panel
from tillwise.operators.encoding import CategoryCodes, feature_names
from tillwise.operators.expiry import add_expiry_features
from tillwise.operators.history import (
    add_history_features,
    date_ordered_window,
    build_next_day_features,
    roll_and_unpack,
    unpack_with_history,
)
from tillwise.operators.promotions import add_promotion_features
from tillwise.operators.time_split import InsufficientHistoryError, plan_time_split
from tillwise.plans.features import demand_model_matrix, demand_time_split
from tillwise.settings import DemandSettings
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import RetailTables

SIX_DAYS = DateSpan(day(1), day(6))


@pytest.fixture(scope="module")
def six_days(sales_of):
    sales_df = sales_of(
        make_sale("t1", timestamp_at(1, 9)),
        make_sale("t2", timestamp_at(1, 23), qty=2),
        make_sale("t3", timestamp_at(3), qty=5),
        make_sale("t4", timestamp_at(4), product_id="p2", store_id="s2"),
        make_sale("t5", timestamp_at(6, 1), qty=2),
        make_sale("t6", timestamp_at(9), product_id=None),
    )
    assert panel.get_demand_span(sales_df) == SIX_DAYS
    return panel.build_demand_panel(sales_df, SIX_DAYS)


def collect_product_series(df, column, product_id="p1"):
    return collect_ordered_column(
        df.where(col("product_id") == product_id), column, "date"
    )


def test_panel_zero_fills_missing_dates_for_each_product_store_pair(six_days):
    assert collect_product_series(six_days, "daily_qty") == [3, 0, 5, 0, 0, 2]
    assert collect_product_series(six_days, "daily_qty", "p2") == [0, 0, 0, 1, 0, 0]


def test_overlapping_promotions_are_aggregated_per_feature(frame, six_days):
    promotions_df = frame(
        SCHEMAS["promotion_master"],
        ("a", None, 10, "p1", day(2), day(5)),
        ("b", None, 30, "p1", day(3), day(4)),
    )
    result_df = add_promotion_features(six_days, promotions_df, SIX_DAYS)
    assert collect_product_series(result_df, "promo_discount") == [0, 10, 30, 30, 10, 0]
    assert collect_product_series(result_df, "days_into_promo") == [0, 0, 1, 2, 3, 0]
    assert collect_product_series(result_df, "days_until_promo_end") == [
        0,
        3,
        1,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    "respect_transfer_date, days_left, warnings",
    [
        (False, [1, 0, 9, 8, 7, 6], [1, 1, 0, 0, 1, 1]),
        (True, [1, 0, -1, -1, 7, 6], [1, 1, 0, 0, 1, 1]),
    ],
)
def test_nearest_expiry(frame, six_days, respect_transfer_date, days_left, warnings):
    batches_df = frame(
        "product_id string, store_id string, available_from date, available_until date",
        ("p1", "s1", day(-1), day(2)),
        ("p1", "s1", day(5), day(12)),
    )
    result_df = add_expiry_features(
        six_days, batches_df, SIX_DAYS, respect_transfer_date
    )
    assert collect_product_series(result_df, "days_until_nearest_expiry") == days_left
    assert collect_product_series(result_df, "has_expiring_stock_7d") == warnings
    assert (
        collect_product_series(result_df, "days_until_nearest_expiry", "p2") == [-1] * 6
    )


@pytest.mark.parametrize("windows", [(7, 14, 28), (3,), (2, 5), (7, 30)])
def test_history_features_match_pandas_with_custom_target_and_keys(spark, windows):
    values = np.random.default_rng(3).normal(1e4, 2, size=(2, 40))
    values[0, [5, 6, 7, 20]] = np.nan
    pdf = pd.DataFrame(
        [
            (f"shop{shop}", day(n), values[shop, n])
            for shop in range(2)
            for n in range(40)
        ],
        columns=["shop", "date", "visits"],
    )
    shuffled_df = spark.createDataFrame(pdf.sample(frac=1, random_state=0)).replace(
        np.nan, None
    )
    result = add_history_features(shuffled_df, (1, 4), windows, "visits", ["shop"])
    result = result.orderBy("shop", "date").toPandas()

    visits = pdf.groupby("shop")["visits"]
    np.testing.assert_array_equal(result["lag_4"], visits.shift(4))
    for size in windows:
        rolling = visits.shift(1).groupby(pdf["shop"]).rolling(size, min_periods=1)
        expected = rolling.agg(["mean", "std", "max", "min"]).fillna({"std": 0})
        for statistic, column in expected.items():
            np.testing.assert_allclose(
                result[f"rolling_{statistic}_{size}"], column, rtol=1e-7
            )


def test_history_array_features_match_window_features(spark, awkward_dir):
    sales_df = RetailTables(spark, awkward_dir).sales
    panel_df = panel.build_demand_panel(sales_df, panel.get_demand_span(sales_df))
    panel_df = panel_df.withColumn("daily_qty", col("daily_qty").cast("double"))
    history_window = date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    array_features_df = (
        panel_df.withColumn(
            "earlier", reverse(collect_list("daily_qty").over(history_window))
        )
        .where(F.size("earlier") > 0)
        .withColumns(build_next_day_features(col("earlier")))
        .drop("earlier")
    )
    window_features_df = add_history_features(panel_df).where(col("lag_1").isNotNull())
    assert_same_table(array_features_df.toArrow(), window_features_df.toArrow())


@pytest.mark.parametrize("windows", [(7, 14, 28), (7, 30), (2, 1)])
def test_packed_series_features_match_window_features_exactly(
    spark, awkward_dir, windows
):
    sales_df = RetailTables(spark, awkward_dir).sales
    span = panel.get_demand_span(sales_df)
    actual_df = unpack_with_history(
        panel.build_demand_series(sales_df, span), span, (1, 4), windows
    )
    expected_df = add_history_features(
        panel.build_demand_panel(sales_df, span), (1, 4), windows
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert rows_of(actual_df) == rows_of(expected_df)


def test_target_does_not_leak_into_same_day_or_earlier_features(six_days):
    spiked_qty = when(col("date") == day(4), 99).otherwise(col("daily_qty"))
    baseline_df, spiked_df = (
        add_history_features(df).drop("daily_qty")
        for df in (six_days, six_days.withColumn("daily_qty", spiked_qty))
    )
    assert rows_of(spiked_df.exceptAll(baseline_df).select("date").distinct()) == [
        (day(5),),
        (day(6),),
    ]


def test_skips_attributes_missing_from_master_tables(frame, six_days):
    products_df = frame(
        "product_id string, category string, colour string", ("p1", "food", "red")
    )
    result_df = panel.add_master_attributes(
        six_days, products_df, frame("store_id string")
    )
    assert result_df.columns == [*six_days.columns, "category"]
    assert collect_product_series(result_df, "category", "p2") == [None] * 6


def test_train_validation_boundary_can_fall_within_a_date(six_days):
    pairs_df = six_days.select(*panel.SERIES_KEYS).distinct()
    split = plan_time_split(pairs_df, SIX_DAYS, DemandSettings(lags=(1,), test_days=2))
    df = six_days.withColumn("split", split.label())
    assert collect_product_series(df, "split") == [
        "warmup",
        "train",
        "train",
        "train",
        "test",
        "test",
    ]
    assert collect_product_series(df, "split", "p2") == [
        "warmup",
        "train",
        "train",
        "validation",
        "test",
        "test",
    ]


def test_time_split_raises_with_single_training_row(frame):
    pair_df = frame("product_id string, store_id string", ("p1", "s1"))
    with pytest.raises(InsufficientHistoryError, match="cover 89 days"):
        plan_time_split(pair_df, DateSpan(day(1), day(89)))


def test_time_split_raises_on_empty_sales(spark, no_sales_dir):
    with pytest.raises(InsufficientHistoryError):
        demand_time_split(spark, no_sales_dir)


def test_category_codes_follow_sort_order_and_flag_unseen_values(frame):
    codes = CategoryCodes.fit(frame("brand string", ("b",), ("a",), ("b",), (None,)))
    encoded_df = codes.apply(frame("brand string", ("a",), ("b",), ("z",), (None,)))
    assert rows_of(encoded_df) == [(None, 2), ("a", 0), ("b", 1), ("z", -1)]


def test_feature_names_returns_sorted_numeric_and_categorical_columns(frame):
    schema = (
        "store_id int, daily_qty int, lag_3 int, lag_14 int, note string, brand string"
    )
    assert feature_names(frame(schema)) == ["brand", "lag_14", "lag_3"]


def test_model_matrix_writes_feature_order_and_category_codes(
    spark, awkward_dir, tmp_path
):
    demand_model_matrix(spark, awkward_dir, str(tmp_path))
    (run_dir,) = tmp_path.glob("runs/demand_model_matrix/*")
    names = collect_ordered_column(
        spark.read.parquet(str(run_dir / "feature_names")), "feature", "position"
    )
    assert (len(names), names[0], names[-1]) == (47, "category", "year")
    codes_df = spark.read.parquet(str(run_dir / "category_codes")).where(
        "attribute = 'region'"
    )
    assert rows_of(codes_df, "value", "code") == [("nan", 0), ("north", 1)]


def test_rolling_statistics_are_computed_once_per_series(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("tillwise.functions.rolling._STEP_DAYS", 1)
    sales_df = RetailTables(spark, awkward_dir).sales
    span = panel.get_demand_span(sales_df)
    result_df = roll_and_unpack(
        panel.build_demand_series(sales_df, span), span, partitions=1
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    after_explode, before_explode = plan.split("Generate posexplode", 1)
    assert "Generate" not in after_explode and "EvalPython" not in after_explode
    assert before_explode.count("EvalPython") == 1
    assert rows_of(result_df) == rows_of(
        add_history_features(panel.build_demand_panel(sales_df, span))
    )
