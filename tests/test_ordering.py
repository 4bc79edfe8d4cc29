"""Tests comparing row indices, quantiles and histograms with NumPy and plain Python."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, md5, when

from tests.comparison import collect_ordered_column, rows_of
from tillwise.operators.histogram import compute_histogram
from tillwise.operators.ordering import exact_quantiles, add_row_index

QUANTILES = [Fraction(0), Fraction(1, 4), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
NUMBERS = st.floats(-1e12, 1e12, allow_subnormal=False) | st.integers(-3, 3).map(float)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMBERS, min_size=1, max_size=40))
@example([1e9 + step / 100 for step in range(3000)] + [1.001e9])
@example([0.0, -0.0, 1e-300, 2e-300, 1e-150, 1e-20])
def test_quantiles_match_numpy(frame, values):
    df = frame("x double", *[(value,) for value in values], (None,)).repartition(3)
    expected = np.quantile(values, [float(quantile) for quantile in QUANTILES])
    atol = 1e-14 * max(map(abs, values))
    assert exact_quantiles(df, ["x"], QUANTILES)["x"] == pytest.approx(
        expected, rel=0, abs=atol
    )


def test_multi_column_quantiles_handle_all_null_column(frame):
    df = frame("a int, b double", (1, None), (2, None), (4, None), (9, None))
    assert exact_quantiles(df, ["a", "b"], [Fraction(1, 2)]) == {"a": [3.0], "b": []}


def test_row_index_is_contiguous_across_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys_df = spark.range(2000, numPartitions=5).select(
        md5(col("id").cast("string")).alias("key"),
        when(col("id") < 1900, "many").otherwise("few").alias("side"),
    )
    indexed_df, row_count = add_row_index(keys_df, ["key"], "position", within="side")
    assert row_count == 2000
    assert indexed_df.rdd.getNumPartitions() > 1
    assert collect_ordered_column(indexed_df, "position", "side", "key") == [
        *range(100),
        *range(1900),
    ]


def test_histogram_matches_numpy(frame):
    values = np.random.default_rng(1).normal(size=500)
    bins_df = compute_histogram(
        frame("x double", *[(value,) for value in values], (None,)), "x"
    )
    counts, edges = np.histogram(values, 60)
    assert collect_ordered_column(bins_df, "row_count", "bin") == counts.tolist()
    assert collect_ordered_column(bins_df, "lower_edge", "bin") == pytest.approx(
        edges[:-1]
    )
    assert collect_ordered_column(bins_df, "upper_edge", "bin") == pytest.approx(
        edges[1:]
    )


def test_only_last_histogram_bin_includes_upper_edge(frame):
    bins_df = compute_histogram(
        frame("x int", *[(value,) for value in range(50)]), "x", count=49
    )
    assert collect_ordered_column(bins_df, "row_count", "bin") == [1] * 48 + [2]


def test_histogram_of_constant_column_has_unit_range(frame):
    bins_df = compute_histogram(frame("x double", (3.0,), (3.0,)), "x", count=2)
    assert rows_of(bins_df) == [(1, 2.5, 3.0, 0), (2, 3.0, 3.5, 2)]


def test_histogram_of_all_null_column_is_empty(frame):
    assert compute_histogram(frame("x double", (None,)), "x").isEmpty()
