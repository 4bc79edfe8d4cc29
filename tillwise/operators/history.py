"""Lag and rolling features, computed only from earlier rows of the same series.

Offsets count rows, which equal days in a panel without gaps. On unpacked rows all features share
one sort. Packed series need no sort: their features are read from the arrays during unpacking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import IntegralType

from tillwise.functions.calendar import DateSpan
from tillwise.functions.rolling import rolling_arrays
from tillwise.operators.panel import SERIES_KEYS, TARGET, unpack_days
from tillwise.settings import LAGS, ROLLING_WINDOWS

STATISTICS = ("mean", "std", "max", "min")
_MAX_BLOCKS = 8
# The largest block size whose unrolled summary expression the JVM still compiles.
_MAX_BLOCK_DAYS = 14


def date_ordered_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("date")


def add_lag_features(
    panel: DataFrame,
    lags: Sequence[int] = LAGS,
    target: str = TARGET,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add ``lag_N``, the target N rows earlier; null before the series starts."""
    return panel.withColumns(_lag_columns(lags, target, date_ordered_window(keys)))


def add_rolling_features(
    panel: DataFrame,
    windows: Sequence[int] = ROLLING_WINDOWS,
    target: str = TARGET,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add the mean, sample standard deviation, maximum and minimum of the preceding N rows.

    On a series' first row the standard deviation is 0 and the other statistics are null.
    """
    return add_history_features(panel, (), windows, target, keys)


def add_history_features(
    panel: DataFrame,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = ROLLING_WINDOWS,
    target: str = TARGET,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Combine `add_lag_features` and `add_rolling_features` in fewer passes.

    Spark re-aggregates the whole sliding frame for every row. To limit that cost, only one short
    block (a week by default) uses a sliding frame, and longer windows are built from lagged blocks.
    Windows without a suitable common block size are computed separately.
    """
    block_size = math.gcd(*windows)
    if not windows or max(windows) > block_size * _MAX_BLOCKS:
        panel = add_lag_features(panel, lags, target, keys)
        for size in windows:
            panel = add_rolling_features(panel, [size], target, keys)
        return panel

    window_spec = date_ordered_window(keys)
    blocks = [f"_block_{offset}" for offset in range(0, max(windows), block_size)]
    lagged_blocks = {
        name: F.lag(blocks[0], index * block_size).over(window_spec)
        for index, name in enumerate(blocks[1:], start=1)
    }
    lag_columns = _lag_columns(lags, target, window_spec)

    latest_block = _window_summary(target, window_spec.rowsBetween(-block_size, -1))
    features = panel.withColumn(blocks[0], latest_block).withColumns(
        lagged_blocks | lag_columns
    )
    for size in windows:
        features = _combine_block_stats(features, blocks[: size // block_size], size)
    return features.drop(*blocks, "_rows")


def can_share_rolling_block(windows: Sequence[int]) -> bool:
    """Return whether `unpack_with_history` can compute these windows without sorting rows."""
    block_size = math.gcd(*windows)
    return (
        bool(windows)
        and block_size <= _MAX_BLOCK_DAYS
        and max(windows) <= block_size * _MAX_BLOCKS
    )


def unpack_with_history(
    series: DataFrame,
    span: DateSpan,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = ROLLING_WINDOWS,
    partitions: int | None = None,
) -> DataFrame:
    """Unpack series and add lag and rolling features without window functions.

    The result exactly matches `unpack_days` followed by `add_history_features`. A window function
    would copy every wide row through a buffer, so each row reads its history from the series array
    instead. Falls back to window functions if the window sizes share no short block.
    """
    if not can_share_rolling_block(windows):
        return add_history_features(
            unpack_days(series, span, partitions=partitions), lags, windows
        )

    block_size = math.gcd(*windows)
    day_index = span.position_of("date")
    panel = unpack_days(
        series, span, partitions=partitions, derived={"_days": col(TARGET)}
    )
    features = panel.withColumns(
        {f"lag_{lag}": get("_days", day_index - lag) for lag in lags}
    )
    blocks = [f"_block_{offset}" for offset in range(0, max(windows), block_size)]
    for index, name in enumerate(blocks):
        start, stop = (
            greatest(day_index - n * block_size, lit(0)) for n in (index + 1, index)
        )
        features = _add_array_summary(
            features, name, F.slice("_days", start + 1, stop - start), block_size
        )
    for size in windows:
        features = _combine_block_stats(features, blocks[: size // block_size], size)
    return features.drop(*blocks, "_days", "_rows")


def roll_and_unpack(
    series: DataFrame,
    span: DateSpan,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = ROLLING_WINDOWS,
    partitions: int | None = None,
) -> DataFrame:
    """Like `unpack_with_history`, but compute each series' rolling statistics in an Arrow UDF.

    Requires at least one day and one window. Spark loses partitioning information after a Python
    UDF, so this is best used when the result is not joined or grouped by series again.
    """
    windows = list(dict.fromkeys(windows))
    names = [name for size in windows for name in _rolling_names(size)]
    value_type = series.schema[TARGET].dataType.elementType["value"].dataType
    min_max_type = "bigint" if isinstance(value_type, IntegralType) else "double"
    fields = zip(names, ["double", "double", min_max_type, min_max_type] * len(windows))
    num_days = span.days
    day_index = span.position_of("date")

    @arrow_udf(", ".join(f"{name} array<{dtype}>" for name, dtype in fields))
    def compute_rolling_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from rolling_arrays(batch, num_days, windows, names)

    derived = {
        "_days": col(TARGET),
        "_rolled": compute_rolling_stats(col(TARGET).cast(f"array<{min_max_type}>")),
    }
    columns = {f"lag_{lag}": get("_days", day_index - lag) for lag in lags}
    for name, statistic in zip(names, STATISTICS * len(windows)):
        value = get(col("_rolled")[name], day_index)
        columns[name] = value if statistic == "std" else when(day_index > 0, value)
    panel = unpack_days(series, span, partitions=partitions, derived=derived)
    return panel.withColumns(columns).drop(*derived)


def build_next_day_features(
    history: Column,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = ROLLING_WINDOWS,
) -> dict[str, Column]:
    """Build next-day lag and rolling features from a non-empty array of doubles, latest first."""

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    def compute_stats(values: Column) -> tuple[Column, ...]:
        count = F.size(values)
        # Shift by one of the values so that a constant series has exactly zero variance.
        deltas = transform(values, lambda value: value - get(history, 0))
        squared_deltas = transform(deltas, lambda delta: delta * delta)
        sum_of_squares = sum_array(squared_deltas) - F.pow(sum_array(deltas), 2) / count
        stddev = sqrt(sum_of_squares / greatest(count - 1, lit(1)))
        return sum_array(values) / count, stddev, array_max(values), array_min(values)

    columns = {f"lag_{lag}": get(history, lag - 1) for lag in lags}
    for size in windows:
        columns.update(
            zip(_rolling_names(size), compute_stats(F.slice(history, 1, size)))
        )
    return columns


def drop_warmup_rows(panel: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Drop the first rows of each series, where the longest lag is still null."""
    return panel.filter(col(f"lag_{max(lags)}").isNotNull())


def _lag_columns(
    lags: Sequence[int], target: str, series: WindowSpec
) -> dict[str, Column]:
    return {f"lag_{lag}": F.lag(target, lag).over(series) for lag in lags}


def _rolling_names(window_size: int) -> list[str]:
    return [f"rolling_{statistic}_{window_size}" for statistic in STATISTICS]


def _window_summary(target: str, window_spec: WindowSpec) -> Column:
    row_count = F.count(target).over(window_spec).cast("double")
    target_sum = F.sum(target).over(window_spec).cast("double")
    return struct(
        row_count.alias("rows"),
        target_sum.alias("sum"),
        try_divide(target_sum, row_count).alias("mean"),
        var_pop(target).over(window_spec).alias("variance"),
        F.max(target).over(window_spec).alias("max"),
        F.min(target).over(window_spec).alias("min"),
    )


def _add_array_summary(
    df: DataFrame, name: str, values: Column, max_length: int
) -> DataFrame:
    """Add the equivalent of `_window_summary` for an array of up to ``max_length`` values.

    The loop is unrolled so that Spark can generate code for it. The variance uses Welford's
    algorithm, matching ``var_pop``.
    """
    first_value = coalesce(get(values, 0), lit(0.0))
    df = df.withColumns({"_values": values, "_mean": first_value, "_spread": lit(0.0)})
    for index in range(1, max_length):
        delta = f"coalesce(get(_values, {index}) - _mean, 0D)"
        mean_delta = f"{delta} / {index + 1}D"
        updates = {
            "_mean": f"_mean + {mean_delta}",
            "_spread": f"_spread + {delta} * ({delta} - {mean_delta})",
        }
        df = df.withColumns({column: expr(sql) for column, sql in updates.items()})
    sum_sql = " + ".join(
        f"coalesce(get(_values, {index}), 0)" for index in range(max_length)
    )
    summary_sql = (
        f"struct(double(size(_values)) AS `rows`, double({sum_sql}) AS sum, "
        f"try_divide({sum_sql}, size(_values)) AS mean, "
        "try_divide(_spread, size(_values)) AS variance, "
        "array_max(_values) AS max, array_min(_values) AS min)"
    )
    # A single-element explode starts a new codegen method; one for all blocks would be too large.
    summary_df = df.withColumn(name, expr(summary_sql)).withColumn(
        name, explode(array(name))
    )
    return summary_df.drop("_values", "_mean", "_spread")


def _combine_block_stats(
    df: DataFrame, blocks: Sequence[str], window_size: int
) -> DataFrame:
    """Combine blocks into one window's statistics, using within- and between-block variance."""
    mean_name, std_name, max_name, min_name = _rolling_names(window_size)

    def sum_blocks(template: str) -> Column:
        return expr(
            " + ".join(f"coalesce({template.format(b=block)}, 0)" for block in blocks)
        )

    sum_of_squares = sum_blocks(
        "{b}.rows * ({b}.variance + pow({b}.mean - " + mean_name + ", 2))"
    )
    stddev = when(
        col(max_name) > col(min_name), sqrt(sum_of_squares / (col("_rows") - 1))
    )
    row_count = sum_blocks("{b}.rows")
    base_stats = {
        "_rows": row_count,
        mean_name: try_divide(sum_blocks("{b}.sum"), row_count),
        std_name: lit(0.0),
        max_name: greatest(lit(None), *(f"{block}.max" for block in blocks)),
        min_name: least(lit(None), *(f"{block}.min" for block in blocks)),
    }
    return df.withColumns(base_stats).withColumn(
        std_name, stddev.otherwise(col(std_name))
    )
