"""Days until the nearest batch expiry for each product and store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from tillwise.functions.calendar import DateSpan
from tillwise.functions.columns import flag
from tillwise.operators.panel import SERIES_KEYS, spread_series

WARNING_DAYS = (7, 14)
NO_EXPIRY = -1
EXPIRY_FEATURES = (
    "days_until_nearest_expiry",
    *(f"has_expiring_stock_{days}d" for days in WARNING_DAYS),
)


def add_expiry_features(
    df: DataFrame,
    batches: DataFrame,
    span: DateSpan,
    respect_transfer_date: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add days to the nearest expiry on or after each ``date`` in ``span``, and two warning flags.

    ``batches`` has the schema of `get_lot_transfers` and may contain duplicates. By default a batch
    counts even before it reaches the store. With ``respect_transfer_date`` it counts only from its
    transfer date onward.

    The nearest expiry for every day is stored in one array per series, so the join uses only the
    series keys. It adds no rows and preserves the partitioning of a panel whose partition count
    matches ``partitions``.
    """
    joined = join_expiry_calendars(df, batches, span, respect_transfer_date, partitions)
    day_index = span.position_of("date")
    features = _expiry_columns(get("_nearest_expiry", day_index) - day_index)
    return joined.withColumns(features).drop("_nearest_expiry")


def join_expiry_calendars(
    df: DataFrame,
    batches: DataFrame,
    span: DateSpan,
    respect_transfer_date: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Run only the join of `add_expiry_features`. It needs no ``date``, so series may be packed."""
    calendars = _build_expiry_calendars(
        batches, span, respect_transfer_date, partitions
    )
    return df.join(calendars.hint("merge"), SERIES_KEYS, "left")


def read_expiry_calendars(df: DataFrame, span: DateSpan) -> DataFrame:
    """Add the expiry features to series that were unpacked after `join_expiry_calendars`."""
    day_index = span.position_of("date")
    # A single-element explode starts a new codegen method, small enough for the JVM to compile.
    days_left = explode(array(get("_nearest_expiry", day_index) - day_index))
    return (
        df.withColumn("_days_left", days_left)
        .withColumns(_expiry_columns(col("_days_left")))
        .drop("_nearest_expiry", "_days_left")
    )


def _expiry_columns(days_left: Column) -> dict[str, Column]:
    warning_flags = (flag(days_left <= days) for days in WARNING_DAYS)
    return dict(
        zip(EXPIRY_FEATURES, [coalesce(days_left, lit(NO_EXPIRY)), *warning_flags])
    )


def _build_expiry_calendars(
    batches: DataFrame,
    span: DateSpan,
    respect_transfer_date: bool,
    partitions: int | None,
) -> DataFrame:
    """Build one array per series with the nearest expiry for each day.

    Batches are deduplicated by expiry date first, which bounds the size of each collected list.
    """
    arrival_index = (
        span.position_of("available_from") if respect_transfer_date else lit(0)
    )
    expiry_index = span.position_of("available_until")
    return (
        batches.filter(
            (expiry_index >= 0)
            & (arrival_index <= expiry_index)
            & (arrival_index < span.days)
        )
        .groupBy(*SERIES_KEYS, expiry_index.alias("expires"))
        .agg(F.min(arrival_index).alias("arrives"))
        .transform(spread_series, partitions)
        .groupBy(*SERIES_KEYS)
        .agg(sort_array(collect_list(struct("expires", "arrives"))).alias("lots"))
        .withColumn("changes", _change_days(col("lots"), span.days))
        .select(
            *SERIES_KEYS,
            _nearest_expiry_by_day(col("lots"), col("changes"), span.days).alias(
                "_nearest_expiry"
            ),
        )
    )


def _change_days(lots: Column, num_days: int) -> Column:
    """Return day 0 and each later day on which a lot arrives or has just expired, sorted."""
    event_days = concat(
        lots["arrives"], transform(lots["expires"], lambda day: day + 1)
    )
    later_days = F.filter(event_days, lambda day: day.between(1, num_days - 1))
    return sort_array(array_union(array(lit(0)), later_days))


def _nearest_expiry_by_day(lots: Column, change_days: Column, num_days: int) -> Column:
    """Find the earliest expiry among active lots on each change day and forward-fill it."""

    def fill_segment(day: Column, index: Column) -> Column:
        active_lots = F.filter(
            lots, lambda lot: (lot["expires"] >= day) & (lot["arrives"] <= day)
        )
        segment_end = coalesce(get(change_days, index + 1), lit(num_days))
        return array_repeat(get(active_lots, 0)["expires"], segment_end - day)

    return flatten(transform(change_days, fill_segment))
