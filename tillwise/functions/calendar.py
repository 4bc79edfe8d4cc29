"""Date ranges and calendar features, independent of the session time zone and locale."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    dayofmonth,
    get,
    last_day,
    lit,
    quarter,
    weekofyear,
    year,
)

from tillwise.functions.columns import as_column

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
_SATURDAY = WEEKDAY_NAMES.index("Saturday")


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range. Empty if ``last`` is before ``first``."""

    first: dt.date
    last: dt.date

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def drop_first(self, days: int) -> DateSpan:
        return DateSpan(self.first + dt.timedelta(days), self.last)

    def drop_last(self, days: int) -> DateSpan:
        return DateSpan(self.first, self.last - dt.timedelta(days))

    def tail(self, days: int) -> DateSpan:
        """Return the last ``days`` days, or the whole span if it is shorter."""
        return self.drop_first(max(self.days - days, 0))

    def following(self, days: int) -> DateSpan:
        """Return the ``days`` days immediately after this span."""
        return DateSpan(self.last + dt.timedelta(1), self.last + dt.timedelta(days))

    def contains(self, date: Column | str) -> Column:
        return as_column(date).between(self.first, self.last)

    def position_of(self, date: Column | str) -> Column:
        """Return the offset of ``date`` in days from the start of the span."""
        return datediff(date, lit(self.first))

    def date_at(self, position: Column | str) -> Column:
        return date_add(lit(self.first), position)


EMPTY_SPAN = DateSpan(dt.date(1970, 1, 2), dt.date(1970, 1, 1))


def sale_date() -> Column:
    """Cast a sale's ``datetime`` to a date."""
    return col("datetime").cast("date")


def date_span(df: DataFrame, date: Column) -> DateSpan:
    """Return the span from the earliest to the latest date in ``df``."""
    first, last = df.agg(F.min(date), F.max(date)).first()
    return EMPTY_SPAN if first is None else DateSpan(first, last)


def last_sale_date(sales_df: DataFrame) -> Column:
    """Return the latest sale date as a lazy scalar subquery, null if there are no sales."""
    return sales_df.agg(F.max("datetime").cast("date")).scalar()


def weekday_name(date: Column) -> Column:
    return get(lit(list(WEEKDAY_NAMES)), F.weekday(date))


def is_weekend(date: Column) -> Column:
    return (F.weekday(date) >= _SATURDAY).cast("int")


def calendar_columns(date: Column | str) -> dict[str, Column]:
    """Return nine date parts (Monday is 0, ISO weeks) and cyclical weekday and month encodings."""
    date = as_column(date)
    weekday, month = F.weekday(date), F.month(date)
    return {
        "day_of_week": weekday,
        "day_of_month": dayofmonth(date),
        "week_of_year": weekofyear(date),
        "month": month,
        "quarter": quarter(date),
        "year": year(date),
        "is_weekend": is_weekend(date),
        "is_month_start": (dayofmonth(date) == 1).cast("int"),
        "is_month_end": (date == last_day(date)).cast("int"),
        "day_of_week_sin": _encode_cyclical(math.sin, weekday, 7),
        "day_of_week_cos": _encode_cyclical(math.cos, weekday, 7),
        "month_sin": _encode_cyclical(math.sin, month - 1, 12),
        "month_cos": _encode_cyclical(math.cos, month - 1, 12),
    }


def _encode_cyclical(trig_fn, index: Column, period: int) -> Column:
    """Evaluate ``trig_fn`` via a constant lookup table, with near-zero rounding errors set to 0."""
    values = (trig_fn(2 * math.pi * position / period) for position in range(period))
    return get(lit([value if abs(value) > 1e-12 else 0.0 for value in values]), index)
