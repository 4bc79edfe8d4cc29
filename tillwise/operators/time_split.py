"""Chronological train/validation/test split of the demand panel to prevent data leakage."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillwise.functions.calendar import DateSpan
from tillwise.operators.ordering import add_row_index
from tillwise.operators.panel import SERIES_KEYS
from tillwise.settings import DemandSettings


class InsufficientHistoryError(ValueError):
    """Raised when the sales history is too short to leave any training rows."""


@dataclass(frozen=True)
class TimeSplit:
    """Boundaries of the warm-up, ``fitting_days`` (train, then validation) and test periods.

    With rows ordered by date, product and store, validation starts at ``first_validation_row``,
    which may fall partway through a day's rows.
    """

    fitting_days: DateSpan
    fitting_rows: int
    first_validation_row: tuple[dt.date, str, str]

    def label(self) -> Column:
        """Label each panel row as ``warmup``, ``train``, ``validation`` or ``test``."""
        sort_keys = ["date", *SERIES_KEYS]
        boundary = (
            lit(value).alias(name)
            for name, value in zip(sort_keys, self.first_validation_row)
        )
        return (
            when(col("date") < self.fitting_days.first, "warmup")
            .when(col("date") > self.fitting_days.last, "test")
            .when(struct(*sort_keys) >= struct(*boundary), "validation")
            .otherwise("train")
        )


def fitting_days(span: DateSpan, settings: DemandSettings) -> DateSpan:
    """Return the date span between the warm-up and test periods."""
    return span.drop_first(settings.warmup_days).drop_last(settings.test_days)


def plan_time_split(
    pairs: DataFrame, span: DateSpan, settings: DemandSettings = DemandSettings()
) -> TimeSplit:
    """Compute split boundaries for the panel of distinct product-store ``pairs`` over ``span``.

    The panel has one row per pair per day, so the validation boundary can be derived from the
    sorted pairs without counting or sorting the panel itself.
    """
    fitting_span = fitting_days(span, settings)
    indexed_pairs, pair_count = add_row_index(
        pairs.select(*SERIES_KEYS), SERIES_KEYS, "position"
    )
    fitting_rows = pair_count * fitting_span.days
    train_rows = fitting_rows - max(
        fitting_rows * settings.validation_percent // 100, 1
    )
    if train_rows < 1:
        raise InsufficientHistoryError(
            f"No training row is left: the sales cover {span.days} days, of which "
            f"{settings.warmup_days} are warm-up and {settings.test_days} are held out for testing."
        )
    day_offset, pair_index = divmod(train_rows, pair_count)
    boundary_pair = (
        indexed_pairs.filter(col("position") == pair_index)
        .select(*SERIES_KEYS)
        .collect()[0]
    )
    return TimeSplit(
        fitting_span,
        fitting_rows,
        (fitting_span.drop_first(day_offset).first, *boundary_pair),
    )
