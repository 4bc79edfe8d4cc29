"""Histograms with equal-width bins."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, least, lit, when

from tillwise.workspace import create_local_dataframe

BIN_COUNT = 60


@dataclass(frozen=True)
class EqualWidthBins:
    """Bins numbered from 1. Each includes its lower edge; the last also includes its upper edge."""

    low: float
    high: float
    count: int

    @classmethod
    def covering(
        cls, low: float | None, high: float | None, count: int
    ) -> EqualWidthBins:
        """Create bins from ``low`` to ``high``.

        A missing bound gives no bins. Equal bounds are widened to a range of one unit.
        """
        if low is None or high is None:
            return cls(0.0, 1.0, 0)
        return (
            cls(low, high, count) if low < high else cls(low - 0.5, high + 0.5, count)
        )

    def thresholds(self) -> list[float]:
        """Return bin boundaries: exact inner edges rounded up to floats, infinite outer edges."""
        low = Fraction(self.low)
        value_range = Fraction(self.high) - Fraction(self.low)
        inner_edges = (low + value_range * i / self.count for i in range(1, self.count))
        return [-math.inf, *map(_ceil_to_float, inner_edges), math.inf]

    def bin_of(self, value: Column) -> Column:
        """Estimate the bin by division, then use the thresholds to fix off-by-one edge cases."""
        thresholds = lit(self.thresholds())
        normalized = (value - self.low) / (self.high - self.low)
        estimate = least(floor(normalized * self.count) + 1, lit(self.count)).cast(
            "int"
        )
        return (
            when(value < get(thresholds, estimate - 1), estimate - 1)
            .when(value >= get(thresholds, estimate), estimate + 1)
            .otherwise(estimate)
        )

    def report(self, bin_counts: DataFrame, count_column: str) -> DataFrame:
        """Sum ``(bin, tally)`` rows and return every bin with its edges, including empty bins."""
        totals = dict(bin_counts.groupBy("bin").sum("tally").collect())
        value_range = self.high - self.low
        edges = [self.low + i * value_range / self.count for i in range(self.count)] + [
            self.high
        ]
        rows = [
            (n, edges[n - 1], edges[n], totals.get(n, 0))
            for n in range(1, self.count + 1)
        ]
        schema = f"bin int, lower_edge double, upper_edge double, {count_column} bigint"
        return create_local_dataframe(bin_counts.sparkSession, rows, schema)


def compute_histogram(df: DataFrame, column: str, count: int = BIN_COUNT) -> DataFrame:
    """Count a column's non-null values in equal-width bins between its minimum and maximum."""
    values = df.select(col(column).cast("double").alias("value")).dropna()
    bins = EqualWidthBins.covering(
        *values.agg(F.min("value"), F.max("value")).first(), count
    )
    bin_counts = values.select(
        bins.bin_of(col("value")).alias("bin"), lit(1).alias("tally")
    )
    return bins.report(bin_counts, "row_count")


def _ceil_to_float(exact: Fraction) -> float:
    nearest = float(exact)
    return nearest if nearest >= exact else math.nextafter(nearest, math.inf)
