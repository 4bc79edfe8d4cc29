"""Exact money arithmetic.

Prices are stored as doubles with at most two decimal places. They are converted to integer cents
before any arithmetic, so totals are exact regardless of the order in which partitions are summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, rint, try_divide

from tillwise.functions.columns import as_column


def to_units(value: Column | str, decimals: int) -> Column:
    """Convert a double with at most ``decimals`` decimal places to a fixed-point integer."""
    return rint(as_column(value) * 10**decimals).cast("long")


def to_cents(amount: Column | str) -> Column:
    return to_units(amount, 2)


def from_cents(cents: Column | str) -> Column:
    return as_column(cents) / 100


def sale_cents() -> Column:
    """Compute ``price * qty`` in cents: negative for returns, null if either input is null."""
    return to_cents("price") * col("qty")


def divide_half_even(numerator: Column, denominator: Column | int) -> Column:
    """Divide two integers with half-even rounding, returning null on division by zero.

    Below 2**52 a floating-point quotient ends in .5 only if the true one does, so this is exact.
    """
    return rint(try_divide(numerator, lit(denominator))).cast("long")


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Round the exact ratio of two integers to ``decimals`` places using half-even rounding."""
    return divide_half_even(numerator * 10**decimals, denominator) / 10**decimals
