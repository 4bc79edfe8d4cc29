"""Column helpers for indicator flags and null-safe sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(column) if isinstance(column, str) else column


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def null_to_zero(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(column, lit(0))


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return null_to_zero(F.sum(column))
