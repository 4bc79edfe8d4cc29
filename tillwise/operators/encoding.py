"""Numeric feature encoding: category codes and the ordered feature list."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    expr,
    lit,
)
from pyspark.sql.types import NumericType

from tillwise.operators.ordering import add_row_index
from tillwise.operators.panel import SERIES_DAY_KEYS, TARGET
from tillwise.workspace import prepare_lookup_table

CATEGORICAL_FEATURES = (
    "category",
    "subcategory",
    "brand",
    "price_tier",
    "store_type",
    "region",
)
MISSING_CATEGORY = "nan"
UNSEEN_CODE = -1


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoding of categorical columns, stored as an ``(attribute, value, code)`` table."""

    attributes: Sequence[str]
    table: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, attributes: Sequence[str] = ()) -> CategoryCodes:
        """Assign zero-based codes to each attribute's distinct values, in code-point order.

        ``attributes`` defaults to the `CATEGORICAL_FEATURES` present in ``train_df``.
        """
        attributes = attributes or [
            c for c in CATEGORICAL_FEATURES if c in train_df.columns
        ]
        strings_df = train_df.select(
            *(_as_text(name).alias(name) for name in attributes)
        )
        values_df = strings_df.unpivot(
            [], list(attributes), "attribute", "value"
        ).distinct()
        indexed_df = add_row_index(
            values_df, ["value"], "code", within="attribute"
        ).rows
        return cls(attributes, indexed_df.withColumn("code", col("code").cast("int")))

    @property
    def code_columns(self) -> list[str]:
        return [f"{attribute}_code" for attribute in self.attributes]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``<attribute>_code`` for each attribute, using -1 for values not seen in training."""
        for attribute, code_column in zip(self.attributes, self.code_columns):
            join_condition = _build_lookup_key(
                lit(attribute), _as_text(attribute)
            ) == col("_key")
            df = df.join(
                self._lookup.toDF("_key", code_column), join_condition, "left"
            ).drop("_key")
        return df.fillna(UNSEEN_CODE, self.code_columns)

    def has_unseen(self) -> Column:
        """Return a predicate for rows encoded by `apply` that have a value not seen in training."""
        return array_contains(array(*self.code_columns), UNSEEN_CODE)

    def feature_array(
        self, names: Sequence[str], fill_value: float | None = None
    ) -> Column:
        """Assemble the named features into an array of doubles, for rows encoded by `apply`."""
        fill_literal = "NULL" if fill_value is None else f"{fill_value}D"
        columns = (
            f"{name}_code" if name in self.attributes else name for name in names
        )
        exprs = (f"coalesce(double(`{column}`), {fill_literal})" for column in columns)
        return expr(f"array({', '.join(exprs)})")

    @cached_property
    def _lookup(self) -> DataFrame:
        """Lookup table with one join key for all attributes, so their joins share one broadcast."""
        key = _build_lookup_key(col("attribute"), col("value"))
        return prepare_lookup_table(self.table.select(key.alias("key"), "code"))


def feature_names(features_df: DataFrame) -> list[str]:
    """Return the sorted numeric and categorical column names, excluding the keys and the target."""
    candidate_columns = {
        field.name
        for field in features_df.schema
        if isinstance(field.dataType, NumericType) or field.name in CATEGORICAL_FEATURES
    }
    return sorted(candidate_columns - {*SERIES_DAY_KEYS, TARGET})


def _as_text(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(MISSING_CATEGORY))


def _build_lookup_key(attribute: Column, value: Column) -> Column:
    return concat(attribute, lit("="), value)
