"""Matrix factorization model that scores customer and product factors by their dot product."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    octet_length,
    size,
    when,
)

from tillwise.functions.arrays import dot_product
from tillwise.functions.columns import null_to_zero, total
from tillwise.sources.files import child_path
from tillwise.sources.tables import RetailTables


class EpochLoss(NamedTuple):
    """The training loss terms: total squared error and total squared L2 norm of the factors."""

    squared_error: float
    squared_length: float


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``(customer_id, features)`` and ``(product_id, features)``, one row per id."""

    customers: DataFrame
    products: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FactorModel:
        tables = RetailTables(spark, model_dir)
        return cls(tables.load("customer_factors"), tables.load("product_factors"))

    def save(self, model_dir: str) -> None:
        """Write both factor tables to ``model_dir``, which must not already contain a model."""
        self.customers.write.parquet(child_path(model_dir, "customer_factors.parquet"))
        self.products.write.parquet(child_path(model_dir, "product_factors.parquet"))

    @property
    def product_count(self) -> int:
        return self._catalogue["count"]

    @property
    def product_bytes(self) -> int:
        """The total size of all product ids and factor vectors, in bytes."""
        return self._catalogue["bytes"]

    @property
    def rank(self) -> int:
        """The number of latent factors per vector."""
        return self._catalogue["rank"]

    @cached_property
    def _catalogue(self) -> Row:
        return self.products.agg(
            count("*").alias("count"),
            total(octet_length("product_id") + 8 * size("features")).alias("bytes"),
            null_to_zero(F.max(size("features"))).alias("rank"),
        ).first()

    def for_customers(self, customer_ids: DataFrame) -> FactorModel:
        """Return the model filtered to the customers in ``customer_ids``."""
        return FactorModel(
            self.customers.join(customer_ids, "customer_id", "left_semi"), self.products
        )

    def vectors(self) -> DataFrame:
        """Union both factor tables as ``(side, entity_id, features)``."""
        customers = self.customers.select(lit("customer"), "customer_id", "features")
        products = self.products.select(lit("product"), "product_id", "features")
        return customers.union(products).toDF("side", "entity_id", "features")

    def squared_length(self) -> float:
        """Return the sum of the squared L2 norms of all factor vectors."""
        elements = self.vectors().select(explode("features").alias("element"))
        return elements.agg(total(F.pow("element", 2))).first()[0]

    def score(self, pairs: DataFrame, unknown: float | None = 0.0) -> DataFrame:
        """Add ``predicted_score``, falling back to ``unknown`` when either id has no factors."""
        customers = self.customers.select(
            "customer_id", col("features").alias("_customer")
        )
        products = self.products.select("product_id", col("features").alias("_product"))
        has_factors = col("_customer").isNotNull() & col("_product").isNotNull()
        score = when(
            has_factors, dot_product("_customer", "_product", self.rank)
        ).otherwise(unknown)
        return (
            pairs.join(customers, "customer_id", "left")
            .join(products, "product_id", "left")
            .select(*pairs.columns, score.alias("predicted_score"))
        )

    def loss(self, ratings: DataFrame) -> DataFrame:
        """Compute the mean squared error over the rated pairs that the model can score."""
        error = col("interaction") - col("predicted_score")
        return self.score(ratings, unknown=None).agg(
            count("*").alias("observed_pairs"),
            count("predicted_score").alias("scored_pairs"),
            avg(error * error).alias("mse"),
        )
