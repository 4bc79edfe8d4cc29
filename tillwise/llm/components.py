"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step aggregates a
minimum per node and joins it back to the edges, so the neighbours of a high-degree node are never
collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillwise.llm.staging import stage
from tillwise.workspace import prepare_lookup_table


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest reachable id.

    The smallest node of each component is omitted. Edges may be duplicated and point either way;
    self-loops and edges with a null endpoint are ignored. Every iteration is staged to the shared
    directory.
    """
    src, dst = (pairs[name] for name in pairs.columns)
    canonical_edges = pairs.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    )
    edges = stage(canonical_edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("lower", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour, materialized so that AQE can split a skewed join."""
    return prepare_lookup_table(
        edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    new_lower = coalesce("lowest", "lower").alias("lower")
    return edges.join(min_neighbours, "lower", "left").select("node", new_lower)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = when(col("lower") == col("lowest"), col("node")).otherwise(col("lower"))
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        new_node.alias("node"), col("lowest").alias("lower")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("lower", "node")).alias("is_upper", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter((col("is_upper") == 1) & (col("n") > 1)).count() == 0
