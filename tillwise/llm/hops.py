"""Traverse pointer chains that are too long for one task, using only DataFrame functions.

Every position in a chain points to a later one. Each chunk of positions computes its exit for every
possible entry point. These entry-to-exit hops form a shorter chain, which is resolved recursively
to find each chunk's actual entry point. The chunks are then traversed independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tillwise.workspace import checkpoint

_CHUNKS_PER_LEVEL = 16


def follow_hops(chunks: DataFrame, chunk_size: int, max_length: int) -> DataFrame:
    """Return ``chain``, ``first`` and ``next`` for the hops on each chain's path from position 0.

    Each input row holds the ordered ``hops`` of ``chunk_size`` consecutive positions in a
    ``chain``. A hop points from ``first`` to ``next``; ``may_enter`` is false only if no earlier
    chunk can point to it. ``max_length`` is an upper bound on the positions in any chain.
    """
    if max_length <= chunk_size:
        return _traverse_chunks(chunks.withColumn("entry", lit(0)))

    def build_exit_hop(entry: Column) -> Column:
        def advance(position: Column, hop: Column) -> Column:
            return when(hop["first"] == position, hop["next"]).otherwise(position)

        exit_position = aggregate("hops", entry["first"], advance).alias("next")
        may_enter = (entry["first"] % parent_size < chunk_size).alias("may_enter")
        return struct(entry["first"].alias("first"), exit_position, may_enter)

    parent_size = chunk_size * _CHUNKS_PER_LEVEL
    first = col("first")
    checkpointed = checkpoint(chunks.withColumn("first", col("hops")[0]["first"]))
    exits = transform(F.filter("hops", lambda hop: hop["may_enter"]), build_exit_hop)
    parent_chunks = checkpointed.groupBy("chain", floor(first / parent_size)).agg(
        sort_array(flatten(collect_list(exits))).alias("hops")
    )
    entries = follow_hops(
        parent_chunks.select("chain", "hops"), parent_size, max_length
    ).select("chain", first.alias("entry"), (first - first % chunk_size).alias("first"))
    return _traverse_chunks(
        checkpointed.join(entries.hint("merge"), ["chain", "first"])
    )


def _traverse_chunks(chunks: DataFrame) -> DataFrame:
    def extend_path(acc: Column, hop: Column) -> Column:
        position = coalesce(try_element_at(acc, lit(-1))["next"], col("entry"))
        return when(hop["first"] == position, array_append(acc, hop)).otherwise(acc)

    path = aggregate("hops", F.slice("hops", 1, 0), extend_path)
    return chunks.select("chain", inline(path)).drop("may_enter")
