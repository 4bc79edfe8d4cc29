"""Exact ranks and quantiles, computed without moving a table into a single partition."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    struct,
    when,
)

from tillwise.workspace import checkpoint, create_local_dataframe

# Histogram resolution for each pass of `exact_quantiles`.
_BUCKETS_PER_LOG_UNIT = 256
_BUCKETS_PER_RANGE = 4096


class IndexedRows(NamedTuple):
    rows: DataFrame
    size: int


def add_row_index(
    df: DataFrame,
    order: Sequence[Column | str],
    index_column: str,
    within: str | None = None,
) -> IndexedRows:
    """Add ``index_column``, a zero-based row index in the given sort order.

    Rows are range-partitioned and numbered within each partition; only per-partition counts and
    first ids are collected, to compute offsets. ``within`` names a low-cardinality string column,
    and the index restarts for each of its values.
    """
    group = col(within) if within else lit("")
    sorted_df = checkpoint(
        df.withColumn("_group", group)
        .orderBy("_group", *order)
        .withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part", "_group")
        .agg(F.min("_serial"), F.count("*"))
        .collect()
    )

    group_counts: Counter[str] = Counter()
    offsets = []
    for partition_id, group_key, first_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, group_key, group_counts[group_key] - first_id))
        group_counts[group_key] += row_count

    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_part int, _group string, _shift bigint"
    )
    indexed_df = sorted_df.join(broadcast(offsets_df), ["_part", "_group"]).select(
        *df.columns, (col("_serial") + col("_shift")).alias(index_column)
    )
    return IndexedRows(indexed_df, group_counts.total())


class _Bucket(NamedTuple):
    """A column's values from ``low`` to ``high`` inclusive, and their ranks in sort order."""

    column: str
    low: float
    high: float
    ranks: range


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles of finite numbers; an all-null column yields ``[]``.

    Spark's ``percentile`` collects all distinct values in one task. Instead, each pass here builds
    a histogram, and the next pass subdivides only the buckets that contain a target rank, until
    each has one distinct value. This usually takes two passes, so ``df`` should be materialised.
    Only bucket statistics are shuffled and collected.
    """
    root_buckets = [
        _Bucket(column, -math.inf, math.inf, range(0)) for column in columns
    ]
    buckets = _split_buckets(df, root_buckets)
    counts = {bucket.column: bucket.ranks.stop for bucket in buckets}
    positions = {
        column: [p * (count - 1) for p in probabilities]
        for column, count in counts.items()
    }
    target_ranks = {
        column: {
            round_fn(position)
            for position in positions[column]
            for round_fn in (math.floor, math.ceil)
        }
        for column in positions
    }

    values_by_rank: dict[tuple[str, int], float] = {}
    while buckets:
        unresolved = []
        for bucket in buckets:
            matched_ranks = [
                rank for rank in target_ranks[bucket.column] if rank in bucket.ranks
            ]
            if bucket.low == bucket.high:
                values_by_rank.update(
                    {(bucket.column, rank): bucket.low for rank in matched_ranks}
                )
            elif matched_ranks:
                unresolved.append(bucket)
        buckets = _split_buckets(df, unresolved) if unresolved else []

    def interpolate(column: str, position: Fraction) -> float:
        lower = values_by_rank[column, math.floor(position)]
        upper = values_by_rank[column, math.ceil(position)]
        return lower + (upper - lower) * float(position % 1)

    return {
        name: [interpolate(name, position) for position in positions.get(name, [])]
        for name in columns
    }


def _split_buckets(df: DataFrame, parents: Sequence[_Bucket]) -> list[_Bucket]:
    """Split each parent into its non-empty child buckets, in ascending order, using one scan."""
    assignments = array(
        *(
            _bucket_index(parent_index, parent)
            for parent_index, parent in enumerate(parents)
        )
    )
    bucket_stats = (
        df.select(inline(assignments))
        .filter(col("cell").isNotNull())
        .groupBy("parent", "cell")
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .collect()
    )
    rank_offsets: defaultdict[int, int] = defaultdict(int)
    buckets = []
    for parent_index, _, low, high, count in sorted(bucket_stats):
        parent = parents[parent_index]
        start = parent.ranks.start + rank_offsets[parent_index]
        buckets.append(_Bucket(parent.column, low, high, range(start, start + count)))
        rank_offsets[parent_index] += count
    return buckets


def _bucket_index(parent_index: int, parent: _Bucket) -> Column:
    """Assign a row to a child bucket, null if out of range. Unbounded parents use a log scale."""
    value = col(parent.column).cast("double")
    if math.isinf(parent.low):
        position = signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT
    else:
        position = (
            (value - parent.low) / (parent.high - parent.low) * _BUCKETS_PER_RANGE
        )
    child_index = when(value.between(parent.low, parent.high), floor(position))
    return struct(
        lit(parent_index).alias("parent"),
        child_index.alias("cell"),
        value.alias("value"),
    )
