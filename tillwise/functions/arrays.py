"""Array expressions that run natively in the JVM."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    cos,
    expr,
    flatten,
    get,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.functions.columns import as_column


def collect_sparse(position: Column | str, value: Column | str) -> Column:
    """Collect ``(position, value)`` structs sorted by position, skipping null positions."""
    position = as_column(position)
    entry = struct(
        position.cast("int").alias("position"), as_column(value).alias("value")
    )
    return sort_array(collect_list(when(position.isNotNull(), entry)))


def densify(entries: Column | str, length: int) -> Column:
    """Convert `collect_sparse` entries to a zero-filled dense array of size ``length``.

    Each entry is emitted with the run of zeros preceding it, so the cost is linear in ``length``.
    """
    entries = as_column(entries)

    def zeros_before(position: Column, index: Column) -> Column:
        prev_position = coalesce(get(entries, index - 1)["position"], lit(-1))
        return array_repeat(lit(0).cast("long"), position - prev_position - 1)

    segments = transform(
        entries,
        lambda entry, index: concat(
            zeros_before(entry["position"], index), array(entry["value"])
        ),
    )
    return concat(flatten(segments), zeros_before(lit(length), size(entries)))


def dot_product(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, unrolled to allow Spark code generation."""
    terms = (f"`{left}`[{index}] * `{right}`[{index}]" for index in range(length))
    return expr(" + ".join(["0D", *terms]))


def random_normal_vector(key: Column, length: int, stddev: float) -> Column:
    """Generate a random normal vector seeded only by ``key``, so task retries are deterministic."""

    def sample_uniform(index: Column, stream: int) -> Column:
        bits = shiftrightunsigned(xxhash64(key, index, lit(stream)), 11)
        return (bits + 1) / float(2**53)

    def box_muller(index: Column) -> Column:
        radius = sqrt(-2 * log(sample_uniform(index, 0)))
        return stddev * radius * cos(2 * math.pi * sample_uniform(index, 1))

    return transform(sequence(lit(1), lit(length)), box_muller)
