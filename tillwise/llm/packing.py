"""Pack pieces of token ids into as few training sequences as possible.

A single packing plan is built for the whole corpus from the histogram of piece lengths. The pieces
of each length are then numbered in parallel, in random order, and each piece's number determines
its slot in the plan. That step shuffles only ids and lengths; token ids are joined back at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.packing_plan import Pattern, plan_sequences
from tillwise.llm.staging import use_small_batches, stage
from tillwise.workspace import (
    prepare_lookup_table,
    get_full_parallelism,
    create_local_dataframe,
)

_SLOT_SCHEMA = "length long, low long, high long, copies long, first_sequence long, first_offset long"
_HASH_BITS = 31
_PIECE_COLUMNS = ["doc_id", "piece", "length"]
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def pack_pieces(pieces: DataFrame, capacity: int = 2048, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. ``seed`` shuffles
    both sequences and pieces, so sequence order follows neither length nor document, and duplicates
    of a piece end up as far apart as any other two pieces.

    Other columns are preserved; existing ``sequence_id`` and ``offset`` columns are replaced. Every
    row gets a unique position, including duplicates and rows with null ids, and positions are the
    same on any cluster. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    Empty input returns no rows.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        monotonically_increasing_id().alias("serial"),
        spark_partition_id().alias("origin"),
    )
    with use_small_batches(spark):
        staged = stage(rows, "pieces")
    length = col("row.length").cast("long").alias("length")
    metadata = staged.select("row.doc_id", "row.piece", length, "serial", "origin")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(metadata.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = plan_sequences(histogram, capacity)

    numbered = _number_by_length(_add_shuffle_hash(metadata, seed), histogram)
    sequence_index = expr("first_sequence + (number - low) DIV copies")
    assignments = _join_slots(numbered, plan, histogram).select(
        "serial",
        _permute_index(
            sequence_index, sum(pattern.sequences for pattern in plan), seed
        ).alias("sequence_id"),
        expr("first_offset + (number - low) % copies * length").alias("offset"),
    )
    return staged.join(prepare_lookup_table(assignments), "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` and per-piece ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the piece number range and target position for each pattern and length."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, copies in lengths.items():
            low = assigned_counts[length]
            assigned_counts[length] += copies * num_sequences
            yield length, low, assigned_counts[length], copies, first_sequence, offset
            offset += copies * length
        first_sequence += num_sequences


def _join_slots(
    numbered: DataFrame, plan: list[Pattern], histogram: dict[int, int]
) -> DataFrame:
    """Match each piece to its slot with a binned range join.

    Each length has about as many bins as slots, so a piece is compared with about two slots.
    """
    spark = numbered.sparkSession
    slots = list(_slots(plan))
    slot_counts = Counter(length for length, *_ in slots)
    bin_widths = {
        length: histogram[length] // count for length, count in slot_counts.items()
    }
    binned_slots = (
        (bin_id, length, low, high, *rest)
        for length, low, high, *rest in slots
        for bin_id in range(
            low // bin_widths[length], (high - 1) // bin_widths[length] + 1
        )
    )
    width_lookup = broadcast(
        create_local_dataframe(spark, bin_widths.items(), "length long, width long")
    )
    return (
        numbered.join(width_lookup, "length")
        .withColumn("band", expr("number DIV width"))
        .join(
            prepare_lookup_table(
                create_local_dataframe(
                    spark, binned_slots, f"band long, {_SLOT_SCHEMA}"
                )
            ),
            ["length", "band"],
        )
        .filter("number >= low AND number < high")
    )


def _permute_index(number: Column, count: int, seed: int) -> Column:
    """Permute the indices below ``count``, spreading consecutive ones across the whole range."""
    stride = round(count * _GOLDEN_SECTION)
    while math.gcd(stride, count) != 1:
        stride += 1
    return pmod((number.cast("decimal(19, 0)") + seed) * stride, lit(count or 1)).cast(
        "long"
    )


def _add_shuffle_hash(pieces: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``, a seeded hash of each piece's ids and its rank among its duplicates.

    Duplicates are ranked within their source partition and offset by the count from earlier
    partitions, so a heavily duplicated piece is never sorted in a single task.
    """
    group_key = struct(*_PIECE_COLUMNS, "origin").alias("share")
    running_count = F.sum("count").over(
        Window.partitionBy(_PIECE_COLUMNS).orderBy("origin")
    )
    group_sizes = pieces.groupBy(*_PIECE_COLUMNS, "origin").count()
    group_offsets = group_sizes.select(
        group_key, (running_count - col("count")).alias("earlier")
    ).filter("earlier > 0")
    local_rank = row_number().over(Window.partitionBy("share").orderBy("serial"))
    duplicate_rank = coalesce("earlier", lit(0)) + local_rank
    shuffle_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "piece", duplicate_rank), 64 - _HASH_BITS
    )
    joined = pieces.select("*", group_key).join(
        group_offsets.hint("merge"), "share", "left"
    )
    return stage(
        joined.select(
            "serial", "length", "doc_id", "piece", shuffle_hash.alias("draw")
        ),
        "draws",
    )


def _number_by_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Number the pieces of each length from 0, ordered by shuffle hash.

    Frequent lengths are split into several buckets to avoid skew. Each bucket is a contiguous hash
    range, so the bucket count does not affect the numbering.
    """
    target_size = (
        sum(histogram.values()) // (4 * get_full_parallelism(pieces.sparkSession)) + 1
    )
    buckets_per_length = [
        (length, count // target_size + 1) for length, count in histogram.items()
    ]
    bucket_lookup = create_local_dataframe(
        pieces.sparkSession, buckets_per_length, "length long, lanes long"
    )
    bucket = shiftright(col("draw") * col("lanes"), _HASH_BITS)
    bucketed = pieces.join(broadcast(bucket_lookup), "length").withColumn(
        "lane", bucket
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = bucketed.groupBy("length", "lane").count()
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (running_count - col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "draw", "doc_id", "piece"
    )
    number = col("before") + row_number().over(bucket_window) - 1
    joined = bucketed.join(prepare_lookup_table(bucket_offsets), ["length", "lane"])
    return joined.select("serial", "length", number.alias("number"))
