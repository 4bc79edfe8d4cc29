"""Token id co-occurrence between two vocabularies, computed from `token_alignment` groups.

A link connects an A token occurrence to a B token occurrence in the same group. Links outnumber
tokens, so tasks pre-aggregate them by id pair instead of materializing them as rows. Repeated ids
within a group are merged first, so cost depends on a group's distinct ids, not its token count.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    when,
)

from tillwise.llm.blocks import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    to_utf8_buffer,
    run_offsets,
    concat_ranges,
)
from tillwise.llm.staging import use_small_batches, stage
from tillwise.llm.token_alignment import (
    COUNT_COLUMNS,
    Batches,
    AlignmentGroups,
    read_groups,
)

# At 17 bytes per pair, the broadcast lookup table takes at most 26 MB per task.
MAX_BROADCAST_PAIRS = 1_500_000

# Two token ids and a document's index within its slice are packed into one 63-bit integer.
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1
_MAX_BUFFERED_PAIRS = 1 << 21
_SEPARATORS = (",", "|", ";")
_PARTIAL_SUMMARY_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups_sha256 string, rare array<struct<pair: long, links: long>>"
)


class _Links(NamedTuple):
    """Packed id pairs, the link count of each, and per-document offsets (``bounds``)."""

    pairs: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def count_links(aligned: DataFrame) -> DataFrame:
    """Return a staged table of ``a_id``, ``b_id``, ``documents`` and ``is_best``.

    ``documents`` is the pair's document frequency. ``is_best`` flags the most frequent pair for
    each A id, including ties. Duplicate rows count as separate documents. Input with no tokens
    returns no rows.
    """
    totals = (
        aligned.mapInArrow(_count_documents_per_pair, "pair long, documents long")
        .groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .select(
            shiftright("pair", _ID_BITS).cast("int").alias("a_id"),
            col("pair").bitwiseAND(_ID_MASK).cast("int").alias("b_id"),
            "documents",
        )
    )
    # Each window partition is bounded by B's vocabulary size, however frequent the A id is.
    max_doc_freq = F.max("documents").over(Window.partitionBy("a_id"))
    with use_small_batches(aligned.sparkSession):
        return stage(
            totals.withColumn("is_best", col("documents") == max_doc_freq),
            "link-counts",
        )


def summarise_links(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return counts, link frequency statistics and a group digest for each row of ``aligned``.

    ``n_best`` is how many of the ``n_links`` have an ``is_best`` pair, and ``count_sum`` sums the
    document frequency of every link's pair; pairs missing from ``counts`` contribute zero.
    ``groups_sha256`` hashes the groups serialized as ``a1,a2|b1;a3|b2,b3``, and is empty for a
    document with no tokens.

    Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast and looked up map-side.
    The remaining pairs go through a shuffle join, which is also exact and sees no hot keys.
    """
    spark = aligned.sparkSession
    pair_key = shiftleft(col("a_id").cast("long"), _ID_BITS) + col("b_id")
    pair_counts = counts.select(pair_key.alias("pair"), "documents", "is_best")
    frequent = spark.sparkContext.broadcast(
        _collect_frequent_pairs(pair_counts, max_broadcast_pairs)
    )
    partial_sums = aligned.mapInArrow(
        partial(_summarise_frequent_links, frequent), _PARTIAL_SUMMARY_SCHEMA
    )
    with use_small_batches(spark):
        staged_sums = stage(
            partial_sums.withColumn("row", monotonically_increasing_id()), "link-sums"
        )

    rare_sums = (
        staged_sums.select("row", inline("rare"))
        .join(pair_counts.hint("merge"), "pair")
        .groupBy("row")
        .agg(
            F.sum(when(col("is_best"), col("links"))).alias("rare_n_best"),
            F.sum(col("links") * col("documents")).alias("rare_count_sum"),
        )
    )
    totals = (
        (col(name) + coalesce(f"rare_{name}", lit(0))).alias(name)
        for name in ("n_best", "count_sum")
    )
    joined = staged_sums.join(rare_sums.hint("merge"), "row", "left")
    return joined.select("doc_id", *COUNT_COLUMNS, "n_links", *totals, "groups_sha256")


def _collect_frequent_pairs(pair_counts: DataFrame, limit: int) -> list[np.ndarray]:
    """Collect the most frequent pairs to the driver, sorted by pair key.

    The document frequency threshold is the lowest power of two that keeps at most ``limit`` pairs.
    A sentinel with the maximum key and zero documents is appended.
    """
    freq_bucket = length(F.bin("documents"))
    histogram = sorted(pair_counts.groupBy(freq_bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    table = pair_counts.filter(freq_bucket.isin(top_buckets)).toArrow().sort_by("pair")
    sentinel = np.iinfo(np.int64).max, 0, False
    return [
        np.append(column.to_numpy(), value)
        for column, value in zip(table.columns, sentinel)
    ]


def _count_ids_per_group(
    ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group index, token id and occurrence count for each distinct id in each group."""
    if ids.max(initial=0) > _ID_MASK:
        raise ValueError(
            f"Links are counted for vocabularies of up to {_ID_MASK + 1:,} ids."
        )
    keys = np.sort(sizes_to_segment_ids(sizes) << _ID_BITS | ids)
    run_bounds = run_offsets(keys)
    distinct_keys = keys[run_bounds[:-1]]
    return distinct_keys >> _ID_BITS, distinct_keys & _ID_MASK, np.diff(run_bounds)


def _build_links(groups: AlignmentGroups) -> _Links:
    a_groups, a_ids, a_counts = _count_ids_per_group(groups.a_ids, groups.a_sizes)
    b_groups, b_ids, b_counts = _count_ids_per_group(groups.b_ids, groups.b_sizes)
    # Each A token links to the B tokens between its group's start and end offsets.
    b_bounds = run_offsets(b_groups)
    fanout = np.diff(b_bounds)[a_groups]
    b_idx = concat_ranges(b_bounds[a_groups], fanout)
    return _Links(
        np.repeat(a_ids << _ID_BITS, fanout) | b_ids[b_idx],
        np.repeat(a_counts, fanout) * b_counts[b_idx],
        sizes_to_offsets(fanout)[
            np.searchsorted(a_groups, sizes_to_offsets(groups.per_document))
        ],
    )


def _count_documents_per_pair(batches: Batches) -> Batches:
    def sum_by_pair(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_pair = pa.Table.from_batches(partial_counts).group_by(
            "pair", use_threads=False
        )
        totals = by_pair.aggregate([("documents", "sum")]).select(
            ["pair", "documents_sum"]
        )
        return totals.rename_columns(["pair", "documents"]).to_batches()

    buffer: list[pa.RecordBatch] = []
    for _, groups in read_groups(batches):
        links = _build_links(groups)
        pair_doc_keys = np.sort(
            links.pairs << _ID_BITS | sizes_to_segment_ids(np.diff(links.bounds))
        )
        pairs = pair_doc_keys[run_offsets(pair_doc_keys)[:-1]] >> _ID_BITS
        run_bounds = run_offsets(pairs)
        buffer.append(
            pa.record_batch(
                {"pair": pairs[run_bounds[:-1]], "documents": np.diff(run_bounds)}
            )
        )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_PAIRS:
            yield from sum_by_pair(buffer)
            buffer = []
    if buffer:
        yield from sum_by_pair(buffer)


def _summarise_frequent_links(frequent: Broadcast, batches: Batches) -> Batches:
    lookup_pairs, lookup_doc_freq, lookup_is_best = frequent.value
    serializer = _GroupSerializer()
    for rows, groups in read_groups(batches):
        pairs, weights, bounds = _build_links(groups)
        encoded = pa.array(pairs).dictionary_encode()
        distinct_pairs = encoded.dictionary.to_numpy()
        pair_idx = encoded.indices.to_numpy()
        lookup_idx = np.searchsorted(lookup_pairs, distinct_pairs)
        lookup_idx[lookup_pairs[lookup_idx] != distinct_pairs] = -1
        doc_freq = lookup_doc_freq[lookup_idx].take(pair_idx)
        is_best = lookup_is_best[lookup_idx].take(pair_idx)

        metrics = {
            "n_links": weights,
            "n_best": weights * is_best,
            "count_sum": weights * doc_freq,
        }
        rare_idx = np.flatnonzero(doc_freq == 0)
        rare_links = pa.StructArray.from_arrays(
            [pairs[rare_idx], weights[rare_idx]], ["pair", "links"]
        )
        rare_bounds = np.searchsorted(rare_idx, bounds).astype(np.int32)
        yield pa.record_batch(
            {name: rows[name] for name in ("doc_id", *COUNT_COLUMNS)}
            | {
                name: np.diff(sizes_to_offsets(values)[bounds])
                for name, values in metrics.items()
            }
            | {"groups_sha256": serializer.digests(groups)}
            | {"rare": pa.ListArray.from_arrays(rare_bounds, rare_links)}
        )


class _GroupSerializer:
    """Serializes and hashes groups using a lookup table of every (token id, separator) string."""

    def __init__(self) -> None:
        self._written = pa.array([], pa.string())

    def digests(self, groups: AlignmentGroups) -> pa.Array:
        a_ends = np.cumsum(groups.a_sizes)
        b_ends = np.cumsum(groups.b_sizes)
        b_starts = b_ends - groups.b_sizes
        lookup_idx = np.empty(len(groups.a_ids) + len(groups.b_ids), np.int32)
        lookup_idx[
            np.arange(len(groups.a_ids)) + np.repeat(b_starts, groups.a_sizes)
        ] = groups.a_ids
        lookup_idx[np.arange(len(groups.b_ids)) + np.repeat(a_ends, groups.b_sizes)] = (
            groups.b_ids
        )
        self._cover(int(lookup_idx.max(initial=0)))
        lookup_idx *= len(_SEPARATORS)
        lookup_idx[a_ends + b_starts - 1] += _SEPARATORS.index("|")
        lookup_idx[a_ends + b_ends - 1] += _SEPARATORS.index(";")

        text, offsets = to_utf8_buffer(self._written.take(lookup_idx))
        bounds = offsets[
            np.append(0, a_ends + b_ends)[sizes_to_offsets(groups.per_document)]
        ]
        digests = [
            hashlib.sha256(text[start : end - 1]).hexdigest() if end > start else ""
            for start, end in pairwise(bounds)
        ]
        return pa.array(digests, pa.string())

    def _cover(self, max_id: int) -> None:
        if max_id * len(_SEPARATORS) >= len(self._written):
            ids, separator_idx = np.indices((2 * max_id + 1, len(_SEPARATORS))).reshape(
                2, -1
            )
            parts = pa.array(ids).cast(pa.string()), pa.array(_SEPARATORS).take(
                separator_idx
            )
            self._written = pc.binary_join_element_wise(*parts, "")
