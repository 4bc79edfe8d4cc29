"""Exact substring deduplication using a bucketed suffix array.

1. Bucket each suffix by its anchor q-gram. Adjacent suffixes usually share an anchor and are
   shuffled as one run. Most buckets contain a single run and are pruned without fetching any text.
2. Fetch the bytes of the remaining runs. Identical runs are deduplicated before and during the
   shuffle, keeping the earliest, so a passage costs the same however often it is repeated.
3. Refine the buckets into suffix arrays and emit the earliest suffix of each final bucket. A bucket
   too large for one task is first split by rehashing each suffix on its full sort depth.
4. Every suffix from step 2 that was not emitted starts a duplicate, and its bytes are removed.

Hashes are only used to partition suffixes. String equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tillwise.llm.blocks import (
    binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    to_utf8_buffer,
    run_offsets,
    concat_ranges,
    iter_text_blocks,
    iter_group_aligned_batches,
)
from tillwise.llm.staging import stage
from tillwise.llm.suffix_buckets import find_anchor_runs, sort_suffixes
from tillwise.workspace import prepare_lookup_table, get_full_parallelism

Batches = Iterator[pa.RecordBatch]

# ``version`` is a checksum of the text, used to distinguish rows that share an id.
_TEXT_KEY = ["doc_id", "version"]
_POSITION_KEY = [*_TEXT_KEY, "start"]
_RANGE_SCHEMA = "doc_id long, version int, start int, suffixes int"
_SEGMENT_SCHEMA = "doc_id long, version int, start int, anchor long, bytes binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_CACHE_BYTES = 1 << 17
_MIN_SKEW_THRESHOLD = 1024


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 100, max_bucket_runs: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Occurrences are ordered by document id, then by offset. Substrings are matched against the
    original input and never span documents. Each output row has ``doc_id``, ``n_bytes``, the
    maximal ``removed`` byte ranges (end exclusive) and the ``kept`` bytes. A range boundary can
    fall inside a UTF-8 character.

    Null text is treated as empty. Identical rows get the same result; different texts with the same
    id are ordered by checksum. Rows with a null id are excluded from matching and kept intact.
    Other columns are ignored. Texts are never truncated, and empty input returns no rows.

    ``max_bucket_runs`` limits per-task memory and does not affect the result.
    ``documents`` is scanned three times and should be materialized.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = documents.select(
        col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    )
    runs = stage(_find_runs_with_shared_anchors(texts, min_bytes), "runs")

    runs_by_text = runs.groupBy(_TEXT_KEY).agg(
        collect_set(struct("start", "suffixes", "anchor")).alias("runs")
    )
    extract = partial(_extract_segments, depth=min_bytes)
    segments = texts.join(runs_by_text.hint("merge"), _TEXT_KEY).mapInArrow(
        extract, _SEGMENT_SCHEMA
    )
    distinct_segments = stage(
        _deduplicate_segments(stage(segments, "segments")), "distinct-segments"
    )
    first_occurrences = (
        _split_skewed_buckets(distinct_segments, min_bytes, max_bucket_runs)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_find_first_occurrences, depth=min_bytes), _RANGE_SCHEMA)
    )

    signed_runs = runs.drop("anchor").withColumn("sign", lit(1))
    signed_runs = signed_runs.unionByName(
        stage(first_occurrences, "firsts").withColumn("sign", lit(-1))
    )
    signed_runs_by_text = signed_runs.groupBy(_TEXT_KEY).agg(
        collect_set(struct("start", "suffixes", "sign")).alias("runs")
    )
    texts_with_runs = texts.join(signed_runs_by_text.hint("merge"), _TEXT_KEY, "left")
    return texts_with_runs.mapInArrow(
        partial(_remove_repeated_spans, depth=min_bytes), _RESULT_SCHEMA
    )


def _find_runs_with_shared_anchors(texts: DataFrame, depth: int) -> DataFrame:
    """Return the runs whose anchor occurs more than once in the corpus.

    ``copy`` numbers each anchor's runs within a batch, and is 0 if the anchor is unique there.
    Only the first run is compared across batches, so frequent anchors do not skew the window.
    """
    runs = texts.filter(col("doc_id").isNotNull()).mapInArrow(
        partial(_extract_runs, depth=depth), f"{_RANGE_SCHEMA}, anchor long, copy int"
    )
    anchor_window = Window.partitionBy("anchor", greatest("copy", lit(1)))
    is_shared = (col("copy") > 0) | (count("*").over(anchor_window) > 1)
    return runs.withColumn("shared", is_shared).filter("shared").drop("shared", "copy")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = segments.groupBy("anchor", "bytes").agg(
        F.min(struct(*_POSITION_KEY)).alias("place")
    )
    return earliest.select("place.*", "anchor", "bytes")


def _split_skewed_buckets(segments: DataFrame, depth: int, max_runs: int) -> DataFrame:
    """Split buckets that exceed the per-task memory limit or average load into single suffixes."""
    avg_runs_per_task = segments.count() // get_full_parallelism(segments.sparkSession)
    threshold = min(max_runs, max(avg_runs_per_task, _MIN_SKEW_THRESHOLD))
    skewed_anchors = prepare_lookup_table(
        segments.groupBy("anchor").count().filter(col("count") > threshold)
    )
    offsets = explode(sequence(lit(0), length("bytes") - depth))
    prefix = substring("bytes", col("offset") + 1, depth)
    single_suffixes = (
        segments.join(skewed_anchors, "anchor", "left_semi")
        .withColumn("offset", offsets)
        .select(
            *_TEXT_KEY,
            (col("start") + col("offset")).alias("start"),
            xxhash64(prefix).alias("anchor"),
            prefix.alias("bytes"),
        )
    )
    unskewed_segments = segments.join(skewed_anchors, "anchor", "left_anti")
    return unskewed_segments.unionByName(_deduplicate_segments(single_suffixes))


def _build_position_columns(
    batch: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray
) -> dict:
    return {name: batch[name].take(row_idx) for name in _TEXT_KEY} | {
        "start": starts.astype(np.int32)
    }


def _flatten_runs(block: pa.RecordBatch) -> list[np.ndarray]:
    """Flatten the ``runs`` column into parent row indices followed by one array per struct field."""
    sizes = pc.list_value_length(block["runs"]).fill_null(0).to_numpy()
    return [
        sizes_to_segment_ids(sizes),
        *(field.to_numpy() for field in block["runs"].flatten().flatten()),
    ]


def _extract_runs(batches: Batches, depth: int) -> Batches:
    for batch in filter(len, batches):
        parts, periodic = [], []
        for block in iter_text_blocks([batch], _CACHE_BYTES):
            runs = find_anchor_runs(*to_utf8_buffer(block["text"]), depth)
            fields = {
                "suffixes": runs.suffixes.astype(np.int32),
                "anchor": runs.anchor.view("i8"),
            }
            parts.append(
                pa.record_batch(
                    _build_position_columns(block, runs.text, runs.start) | fields
                )
            )
            periodic.append(runs.periodic)
        rows = pa.concat_batches(parts)
        anchors = rows["anchor"].to_numpy()
        order = np.argsort(anchors)
        sizes = np.diff(run_offsets(anchors[order]))
        copy_idx = np.empty(len(rows), np.int32)
        copy_idx[order] = concat_ranges((sizes > 1).astype(int), sizes)
        yield rows.append_column(
            "copy", pa.array(np.maximum(copy_idx, np.concatenate(periodic)))
        )


def _extract_segments(batches: Batches, depth: int) -> Batches:
    for block in iter_text_blocks(batches):
        data, bounds = to_utf8_buffer(block["text"])
        row_idx, starts, suffix_counts, anchors = _flatten_runs(block)
        sizes = suffix_counts + depth - 1
        segments = binary_array(
            data[concat_ranges(bounds[row_idx] + starts, sizes)],
            sizes_to_offsets(sizes),
        )
        yield pa.record_batch(
            _build_position_columns(block, row_idx, starts)
            | {"anchor": anchors, "bytes": segments}
        )


def _find_first_occurrences(batches: Batches, depth: int) -> Batches:
    """Yield the ranges of suffixes that are the first occurrence of their ``depth``-byte prefix."""
    for batch in iter_group_aligned_batches(batches, "anchor", _CACHE_BYTES):
        rows = batch.sort_by([(name, "ascending") for name in _POSITION_KEY])
        data, bounds = to_utf8_buffer(rows["bytes"])
        _, pointers = sort_suffixes(data, depth)
        suffixes = concat_ranges(bounds[:-1], np.diff(bounds) - depth + 1)
        earliest = np.full(len(data), len(data))
        np.minimum.at(earliest, pointers[suffixes], suffixes)
        first_positions = suffixes[earliest[pointers[suffixes]] == suffixes]

        segment_ids = np.searchsorted(bounds, first_positions, "right") - 1
        range_bounds = run_offsets(
            first_positions + segment_ids - np.arange(len(first_positions))
        )
        row_idx = segment_ids[range_bounds[:-1]]
        starts = (
            rows["start"].to_numpy()[row_idx]
            + first_positions[range_bounds[:-1]]
            - bounds[row_idx]
        )
        sizes = np.diff(range_bounds).astype(np.int32)
        yield pa.record_batch(
            _build_position_columns(rows, row_idx, starts) | {"suffixes": sizes}
        )


def _remove_repeated_spans(batches: Batches, depth: int) -> Batches:
    for block in iter_text_blocks(batches):
        data, bounds = to_utf8_buffer(block["text"])
        starts, ends = _find_covered_spans(block, bounds, depth)
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        span_bounds = np.searchsorted(starts, bounds)
        doc_starts = np.repeat(bounds[:-1], np.diff(span_bounds))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": pa.ListArray.from_arrays(
                    span_bounds.astype(np.int32), spans
                ),
                "kept": binary_array(
                    data[keep_mask],
                    bounds - sizes_to_offsets(ends - starts)[span_bounds],
                ),
            }
        )


def _find_covered_spans(
    block: pa.RecordBatch, bounds: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal byte spans covered by duplicate suffixes (those with a positive net sign)."""
    row_idx, starts, suffix_counts, signs = _flatten_runs(block)
    endpoints = np.concatenate(
        [bounds[row_idx] + starts, bounds[row_idx] + starts + suffix_counts]
    )
    order = np.argsort(endpoints)
    endpoints = endpoints[order]
    coverage = np.cumsum(np.concatenate([signs, -signs])[order])
    duplicate_idx = np.flatnonzero(
        (coverage[:-1] > 0) & (endpoints[1:] > endpoints[:-1])
    )
    starts = endpoints[duplicate_idx]
    ends = endpoints[duplicate_idx + 1] + depth - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | np.isin(starts[1:], bounds)
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
