"""Align the tokens that two tokenizers, A and B, produce for the same text.

Token boundaries common to both tokenizers split a text into groups of A tokens and B tokens that
cover the same bytes. Both tokenizers have a boundary at the end of every word, so words are
deduplicated across many texts, encoded and aligned once, and then reassembled into documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.llm.blocks import (
    binary_array,
    sizes_to_offsets,
    to_utf8_buffer,
    run_offsets,
    iter_text_blocks,
)
from tillwise.llm.byte_tokenizers import ID_TYPE, ByteTokenizer, follows_visible_char
from tillwise.llm.galloping import intersect_sorted_lists
from tillwise.llm.packets import pack_fixed, pack_varint, unpack_fixed, unpack_varint
from tillwise.llm.staging import use_small_batches, stage

Batches = Iterator[pa.RecordBatch]

COUNT_COLUMNS = ("n_a", "n_b", "n_groups")
PACKED_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")

_ALIGNED_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in ("doc_id", *COUNT_COLUMNS)),
        *(f"{name} binary" for name in PACKED_COLUMNS),
    ]
)
# Bytes of text buffered per word dictionary, and number of words processed per slice.
_SHARED_BYTES = 64 << 20
_SLICE_WORDS = 1 << 16
_SLICE_TOKENS = 1 << 17


class AlignmentGroups(NamedTuple):
    """Token ids, tokens per group, and groups per document for a batch of documents."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    per_document: np.ndarray


class _Words(NamedTuple):
    doc_ids: pa.Array
    words: pa.Array
    per_document: np.ndarray


def align_tokens(documents: DataFrame, a: ByteTokenizer, b: ByteTokenizer) -> DataFrame:
    """Return a staged table of ``doc_id``, `COUNT_COLUMNS` and `PACKED_COLUMNS` per document.

    Each text is prefixed with a space and tokenized without truncation. ``a_ids`` and ``b_ids``
    hold little-endian uint32 values, and the size columns give the number of ids in each group;
    use `list_groups` to unpack them. A text has no tokens if it is null, empty, or does not
    round-trip byte for byte through both tokenizers. Each row is a separate document, regardless
    of its id. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    # Workers cache broadcast values across tasks, so each vocabulary is built once per worker.
    vocab_broadcast = spark.sparkContext.broadcast(
        [(tok.model, tok.spellings) for tok in (a, b)]
    )
    encoders = a.encode, b.encode

    def align_partition(batches: Batches) -> Batches:
        tokenizers = [
            ByteTokenizer(*args, encode)
            for args, encode in zip(vocab_broadcast.value, encoders)
        ]
        buffer, buffered_bytes = [], 0
        for block in map(_split_words, iter_text_blocks(batches)):
            buffer.append(block)
            buffered_bytes += sum(field.nbytes for field in block)
            if buffered_bytes >= _SHARED_BYTES:
                yield from _align_blocks(tokenizers, buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from _align_blocks(tokenizers, buffer)

    texts = documents.select(col("doc_id").cast("long"), "text")
    with use_small_batches(spark):
        return stage(texts.mapInArrow(align_partition, _ALIGNED_SCHEMA), "alignments")


def list_groups(aligned: DataFrame) -> DataFrame:
    """Unpack each document into an ordered ``groups`` array of ``a`` and ``b`` token ids."""

    def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes).astype(np.int32), values
        )

    def unpack_groups(batches: Batches) -> Batches:
        for rows, groups in read_groups(batches):
            a = to_list_array(groups.a_ids.astype(np.int32), groups.a_sizes)
            b = to_list_array(groups.b_ids.astype(np.int32), groups.b_sizes)
            group_lists = to_list_array(
                pa.StructArray.from_arrays([a, b], ["a", "b"]), groups.per_document
            )
            yield pa.record_batch({"doc_id": rows["doc_id"], "groups": group_lists})

    schema = "doc_id long, groups array<struct<a: array<int>, b: array<int>>>"
    return aligned.mapInArrow(unpack_groups, schema)


def read_groups(batches: Batches) -> Iterator[tuple[pa.RecordBatch, AlignmentGroups]]:
    """Yield bounded slices of `align_tokens` output with their unpacked groups. Runs in a task."""
    for batch in batches:
        for start, end in pairwise(
            _compute_slice_bounds(batch["n_a"].to_numpy(), _SLICE_TOKENS)
        ):
            rows = batch.slice(start, end - start)
            ids = (unpack_fixed(rows[name], ID_TYPE) for name in PACKED_COLUMNS[:2])
            sizes = (unpack_varint(rows[name]) for name in PACKED_COLUMNS[2:])
            yield rows, AlignmentGroups(*ids, *sizes, rows["n_groups"].to_numpy())


def _compute_slice_bounds(sizes: np.ndarray, limit: int) -> np.ndarray:
    return run_offsets(sizes_to_offsets(sizes + 1)[:-1] // limit)


def _split_words(block: pa.RecordBatch) -> _Words:
    """Split texts into words. Document ids are copied, as a slice would keep its batch in memory."""
    data, bounds = to_utf8_buffer(block["text"])
    has_text = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][has_text], ord(" "))
    bounds = bounds + sizes_to_offsets(has_text)
    is_word_start = np.append(data == ord(" "), False)
    is_word_start[is_word_start] = follows_visible_char(
        data, np.flatnonzero(is_word_start)
    )
    # Keep a trailing space with the last word; on its own it would be treated as an empty text.
    is_word_start[bounds[1:][has_text] - 1] = False
    is_word_start[bounds] = True
    starts = np.flatnonzero(is_word_start)
    words_per_document = np.diff(np.searchsorted(starts, bounds))
    return _Words(
        pa.concat_arrays([block["doc_id"]]),
        binary_array(data, starts),
        words_per_document,
    )


def _align_blocks(tokenizers: Sequence[ByteTokenizer], blocks: list[_Words]) -> Batches:
    encoded = pa.chunked_array([block.words for block in blocks]).dictionary_encode()
    encoded = encoded.combine_chunks()
    distinct_words = encoded.dictionary
    word_idx = encoded.indices.to_numpy()
    slices = (
        distinct_words[i : i + _SLICE_WORDS]
        for i in range(0, len(distinct_words) + 1, _SLICE_WORDS)
    )
    aligned_words = pa.concat_batches(
        [_align_words(tokenizers, words) for words in slices]
    )
    idx_by_block = np.split(word_idx, np.cumsum([len(block.words) for block in blocks]))
    return (
        _assemble_documents(aligned_words, idx, block)
        for idx, block in zip(idx_by_block, blocks)
    )


def _align_words(
    tokenizers: Sequence[ByteTokenizer], words: pa.Array
) -> pa.RecordBatch:
    """Return `PACKED_COLUMNS` and the group count per word (0 if the word does not round-trip)."""
    a, b = (tokenizer.encode_words(words) for tokenizer in tokenizers)
    common_ends = intersect_sorted_lists(a.ends, a.bounds, b.ends, b.bounds)
    group_bounds = np.searchsorted(common_ends[0], a.bounds)
    n_groups = np.diff(group_bounds)
    columns = {"n_groups": n_groups}
    for side, tokens, last_idx in zip("ab", (a, b), common_ends):
        # A group runs from the token after the previous common end (or the word start) to its own end.
        first_idx = np.maximum(
            np.append(0, last_idx + 1)[:-1], np.repeat(tokens.bounds[:-1], n_groups)
        )
        columns[f"{side}_ids"] = pack_fixed(tokens.ids, tokens.bounds)
        columns[f"{side}_sizes"] = pack_varint(last_idx + 1 - first_idx, group_bounds)
    return pa.record_batch(columns)


def _assemble_documents(
    aligned_words: pa.RecordBatch, word_idx: np.ndarray, block: _Words
) -> pa.RecordBatch:
    """Concatenate the packed word alignments of each document."""

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[sizes_to_offsets(block.per_document)])

    n_groups = aligned_words["n_groups"].to_numpy()[word_idx]
    is_lossless = sum_per_document(n_groups == 0) == 0
    valid_word_idx = word_idx[np.repeat(is_lossless, block.per_document)]
    packed = {}
    for name in PACKED_COLUMNS:
        data, offsets = to_utf8_buffer(aligned_words[name].take(valid_word_idx))
        packed[name] = binary_array(
            data, offsets[sizes_to_offsets(block.per_document * is_lossless)]
        )
    n_a, n_b = (
        pc.binary_length(packed[name]).to_numpy().astype(np.int64) // ID_TYPE.itemsize
        for name in PACKED_COLUMNS[:2]
    )
    counts = dict(
        zip(COUNT_COLUMNS, (n_a, n_b, sum_per_document(n_groups) * is_lossless))
    )
    return pa.record_batch({"doc_id": block.doc_ids} | counts | packed)
