"""Encode a corpus as lanes: batches of whole documents with similar token totals, one per row.

A token is either a word delimited by ASCII whitespace, with A to Z lowercased, or an
end-of-document marker. Each lane dictionary-encodes its tokens, reserving code 0 for the marker,
and stores a 64-bit fingerprint of each distinct token.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, uuid

from tillwise.llm.blocks import (
    BLOCK_BYTES,
    GOLDEN_GAMMA,
    find_words,
    hash_spans,
    in_range,
    to_utf8_buffer,
    iter_text_blocks,
)
from tillwise.llm.packets import (
    pack_fixed,
    pack_byte_planes,
    unpack_fixed,
    unpack_byte_planes,
)
from tillwise.llm.staging import use_small_batches, stage

Batches = Iterator[pa.RecordBatch]

END = 0
LANE_TOKENS = 1 << 20
# The key of the empty n-gram.
EMPTY = np.uint64(0)

_END_FINGERPRINT = np.uint64(int.from_bytes(b"the end."))
_LANE_SCHEMA = "n_tokens long, doc_ids array<long>, words binary, codes binary"


class Lane(NamedTuple):
    """Dictionary-encoded tokens: ``codes`` indexes into the distinct fingerprints in ``words``."""

    words: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> Lane:
        return cls(
            unpack_fixed(row["words"], np.uint64), unpack_byte_planes(row["codes"])
        )

    def ngram_keys(self, order: int) -> np.ndarray:
        """Return an array whose row n - 1 holds the hash key of the n-gram ending at each token.

        An end-of-document marker also marks the start of the next document, so an n-gram may begin
        with it. N-grams that would extend further back get the key `EMPTY`.
        """
        keys = np.empty((order, len(self.codes)), np.uint64)
        keys[0] = self.words.take(self.codes)
        invalid_positions = np.empty(0, np.int64)
        doc_starts = np.append(0, np.flatnonzero(self.codes[:-1] == END) + 1)
        for row in range(1, order):
            keys[row, 0], keys[row, 1:] = keys[row - 1, -1], keys[row - 1, :-1]
            keys[row] *= GOLDEN_GAMMA
            keys[row] += keys[0]
            keys[row, invalid_positions] = EMPTY
            invalid_positions = np.append(
                doc_starts, (invalid_positions + 1) % len(self.codes)
            )
        return keys


def encode_corpus(documents: DataFrame, lane_tokens: int = LANE_TOKENS) -> DataFrame:
    """Encode ``doc_id`` and ``text`` into a staged table of lanes; other columns are ignored.

    Each input row is a separate document regardless of its id, and null text is treated as empty.
    Documents are never split, so a lane can exceed ``lane_tokens``. Each lane gets a UUID, so the
    results of separate calls can be unioned.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    lanes = texts.mapInArrow(
        partial(_build_lanes, lane_tokens=lane_tokens), _LANE_SCHEMA
    )
    with use_small_batches(documents.sparkSession):
        return stage(lanes.withColumn("lane", uuid()), "lanes")


def _build_lanes(batches: Batches, lane_tokens: int) -> Batches:
    doc_ids, tokens, token_count = [], [], 0
    for block in iter_text_blocks(batches, min(lane_tokens, BLOCK_BYTES)):
        doc_ids.append(pa.concat_arrays([block["doc_id"]]))
        tokens.append(_fingerprint_tokens(block["text"]))
        token_count += len(tokens[-1])
        if token_count >= lane_tokens:
            yield _build_lane_row(doc_ids, tokens)
            doc_ids, tokens, token_count = [], [], 0
    if token_count:
        yield _build_lane_row(doc_ids, tokens)


def _fingerprint_tokens(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(texts)
    lowercased = data + in_range(data, "A", "Z") * np.uint8(ord("a") - ord("A"))
    starts, ends = find_words(lowercased, offsets)
    fingerprints = hash_spans(lowercased, starts, ends)
    fingerprints[(fingerprints == EMPTY) | (fingerprints == _END_FINGERPRINT)] = (
        GOLDEN_GAMMA
    )
    return np.insert(
        fingerprints, np.searchsorted(starts, offsets[1:]), _END_FINGERPRINT
    )


def _build_lane_row(
    doc_ids: list[pa.Array], tokens: list[np.ndarray]
) -> pa.RecordBatch:
    """Dictionary-encode one lane, giving frequent words the lowest codes for better compression."""
    encoded = pa.array(np.concatenate(tokens)).dictionary_encode()
    words = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    sort_order = np.lexsort((-np.bincount(codes), words != _END_FINGERPRINT))
    ids = pa.concat_arrays(doc_ids)
    return pa.record_batch(
        {
            "n_tokens": [len(codes)],
            "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "words": pack_fixed(words[sort_order], [0, len(words)]),
            "codes": pack_byte_planes(np.argsort(sort_order).take(codes)),
        }
    )
