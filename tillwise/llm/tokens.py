"""Tokenize documents and split the token ids into pieces that each fit a training sequence."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillwise.llm.blocks import (
    binary_array,
    sizes_to_offsets,
    find_words,
    in_range,
    is_ascii_whitespace,
    sizes_to_segment_ids,
    to_utf8_buffer,
    concat_ranges,
    iter_text_blocks,
)

Batches = Iterator[pa.RecordBatch]
Encoded = tuple[np.ndarray, np.ndarray]
# Document ids, their concatenated token ids, and the document offsets into those token ids.
EncodedBlock = tuple[pa.Array, np.ndarray, np.ndarray]

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_ID_TYPE = np.dtype("<u4")

_VOCABULARY_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = "~"
# Latin, Greek and Cyrillic. Unicode composition never combines two of these letters.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


class _Words(NamedTuple):
    """The dictionary-encoded words of a text block, with document offsets in ``bounds``."""

    doc_ids: pa.Array
    words: pa.DictionaryArray
    bounds: np.ndarray


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most ``max_tokens`` tokens.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and
    ``token_ids`` (packed little-endian uint32). ``eos_id`` is appended to every document, so a null
    or empty text produces one single-token piece. Only documents longer than ``max_tokens`` are
    split. Each input row is a separate document regardless of its id; other columns are ignored.

    ``tokenizer_file`` is read once, on the driver. ``by_word`` deduplicates words across texts
    before encoding, which is several times faster. It produces the same ids for tokenizers that
    drop whitespace, normalise each letter independently, never split a run of letters and never
    merge one with a following full stop or comma.
    """
    # Workers cache broadcast values across tasks, so each builds the vocabulary only once.
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        _load_tokenizer(tokenizer_file)
    )
    encode = _encode_by_word if by_word else _encode_whole_texts

    def tokenize_partition(batches: Batches) -> Batches:
        for doc_ids, ids, offsets in encode(
            tokenizer_broadcast.value, iter_text_blocks(batches)
        ):
            yield _split_into_pieces(
                doc_ids,
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                max_tokens,
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )


def _load_tokenizer(tokenizer_file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_sizes // max_tokens)
    doc_indices = sizes_to_segment_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(
        doc_sizes[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "token_ids": binary_array(
                ids, sizes_to_offsets(lengths) * _ID_TYPE.itemsize
            ),
        }
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> Encoded:
    """Return the concatenated token ids of all texts and the token count of each text."""
    encodings = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    sizes = np.fromiter(map(len, encodings), np.int64)
    return np.fromiter(chain.from_iterable(encodings), _ID_TYPE, sizes.sum()), sizes


def _encode_whole_texts(
    tokenizer: Tokenizer, blocks: Batches
) -> Iterator[EncodedBlock]:
    for block in blocks:
        ids, sizes = _encode(tokenizer, block["text"].fill_null("").to_pylist())
        yield block["doc_id"], ids, sizes_to_offsets(sizes)


def _encode_by_word(tokenizer: Tokenizer, blocks: Batches) -> Iterator[EncodedBlock]:
    """Encode blocks word by word, buffering them so that they share one vocabulary.

    The buffer holds dictionary-encoded words rather than the original texts.
    """
    buffered_blocks, buffered_bytes = [], 0
    for block in map(_split_words, blocks):
        buffered_blocks.append(block)
        buffered_bytes += (
            block.doc_ids.nbytes + block.words.nbytes + block.bounds.nbytes
        )
        if buffered_bytes >= _VOCABULARY_BYTES:
            yield from _encode_buffered_blocks(tokenizer, buffered_blocks)
            buffered_blocks, buffered_bytes = [], 0
    if buffered_blocks:
        yield from _encode_buffered_blocks(tokenizer, buffered_blocks)


def _encode_buffered_blocks(
    tokenizer: Tokenizer, blocks: list[_Words]
) -> Iterator[EncodedBlock]:
    dictionaries = [block.words.dictionary for block in blocks]
    vocabulary = pa.concat_arrays(dictionaries).dictionary_encode()
    ids, starts, sizes = _encode_distinct_words(
        tokenizer, vocabulary.dictionary.cast(pa.string())
    )
    index_maps = np.split(
        vocabulary.indices.to_numpy(), np.cumsum(list(map(len, dictionaries)))
    )
    for (doc_ids, words, offsets), index_map in zip(blocks, index_maps):
        codes = words.indices.to_numpy()
        word_starts = starts[index_map][codes]
        word_sizes = sizes[index_map][codes]
        yield doc_ids, ids[concat_ranges(word_starts, word_sizes)], sizes_to_offsets(
            word_sizes
        )[offsets]


def _split_words(block: pa.RecordBatch) -> _Words:
    """Split texts into words, separating full stops and commas that follow a lowercase letter.

    Document ids are copied because a slice would keep the whole batch in memory.
    """
    data, offsets = to_utf8_buffer(block["text"])
    precedes_punctuation = in_range(data[:-1], "a", "z") & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    starts, ends = find_words(
        data, np.concatenate([offsets, np.flatnonzero(precedes_punctuation) + 1])
    )
    words = binary_array(
        data[~is_ascii_whitespace(data)], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return _Words(
        pa.concat_arrays([block["doc_id"]]), words, np.searchsorted(starts, offsets)
    )


def _encode_distinct_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids, plus the start offset and token count of each word.

    Normalisation and pre-tokenization dominate a tokenizer's run time. Purely alphabetic words skip
    both steps: they are mapped through a translation table and passed directly to the model.
    """
    normalisation_map = _build_letter_normalisation_map(tokenizer)
    is_mixed = (
        pc.binary_length(pc.utf8_ltrim(words, "".join(normalisation_map))).to_numpy()
        > 0
    )
    table = str.maketrans(normalisation_map)
    encoded_batches = [
        _encode(tokenizer, []),
        *(
            _encode_alphabetic_words(tokenizer, batch, table)
            for batch in _batch_words(words.filter(~is_mixed))
        ),
        *(
            _encode_mixed_words(tokenizer, batch)
            for batch in _batch_words(words.filter(is_mixed))
        ),
    ]
    ids, sizes = map(np.concatenate, zip(*encoded_batches))
    inverse_order = np.argsort(np.argsort(is_mixed, kind="stable"), kind="stable")
    return ids, sizes_to_offsets(sizes)[inverse_order], sizes[inverse_order]


def _build_letter_normalisation_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter that the tokenizer keeps within a word to the form its model receives."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(token.content.isalpha() for token in added_tokens)
    ):
        return {}
    normalisation_map = {}
    for letter in _LETTERS:
        pre_tokens = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(f"a{letter}a")
        )
        if len(pre_tokens) == 1 and (match := re.fullmatch("a(.+)a", pre_tokens[0][0])):
            normalisation_map[letter] = match[1]
    return normalisation_map


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield words[start : start + _WORDS_PER_CALL].to_numpy(
            zero_copy_only=False
        ).tolist()


def _encode_alphabetic_words(
    tokenizer: Tokenizer, words: list[str], table: dict[int, str]
) -> Encoded:
    model = tokenizer.model
    tokens = [model.tokenize(word.translate(table)) for word in words]
    ids = np.array(
        [token.id for word_tokens in tokens for token in word_tokens], _ID_TYPE
    )
    return ids, np.fromiter(map(len, tokens), np.int64)


def _encode_mixed_words(tokenizer: Tokenizer, words: list[str]) -> Encoded:
    """Like `_encode`, but encode the words as one joined string and split the ids on a separator.

    Falls back to encoding each word separately if the separator's id also occurs within a word.
    """
    separator_ids, _ = _encode(tokenizer, [_SEPARATOR])
    ids, _ = _encode(tokenizer, [f" {_SEPARATOR} ".join([*words, ""])])
    ends = np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else ()
    if len(ends) != len(words):
        return _encode(tokenizer, words)
    return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
