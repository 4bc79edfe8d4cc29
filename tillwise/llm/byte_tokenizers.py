"""A common interface over tokenizer libraries: token ids and the bytes each id represents.

The unit of encoding is a *word*: a space and everything up to the next space that follows a visible
character. Tokens never cross these boundaries, so a text can be tokenized word by word.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillwise.llm.blocks import (
    binary_array,
    sizes_to_offsets,
    to_utf8_buffer,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 32
# The last two UTF-8 bytes of each non-ASCII character currently or formerly classed as whitespace.
_WHITESPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace() or char == "\N{MONGOLIAN VOWEL SEPARATOR}"
]


class Tokens(NamedTuple):
    """Token ``ids``, their end byte offsets (``ends``) and per-word token offsets (``bounds``)."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class ByteTokenizer(NamedTuple):
    """A tokenizer ``model``, each token id's bytes, and an encoder for space-prefixed texts."""

    model: Any
    spellings: pa.Array
    encode: Callable[[Any, list[str]], list[list[int]]]

    def encode_words(self, words: pa.Array) -> Tokens:
        """Tokenize words. A word that does not round-trip exactly gets no tokens."""
        data, offsets = to_utf8_buffer(words)
        is_split = ~follows_visible_char(data, offsets)
        is_split[::_WORDS_PER_CALL] = is_split[-1] = True
        return self._encode_in_calls(data, offsets, np.flatnonzero(is_split))

    def _encode_in_calls(
        self, data: np.ndarray, offsets: np.ndarray, splits: np.ndarray
    ) -> Tokens:
        """Encode the words between splits as one text, then map tokens to words by byte length."""
        texts = binary_array(data, offsets[splits])
        encoded = self.encode(self.model, texts.cast(pa.string()).to_pylist())
        sizes = np.fromiter(map(len, encoded), np.int64)
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE, sizes.sum())
        decoded, token_offsets = to_utf8_buffer(self.spellings.take(ids))
        text_offsets = token_offsets[sizes_to_offsets(sizes)]
        is_exact = pc.equal(binary_array(decoded, text_offsets), texts).to_numpy(
            zero_copy_only=False
        )
        if (np.diff(splits)[~is_exact] > 1).any():
            retry_splits = concat_ranges(
                splits[:-1][~is_exact], np.diff(splits)[~is_exact]
            )
            return self._encode_in_calls(
                data, offsets, np.union1d(splits, retry_splits)
            )
        is_valid = np.repeat(is_exact, sizes)
        ends = (
            token_offsets[1:] + np.repeat((offsets[splits] - text_offsets)[:-1], sizes)
        )[is_valid]
        return Tokens(ids[is_valid], ends, np.searchsorted(ends, offsets, side="right"))


def follows_visible_char(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the offsets preceded by a character that is neither whitespace nor an ASCII control."""
    padded = np.pad(data, (2, 0))
    second_last = padded[offsets].astype(np.uint16)
    last = padded[offsets + 1]
    return (last > ord(" ")) & ~np.isin(
        second_last << 8 | last, _WHITESPACE_SUFFIXES, kind="table"
    )


def load_byte_level(path: str) -> ByteTokenizer:
    """Load a byte-level tokenizer from a ``tokenizers`` JSON file."""
    model = Tokenizer.from_file(path)
    pre_tokenizer = model.pre_tokenizer
    if model.normalizer or not (
        isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    ):
        raise ValueError(
            f"{path} is not a plain byte-level tokenizer that splits at spaces."
        )
    model.no_truncation()
    model.no_padding()
    # Printable bytes map to themselves; the rest map, in order, to code points starting at 256.
    remapped_bytes = sorted({*range(256)} - {*map(ord, ByteLevel.alphabet())})
    to_latin = dict(enumerate(remapped_bytes, start=256))
    vocab = map(model.id_to_token, range(model.get_vocab_size()))
    token_bytes = [
        token.translate(to_latin).encode("latin-1", "replace") for token in vocab
    ]
    return ByteTokenizer(model, pa.array(token_bytes, pa.binary()), _encode_byte_level)


def load_sentencepiece(path: str) -> ByteTokenizer:
    """Load a ``sentencepiece`` model that prepends a space to every text."""
    model = SentencePieceProcessor(model_file=path)

    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    token_bytes = list(map(id_to_bytes, range(model.get_piece_size())))
    if any(re.search(b"[^ ] ", token) for token in token_bytes):
        raise ValueError(f"{path} has pieces that run across words.")
    return ByteTokenizer(
        model, pa.array(token_bytes, pa.binary()), _encode_sentencepiece
    )


def _encode_byte_level(model: Tokenizer, texts: list[str]) -> list[list[int]]:
    # Treat special-token strings as plain text. Set here because serialization drops the flag.
    model.encode_special_tokens = True
    return [
        model.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]


def _encode_sentencepiece(
    model: SentencePieceProcessor, texts: list[str]
) -> list[list[int]]:
    return [model.encode(text[1:]) for text in texts]
