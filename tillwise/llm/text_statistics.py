"""Vectorized character, word and line statistics for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillwise.llm.blocks import (
    GOLDEN_GAMMA,
    count_per_segment,
    find_words,
    hash_spans,
    in_range,
    is_ascii_whitespace,
    mix64,
    sizes_to_segment_ids,
    to_utf8_buffer,
    run_offsets,
)

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".?!"
REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

# Feature name -> (numerator, denominator). A denominator of None keeps the raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "sentence_end_share": ("n_sentence_ends", "n_words"),
}


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by `FEATURES`. All counts are zero for a null text."""
    data, text_offsets = to_utf8_buffer(texts)
    starts, ends = find_words(data, text_offsets)
    return (
        _compute_character_counts(data, text_offsets)
        | _compute_word_counts(data, text_offsets, starts, ends)
        | _compute_line_counts(data, text_offsets, starts)
    )


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in `FEATURES`."""
    return np.column_stack(
        [
            counts[num] / np.maximum(counts.get(denom, 1), 1)
            for num, denom in FEATURES.values()
        ]
    )


def _compute_character_counts(
    data: np.ndarray, text_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    is_space = is_ascii_whitespace(data)
    is_upper = in_range(data, "A", "Z")
    is_digit = in_range(data, "0", "9")
    is_continuation = data >> 6 == 0b10
    punct_indices = np.flatnonzero(
        (data < 128) & ~(is_space | is_upper | is_digit | in_range(data, "a", "z"))
    )
    punct_offsets = np.searchsorted(punct_indices, text_offsets)
    return {
        "word_chars": np.diff(text_offsets)
        - count_per_segment(is_space | is_continuation, text_offsets),
        "n_symbols": count_per_segment(
            np.isin(data[punct_indices], list(SYMBOLS)), punct_offsets
        ),
        "n_punctuation": np.diff(punct_offsets),
        "n_capitals": count_per_segment(is_upper, text_offsets),
        "n_digits": count_per_segment(is_digit, text_offsets),
    }


def _compute_word_counts(
    data: np.ndarray, text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    word_offsets = np.searchsorted(starts, text_offsets)
    text_ids = sizes_to_segment_ids(np.diff(word_offsets))
    word_hashes = _hash_within_text(data, starts, ends, text_ids)

    ngram_starts = np.flatnonzero(
        np.arange(len(word_hashes)) + REPEAT_WINDOW <= word_offsets[text_ids + 1]
    )
    ngram_hashes = np.zeros(len(ngram_starts), np.uint64)
    for i in range(REPEAT_WINDOW):
        ngram_hashes = ngram_hashes * GOLDEN_GAMMA + word_hashes[ngram_starts + i]
    order = np.argsort(ngram_hashes)
    run_lengths = np.diff(run_offsets(ngram_hashes[order]))
    repeated_starts = ngram_starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    in_repeated_ngram = np.zeros(len(word_hashes), bool)
    for i in range(REPEAT_WINDOW):
        in_repeated_ngram[repeated_starts + i] = True

    return {
        "n_words": np.diff(word_offsets),
        "n_repeat_words": count_per_segment(in_repeated_ngram, word_offsets),
        "n_distinct_words": _count_distinct(
            word_hashes, text_ids, len(text_offsets) - 1
        ),
        "n_stutters": count_per_segment(
            word_hashes[1:] == word_hashes[:-1], word_offsets
        ),
        "n_short_words": count_per_segment(
            ends - starts <= SHORT_WORD_BYTES, word_offsets
        ),
        "n_sentence_ends": count_per_segment(
            np.isin(data[ends - 1], list(SENTENCE_ENDS)), word_offsets
        ),
    }


def _compute_line_counts(
    data: np.ndarray, text_offsets: np.ndarray, word_starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Count total and duplicate lines per text, ignoring lines without words."""
    newlines = np.flatnonzero(data == ord("\n"))
    boundaries = np.unique(np.concatenate([text_offsets, newlines, newlines + 1]))
    has_words = np.diff(np.searchsorted(word_starts, boundaries)) > 0
    starts = boundaries[:-1][has_words]
    ends = boundaries[1:][has_words]
    n_lines = np.diff(np.searchsorted(starts, text_offsets))
    text_ids = sizes_to_segment_ids(n_lines)
    n_distinct = _count_distinct(
        _hash_within_text(data, starts, ends, text_ids), text_ids, len(n_lines)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _hash_within_text(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Hash each span salted with its text ID, so equal spans match only within the same text."""
    return mix64(hash_spans(data, starts, ends) + texts.astype(np.uint64))


def _count_distinct(hashes: np.ndarray, texts: np.ndarray, n_texts: int) -> np.ndarray:
    order = np.argsort(hashes)
    return np.bincount(texts[order[run_offsets(hashes[order])[:-1]]], minlength=n_texts)
