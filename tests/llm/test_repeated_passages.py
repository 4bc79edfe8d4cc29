"""Test suffix-array deduplication against a reference that tracks seen substrings in a set."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import rows_of
from tests.llm.made_up import TEXT_SCHEMA, replace_random_words, generate_text
from tillwise.llm.repeated_passages import remove_repeated_passages
from tillwise.llm.suffix_buckets import sort_suffixes


def reference_repeated_passages(rows, min_bytes):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (substring := data[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(substring)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], deduplicated)
        )
    return result


def corpus():
    rng = random.Random(3)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 9)
    boundary_text = "".join(rng.choices("abcdef", k=100))
    texts = [
        None,
        "",
        "short",
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "d" * 5000,
        "xyz" * 50,
        "ยาว" * 90,
    ]
    texts += [
        boundary_text,
        boundary_text[:99],
        boundary_text + "!",
        boundary_text[:50],
        boundary_text[50:],
        "?" + boundary_text,
        boundary_text + boundary_text,
    ]
    texts += [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, rng.randint(0, 20))}"
        for _ in range(30)
    ]
    texts += [
        f"{generate_text(rng, 15)}\n{line}\n{generate_text(rng, 15)}" for _ in range(40)
    ]
    texts += [
        long_text := generate_text(rng, 60_000),
        replace_random_words(rng, long_text, 2000),
        passage * 3,
        *[passage] * 20,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-3))


@pytest.mark.parametrize("max_bucket_runs", [20_000, 3])
def test_deduplication_matches_reference(frame, with_clashing_columns, max_bucket_runs):
    rows = corpus()
    documents = with_clashing_columns(frame(TEXT_SCHEMA, *rows)).repartition(5)
    result = remove_repeated_passages(documents, max_bucket_runs=max_bucket_runs)
    assert rows_of(result) == reference_repeated_passages(rows, 100)


def test_deduplicates_short_strings_over_binary_alphabet(frame):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("a\0", k=rng.randint(0, 90)))) for i in range(150)]
    result = remove_repeated_passages(frame(TEXT_SCHEMA, *rows), min_bytes=17)
    assert rows_of(result) == reference_repeated_passages(rows, 17)


def test_handles_duplicate_rows_and_null_ids(frame):
    rows = [
        (1, "abcde"),
        (1, "abcde"),
        (1, "vwxyz"),
        (2, "-abcd-wxyz"),
        (None, "abcde"),
    ]
    result = remove_repeated_passages(frame(TEXT_SCHEMA, *rows), min_bytes=4)
    expected = [
        (None, b"abcde"),
        (1, b"abcde"),
        (1, b"abcde"),
        (1, b"vwxyz"),
        (2, b"--"),
    ]
    assert rows_of(result, "doc_id", "kept") == expected


def test_empty_table_returns_no_rows(frame):
    assert rows_of(remove_repeated_passages(frame(TEXT_SCHEMA))) == []


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=200), st.integers(1, 40))
def test_suffixes_are_sorted_and_bucketed_by_prefix(text, depth):
    suffix_array, pointers = sort_suffixes(
        np.frombuffer(text.encode(), np.uint8), depth
    )
    valid_starts = [start for start in suffix_array if start + depth <= len(text)]
    prefixes = [text[start : start + depth] for start in valid_starts]
    assert prefixes == sorted(prefixes)
    buckets = pointers[valid_starts]
    assert len(set(zip(prefixes, buckets))) == len(set(prefixes)) == len(set(buckets))
