"""Test token alignments and link counts against full-text encodings from the tokenizer libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparison import rows_of
from tests.llm.made_up import TEXT_SCHEMA, generate_text
from tillwise.llm.blocks import sizes_to_offsets
from tillwise.llm.byte_tokenizers import load_byte_level, load_sentencepiece
from tillwise.llm.galloping import intersect_sorted_lists
from tillwise.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    WORD_TOKENIZER,
    aligned_tokens,
)
from tillwise.llm.token_alignment import align_tokens, list_groups
from tillwise.llm.token_links import count_links, summarise_links

# Synthetic tokenizer edge cases: special tokens, unusual whitespace, and byte-fallback characters.
FRAGMENTS = [
    *"<|endoftext|> <s> </s> <unk> <0x41> 's 'll ' the tion é à 😀 語 ไทย 123 4 . ... - =".split(),
    *"     \n\r\t\x00\x1c\x7f\x85\xa0",
    *map(chr, [0x180E, 0x2003, 0x2028, 0x3000, 0x301, 0xFFFD, 0xFEFF]),
]


@pytest.fixture(scope="module")
def pair(tokenizer_dir):
    byte_level_path, sentencepiece_path = (
        os.path.join(tokenizer_dir, name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    return load_byte_level(byte_level_path), load_sentencepiece(sentencepiece_path)


@pytest.fixture(scope="module")
def groups_of(tokenizer_dir):
    """Return a reference aligner that groups a full text's tokens at shared byte offsets."""
    tokenizer_a = Tokenizer.from_file(os.path.join(tokenizer_dir, BYTE_TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, PIECE_TOKENIZER)
    )
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(256 + n): byte
        for n, byte in enumerate(sorted({*range(256)} - {*printable}))
    }

    def decode_piece(token_id):
        piece = tokenizer_b.id_to_piece(token_id).replace("▁", " ")
        return (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.encode()
        )

    def align_text(text):
        if not text:
            return []
        encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        ids = encoding.ids, tokenizer_b.encode(text)
        token_bytes = [bytes(map(char_to_byte.get, t)) for t in encoding.tokens], [
            *map(decode_piece, ids[1])
        ]
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            return []
        end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
        boundaries = sorted({*end_offsets[0]} & {*end_offsets[1]})
        groups = [([], []) for _ in boundaries]
        for side in (0, 1):
            for token_id, group_index in zip(
                ids[side], np.searchsorted(boundaries, end_offsets[side])
            ):
                groups[group_index][side].append(token_id)
        return groups

    return align_text


def reference_alignment_report(rows, groups_of):
    groups = [groups_of(text) for _, text in rows]
    links = [[link for a, b in doc for link in product(a, b)] for doc in groups]
    counts = Counter(link for doc in links for link in set(doc))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)

    report = []
    for (doc_id, _), doc_groups, doc_links in zip(rows, groups, links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in doc_groups
        )
        token_counts = (
            sum(len(group[side]) for group in doc_groups) for side in (0, 1)
        )
        n_best = sum(counts[link] == max_counts[link[0]] for link in doc_links)
        metrics = (
            len(doc_groups),
            len(doc_links),
            n_best,
            sum(map(counts.get, doc_links)),
        )
        digest = hashlib.sha256(serialized.encode()).hexdigest() if doc_groups else ""
        report.append((doc_id, *token_counts, *metrics, digest))
    return Counter(report)


sorted_unique_lists = st.lists(st.integers(0, 400), unique=True, max_size=200).map(
    sorted
)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(sorted_unique_lists, sorted_unique_lists), max_size=5))
def test_galloping_intersection_matches_reference(pairs):
    pairs = [*pairs, (list(range(0, 3000, 7)), list(range(0, 9000, 3)))]
    inputs = []
    for lists in zip(*pairs):
        inputs += np.concatenate(lists).astype(np.int64), sizes_to_offsets(
            np.array([*map(len, lists)])
        )
    for side, indices in enumerate(intersect_sorted_lists(*inputs)):
        in_intersection = [
            value in list_pair[1 - side]
            for list_pair in pairs
            for value in list_pair[side]
        ]
        assert indices.tolist() == np.flatnonzero(in_intersection).tolist()


def test_sample_document_alignments_match_reference(spark, odd_dir, groups_of):
    table = pq.read_table(f"{odd_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert Counter(
        rows_of(aligned_tokens(spark, odd_dir))
    ) == reference_alignment_report(rows, groups_of)


def test_edge_cases_match_reference_across_broadcast_limits(
    frame, with_clashing_columns, pair, groups_of
):
    rng = random.Random(21)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        None,
        "",
        " ",
        "a ",
        "a  ",
        " a",
        "a ▁ b",
        "▁",
        f"{generate_text(rng, 99)}▁{generate_text(rng, 99)}",
    ]
    texts += [
        generate_text(rng, 40_000),
        "a" * 30_000,
        " " * 5000,
        "ab" * 9000,
        "😀" * 3000,
        "-" * 7001,
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, "same id"), (7, "same id")]
    aligned = align_tokens(
        with_clashing_columns(frame(TEXT_SCHEMA, *rows)).repartition(3), *pair
    )

    result = list_groups(aligned.filter("doc_id != 7")).orderBy("doc_id").collect()
    expected = [groups_of(text) for doc_id, text in enumerate(texts) if doc_id != 7]
    assert [list(map(tuple, row.groups)) for row in result] == expected
    counts = count_links(aligned)
    expected_report = reference_alignment_report(rows, groups_of)
    for broadcast_limit in (0, 200, 10**6):
        assert (
            Counter(rows_of(summarise_links(aligned, counts, broadcast_limit)))
            == expected_report
        )


def test_link_counts_use_document_frequency_and_keep_ties(frame, pair, groups_of):
    aligned = align_tokens(frame(TEXT_SCHEMA, (1, "the the 12"), (2, "the")), *pair)
    (word_group,), (number_group,) = (groups_of(word) for word in ("the", "12"))
    expected = [
        (*word_group[0], *word_group[1], 2, True),
        *((*number_group[0], b_id, 1, True) for b_id in number_group[1]),
    ]
    assert rows_of(count_links(aligned)) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["empty", "no text"])
def test_tables_without_tokens(frame, pair, rows):
    aligned = align_tokens(frame(TEXT_SCHEMA, *rows), *pair)
    result = rows_of(summarise_links(aligned, count_links(aligned)))
    assert result == [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]


def test_rejects_normalizing_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_byte_level(os.path.join(tokenizer_dir, WORD_TOKENIZER))
