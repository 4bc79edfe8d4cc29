"""Test token pieces against direct tokenizer output and sequence packing against its lower bound."""

import os
import random
from collections import Counter
from itertools import accumulate, combinations, groupby, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import rows_of
from tests.llm.made_up import TEXT_SCHEMA, generate_text
from tillwise.llm import staging, tokens
from tillwise.llm.packing import assemble_sequences, pack_pieces
from tillwise.llm.packing_plan import plan_sequences
from tillwise.llm.queries import WORD_TOKENIZER, tokenize_documents
from tillwise.llm.tokens import tokenize_into_pieces

PIECE_SCHEMA = "doc_id long, piece int, length long"


def texts():
    rng = random.Random(5)
    edge_cases = [
        None,
        "",
        " \n",
        "It's ΣΑΣ. é ́a,b.!! İ ~ a~",
        "x<|endoftext|>. 😀\xa0ไทย\x1c1.5",
    ]
    random_texts = [
        "".join(rng.choices("aAé'st.,!~ \n\t ́ß9", k=300)) for _ in range(30)
    ]
    length_cases = [" ".join(["cat"] * count) for count in (2046, 2047, 2048, 4095)]
    length_cases += [
        generate_text(rng, 100_000),
        *(generate_text(rng, 40 * i) for i in range(30)),
    ]
    return [*edge_cases, *random_texts, *length_cases, *generate_unicode_texts(rng)]


def generate_unicode_texts(rng):
    """Generate texts using code points below U+1200 alone, between letters, and in random words."""
    characters = list(map(chr, range(0x1200)))
    letters = [character for character in characters[:0x600] if character.isalpha()]
    return [
        " ".join(characters),
        " ".join(
            f"A{character}s {character}'s b{character}." for character in characters
        ),
        " ".join(
            "".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(20_000)
        ),
        " ".join("".join(rng.choices(characters, k=3)) for _ in range(5_000)),
    ]


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(frame, tokenizer_dir, name, by_word):
    path = os.path.join(tokenizer_dir, name)
    rows = list(enumerate(texts()))
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, piece, start, len(chunk), chunk.tobytes()))
    assert (
        rows_of(tokenize_into_pieces(frame(TEXT_SCHEMA, *rows), path, by_word=by_word))
        == expected
    )


def test_added_token_id_is_preserved(frame, tokenizer_dir, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, WORD_TOKENIZER))
    tokenizer.add_tokens(["zorblat"])
    tokenizer.save(path := str(tmp_path / "extended.json"))
    text = "one zorblat and two zorblats"
    (piece,) = tokenize_into_pieces(
        frame(TEXT_SCHEMA, (1, text)), path, by_word=True
    ).collect()
    expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert np.frombuffer(piece.token_ids, "<u4").tolist() == expected


def test_token_ids_are_independent_of_batch_and_vocabulary_limits(frame, monkeypatch):
    documents = frame(TEXT_SCHEMA, *enumerate(texts()), (None, "no id")).coalesce(1)
    expected = rows_of(tokenize_documents(documents))
    monkeypatch.setattr(staging, "BATCH_BYTES", 2_000)
    monkeypatch.setattr(tokens, "_VOCABULARY_BYTES", 30_000)
    with staging.use_small_batches(documents.sparkSession):
        assert rows_of(tokenize_documents(documents)) == expected


def test_null_and_blank_texts_produce_only_eos_token(frame):
    pieces = tokenize_documents(frame(TEXT_SCHEMA, (1, None), (2, ""), (3, " \n")))
    assert rows_of(pieces) == [(doc_id, 0, 0, 1, bytes(4)) for doc_id in (1, 2, 3)]


def test_packing_is_contiguous_and_near_optimal(frame, with_clashing_columns):
    rng = random.Random(6)
    lengths = [min(2048, 1 + int(rng.lognormvariate(6.3, 1))) for _ in range(3000)] + [
        700
    ] * 1500
    rows = (
        [(i, 0, length) for i, length in enumerate(lengths)]
        + [(1, 0, 9)] * 3
        + [(None, 0, 5)]
    )
    pieces = with_clashing_columns(frame(PIECE_SCHEMA, *rows))
    packed = pack_pieces(pieces).orderBy("sequence_id", "offset").collect()

    assert Counter((row.doc_id, row.piece, row.length) for row in packed) == Counter(
        rows
    )
    assert {row.number for row in packed} == {"mine"}
    sequences = [
        list(sequence_rows)
        for _, sequence_rows in groupby(packed, lambda row: row.sequence_id)
    ]
    for sequence_rows in sequences:
        *offsets, end = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets
        assert end <= 2048
    assert len(sequences) <= 1.06 * sum(row[2] for row in rows) / 2048


def test_packing_is_independent_of_partition_count(frame, session_settings):
    pieces = frame(PIECE_SCHEMA, *((i, 0, (300, 724, 1024)[i % 3]) for i in range(900)))
    expected = rows_of(pack_pieces(pieces))
    session_settings({"spark.sql.shuffle.partitions": "37"})
    assert rows_of(pack_pieces(pieces.repartition(5))) == expected


def test_duplicate_placement_and_sequence_order_are_random(frame):
    rng = np.random.default_rng(7)
    lengths = np.minimum(1 + rng.lognormal(6.4, 0.9, 6000).astype(int), 2048).tolist()
    rows = [
        (i, 0, lengths[i])
        for i in np.repeat(range(6000), rng.poisson(1, 6000)).tolist()
    ]
    packed = pack_pieces(frame(PIECE_SCHEMA, *rows).repartition(4)).toPandas()
    sequence_count = packed["sequence_id"].nunique()
    assert sequence_count <= packed["length"].sum() // 2048 + 2
    assert sorted(set(packed["sequence_id"])) == list(range(sequence_count))

    sequences_by_doc = packed.groupby("doc_id")["sequence_id"].agg(list)
    gaps = np.array(
        [
            abs(a - b)
            for sequence_ids in sequences_by_doc
            for a, b in combinations(sequence_ids, 2)
        ]
    )
    expected_close_pairs = 3 * len(gaps) / sequence_count
    assert (gaps <= 1).sum() <= expected_close_pairs + 4 * expected_close_pairs**0.5
    max_lengths = packed.groupby("sequence_id")["length"].max()
    assert abs(np.corrcoef(max_lengths.index, max_lengths)[0, 1]) < 0.05


def test_packing_many_duplicates_depends_on_seed_but_not_partitioning(frame):
    pieces = frame(
        PIECE_SCHEMA,
        *((i % 3 and i, 0, 512) for i in range(600)),
        *[(None, 0, 512)] * 8,
    )
    expected = rows_of(pack_pieces(pieces))
    assert len({row[3:] for row in expected}) == 608
    assert rows_of(pack_pieces(pieces.repartition(7))) == expected
    assert rows_of(pack_pieces(pieces, seed=1)) != expected


def test_assembled_sequences_split_into_original_pieces(frame):
    packed = pack_pieces(
        tokenize_documents(frame(TEXT_SCHEMA, (1, "a b"), (2, None), (3, "c d e")))
    )
    (sequence,) = assemble_sequences(packed).collect()
    chunks = np.split(np.frombuffer(sequence.token_ids, "<u4"), sequence.offsets[1:])
    result = sorted(
        (doc_id, chunk.tobytes()) for doc_id, chunk in zip(sequence.doc_ids, chunks)
    )
    assert result == rows_of(packed, "doc_id", "token_ids")


def test_empty_table_returns_no_sequences(frame):
    assert rows_of(pack_pieces(tokenize_documents(frame(TEXT_SCHEMA)))) == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(frame(PIECE_SCHEMA, (1, 0, length)), capacity=10)


def test_exact_fit_outperforms_best_fit_decreasing():
    """Best-fit decreasing would pack 4 with 5 and need a third sequence."""
    plan = plan_sequences(Counter([5, 4, 3, 3, 3, 2]), 10)
    assert sorted(sorted(lengths.elements()) for lengths, _ in plan) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.sampled_from([1, 1, 2, 3, 7, 10**12])))
def test_plan_uses_each_piece_exactly_once(histogram):
    packed_counts = Counter()
    for lengths, sequence_count in plan_sequences(histogram, 40):
        assert sequence_count > 0 and 0 < sum(lengths.elements()) <= 40
        packed_counts.update(
            {length: count * sequence_count for length, count in lengths.items()}
        )
    assert packed_counts == histogram


def brute_force_min_sequences(lengths, capacity):
    def count_sequences(permutation):
        count = remaining = 0
        for length in permutation:
            if length > remaining:
                count, remaining = count + 1, capacity
            remaining -= length
        return count

    return min(map(count_sequences, set(permutations(lengths))))


def test_small_plans_are_close_to_brute_force_optimum():
    rng, excess = random.Random(3), []
    for _ in range(300):
        lengths = rng.choices(range(2, 16), k=7)
        planned_count = sum(count for _, count in plan_sequences(Counter(lengths), 20))
        excess.append(planned_count - brute_force_min_sequences(lengths, 20))
    assert set(excess) <= {0, 1} and sum(excess) <= 3
