"""Tests for MinHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import pytest

from tests.comparison import rows_of
from tests.llm.made_up import (
    TEXT_SCHEMA,
    WORD_PATTERN,
    replace_random_words,
    generate_text,
)
from tillwise.llm import near_duplicates
from tillwise.llm.components import connected_components
from tillwise.llm.minhash import MinHashSettings
from tillwise.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def all_pairs(rows, settings):
    shingle_sets = {
        doc_id: shingles(text, settings.shingle_words) for doc_id, text in rows
    }
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= settings.min_percent * len(left | right):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (i, len(shingle_sets[i]), labels[i], labels[i] == i)
        for i in sorted(shingle_sets)
    ]


def corpus():
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "one",
        "ONE",
        "one two",
        "one  two\n",
        "É a",
        "é a",
        "a\xa0b",
    ]
    for _ in range(15):
        texts.append(base := generate_text(rng, rng.randint(40, 200)))
        texts += [
            replace_random_words(rng, base, num_edits)
            for num_edits in (0, 1, 2, 3, 4, 6)
        ]
    cluster_base = generate_text(rng, 150)
    texts += [
        replace_random_words(rng, cluster_base, rng.randint(1, 4)) for _ in range(120)
    ]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [
        long_text := generate_text(rng, 120_000),
        replace_random_words(rng, long_text, 900),
        long_text[: len(long_text) // 2],
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize(
    "settings",
    [
        MinHashSettings(),
        MinHashSettings(shingle_words=3, min_percent=85, block_documents=4),
    ],
    ids=["whole buckets", "buckets cut into blocks"],
)
def test_groups_match_brute_force_reference(frame, with_clashing_columns, settings):
    rows = corpus()
    groups = near_duplicate_groups(
        with_clashing_columns(frame(TEXT_SCHEMA, *rows)), settings
    )
    assert rows_of(groups) == all_pairs(rows, settings)


def test_edited_copies_and_shared_template_skip_cross_block_comparison(
    frame, monkeypatch
):
    """Edited copies match only their original; documents that share the template match nothing."""
    rng = random.Random(15)
    original = generate_text(rng, 300)
    template = generate_text(rng, 250)
    texts = [f"{original} {generate_text(rng, 50)}" for _ in range(400)] + [original]
    rows = list(
        enumerate(texts + [f"{template} {generate_text(rng, 50)}" for _ in range(400)])
    )
    monkeypatch.delattr(near_duplicates, "seats_across_blocks")
    settings = MinHashSettings(block_documents=16)
    groups = near_duplicate_groups(frame(TEXT_SCHEMA, *rows), settings)
    assert rows_of(groups) == all_pairs(rows, settings)


def test_similarity_threshold_is_inclusive(frame):
    letters = string.ascii_lowercase
    rows = [
        (1, " ".join(letters[:20])),
        (2, " ".join(letters[:17])),
        (3, " ".join(letters[4:20])),
    ]
    groups = near_duplicate_groups(frame(TEXT_SCHEMA, *rows), MinHashSettings(1, 85))
    assert rows_of(groups, "doc_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_deduplication_keeps_one_row_per_group(frame, with_clashing_columns):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    documents = with_clashing_columns(frame(TEXT_SCHEMA, *rows))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert rows_of(deduplicated, "doc_id") == [(None,), (1,), (3,), (4,), (5,)]


def test_documents_with_unique_ids_are_filtered_in_single_scan(spark, frame, tmp_path):
    frame(TEXT_SCHEMA, (1, "a b"), (2, "A b"), (3, "c")).write.parquet(
        path := str(tmp_path / "texts")
    )
    deduplicated = drop_near_duplicates(spark.read.parquet(path))
    assert (
        deduplicated._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    )
    assert rows_of(deduplicated) == [(1, "a b"), (3, "c")]


def test_empty_input_produces_no_groups(frame):
    assert rows_of(near_duplicate_groups(frame(TEXT_SCHEMA))) == []


def test_connected_components_of_shuffled_path_and_star_graphs(frame):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (7, 7),
        (8, None),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in [*range(101, 200), 999]
    ]
    assert rows_of(connected_components(frame("a long, b long", *edges))) == expected
