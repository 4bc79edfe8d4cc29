"""Test text statistics against a Python reference and the tree model on held-out documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tests.comparison import rows_of
from tests.llm.made_up import TEXT_SCHEMA, WORD_PATTERN, generate_text
from tillwise.llm.monotone_trees import fit_forest
from tillwise.llm.quality import QualitySettings, fit_quality_model
from tillwise.llm.queries import read_table
from tillwise.llm.text_statistics import compute_text_counts

LABEL_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted_plainly(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


fragments = st.sampled_from(
    ["a ", "a a a ", "b", "\n", "\r\n", "\t", "é😀", "#|", "\xa0", "\0", "x" * 9]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(fragments, max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_text_counts_match_reference(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(counted_plainly, texts)
    )


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(8)
    features = rng.random((3000, 3))
    signal = features[:, 0] - features[:, 1] + np.sin(20 * features).sum(axis=1) / 4
    forest = fit_forest(features, (signal > 0).astype(float), [1, -1, 0])
    baseline = forest.probabilities(features)
    increasing, decreasing, unconstrained = (
        forest.probabilities(features + step) - baseline for step in np.eye(3) / 9
    )
    assert (
        increasing.min() >= -1e-12
        and decreasing.max() <= 1e-12
        and unconstrained.min() < 0 < unconstrained.max()
    )
    assert ((baseline > 0.5) == (signal > 0)).mean() > 0.85


def test_held_out_predictions_match_labels(spark, medium_dir):
    documents, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    quality_settings = QualitySettings(max_training_rows=200)
    model = fit_quality_model(documents, labels.filter(~is_held_out), quality_settings)
    predictions = (
        model.judge(documents)
        .join(labels.filter(is_held_out), "doc_id")
        .filter("NOT base_failed")
    )
    assert predictions.agg(expr("avg(int(kept = (quality = 1)))")).first()[0] > 0.97


def test_falls_back_to_rule_based_filtering_without_labels(
    frame, with_clashing_columns
):
    rng = random.Random(9)
    valid_text = generate_text(rng, 10)
    long_text = generate_text(rng, 300_000)
    rows = [
        (None, valid_text),
        (1, None),
        (2, ""),
        (3, generate_text(rng, 9)),
        (4, valid_text),
        (4, valid_text),
        (5, long_text),
    ]
    rows.append((6, "again " * 50))
    documents = with_clashing_columns(frame(TEXT_SCHEMA, *rows))
    model = fit_quality_model(
        documents, frame(LABEL_SCHEMA, (4, None), (99, 0), (None, 0))
    )

    expected = [(doc_id, *counted_plainly(text)) for doc_id, text in rows]
    assert rows_of(model.judge(documents), "doc_id", *COUNT_COLUMNS) == expected
    retained_rows = rows_of(model.keep(documents), "doc_id", "kept")
    assert retained_rows == [(None, "mine"), (4, "mine"), (4, "mine"), (5, "mine")]


def test_empty_table_returns_no_predictions(frame):
    assert (
        rows_of(
            fit_quality_model(frame(TEXT_SCHEMA), frame(LABEL_SCHEMA)).judge(
                frame(TEXT_SCHEMA)
            )
        )
        == []
    )
