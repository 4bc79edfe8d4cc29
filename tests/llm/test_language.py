"""Tests for language identification on held-out texts."""

import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.comparison import rows_of
from tests.llm.made_up import TEXT_SCHEMA, generate_text
from tillwise.llm.language import MAX_LANGUAGES, LanguageSettings, fit_language_model
from tillwise.llm.queries import detect_document_languages, read_table

LABELLED_TEXT_SCHEMA = "lang string, text string"


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    predictions = detect_document_languages(spark, medium_dir).filter("held_out")
    joined = predictions.join(read_table(spark, medium_dir, "documents"), "doc_id")
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    accuracy, min_score, max_score = joined.agg(
        avg(is_correct), F.min("score"), F.max("score")
    ).first()
    assert accuracy > 0.98 and 0 <= min_score <= max_score <= 1


def extract_ngrams(text):
    letters = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text or ""
    )
    words = [f" {word} " for word in "".join(letters).split()]
    return [
        word[i : i + n]
        for word in words
        for n in (2, 3, 4)
        for i in range(len(word) - n + 1)
    ]


def test_filter_predictions_match_exact_ngram_sets(spark, small_dir):
    documents = read_table(spark, small_dir, "documents")
    rows = (
        detect_document_languages(spark, small_dir).join(documents, "doc_id").collect()
    )
    counts = defaultdict(Counter)
    for row in rows:
        if row.lang and not row.held_out:
            counts[row.lang].update(extract_ngrams(row.text))
    frequencies = defaultdict(dict)
    for lang, total in {
        lang: ngrams.total() for lang, ngrams in counts.items()
    }.items():
        for ngram, count in counts[lang].items():
            frequencies[ngram][lang] = count / total
    langs_by_ngram = {
        ngram: [
            lang
            for lang, freq in lang_freqs.items()
            if freq >= max(2e-6, max(lang_freqs.values()) / 4)
        ]
        for ngram, lang_freqs in frequencies.items()
    }

    for row in filter(lambda row: row.lang_pred != "und", rows):
        ngrams = extract_ngrams(row.text)
        hits = Counter(
            lang for ngram in ngrams for lang in langs_by_ngram.get(ngram, ())
        )
        assert hits[row.lang_pred] == max(hits.values(), default=0)
        assert row.score == pytest.approx(hits[row.lang_pred] / len(ngrams), abs=0.002)


def test_rejects_more_than_max_languages(frame):
    training = frame(
        LABELLED_TEXT_SCHEMA, *((f"l{i}", "word") for i in range(MAX_LANGUAGES + 1))
    )
    with pytest.raises(ValueError, match=f"more than {MAX_LANGUAGES}"):
        fit_language_model(training)
    model = fit_language_model(
        training.filter("lang != 'l0'"), LanguageSettings(slot_bits=8)
    )
    assert len(model.languages) == MAX_LANGUAGES


def test_high_false_positive_rate_does_not_bias_predictions(frame):
    rng = random.Random(13)
    alphabets = {
        f"l{i:02}": [chr(0x4E00 + 40 * i + j) for j in range(3 + i // 2)]
        for i in range(11)
    }
    training = [
        (lang, generate_text(rng, 3000, letters)) for lang, letters in alphabets.items()
    ]
    model = fit_language_model(
        frame(LABELLED_TEXT_SCHEMA, *training), LanguageSettings(slot_bits=12)
    )
    assert model.false_positive_rates.max() > 0.4

    texts = [
        generate_text(rng, 200, letters)
        for letters in [*alphabets.values(), "abcdefghijklmnopq"]
    ]
    *known_rows, unknown_row = rows_of(
        model.identify(frame(TEXT_SCHEMA, *enumerate(texts)))
    )
    assert [lang for _, lang, _ in known_rows] == list(alphabets)
    assert min(score for _, _, score in known_rows) > 0.8 and unknown_row[2] < 0.2


def test_texts_without_letters_are_undetermined(frame, with_clashing_columns):
    training = [("en", "the other thing"), ("th", "สวัสดี ครับ")]
    training += [(None, "zzz"), ("xx", None), ("yy", "1")]
    model = fit_language_model(
        with_clashing_columns(frame(LABELLED_TEXT_SCHEMA, *training))
    )
    assert model.languages == ("en", "th")
    rows = [(None, "THE"), (1, None), (2, ""), (3, "12 ½ ́"), (4, "ครับ"), (4, "ครับ")]
    documents = with_clashing_columns(
        frame(TEXT_SCHEMA, *rows, (5, "1 " * 500_000 + "thing"), (6, "q"))
    )
    _, languages, scores = zip(*rows_of(model.identify(documents)))
    assert languages == ("en", "und", "und", "und", "th", "th", "en", "en")
    np.testing.assert_allclose(scores, [1, 0, 0, 0, 1, 1, 1, 0])


def test_empty_training_set_predicts_undetermined(frame):
    model = fit_language_model(frame(LABELLED_TEXT_SCHEMA))
    assert rows_of(model.identify(frame(TEXT_SCHEMA, (1, "words")))) == [
        (1, "und", 0.0)
    ]
    assert rows_of(model.identify(frame(TEXT_SCHEMA))) == []
