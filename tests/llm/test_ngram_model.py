"""Test n-gram automaton scores against a dictionary-based reference of the smoothing formula."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.comparison import rows_of
from tests.llm.made_up import TEXT_SCHEMA, WORD_PATTERN, generate_text, words
from tillwise.llm.ngram_model import NgramModel, NgramSettings
from tillwise.llm.queries import language_model_scores
from tillwise.llm.word_lanes import encode_corpus


def tokenize_document(text):
    """Split text into ASCII-lowercased words and append None as the end-of-document token."""
    return [*WORD_PATTERN.findall((text or "").encode().lower().decode()), None]


def reference_scores(train_texts, rows, settings=NgramSettings()):
    def extract_ngrams(text):
        tokens = (None, *tokenize_document(text))
        return [
            tokens[max(end - settings.order, 0) : end]
            for end in range(2, len(tokens) + 1)
        ]

    counts = Counter(
        g[n:]
        for text in train_texts
        for g in extract_ngrams(text)
        for n in range(len(g))
    )
    context_totals = Counter()
    distinct_successors = Counter()
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        distinct_successors[ngram[:-1]] += 1

    def probability(ngram):
        if not ngram:
            return 1 / (distinct_successors[()] + 1)
        if not (total := context_totals[ngram[:-1]]):
            return probability(ngram[1:])
        backoff_mass = (
            settings.discount * distinct_successors[ngram[:-1]] * probability(ngram[1:])
        )
        return (max(counts[ngram] - settings.discount, 0) + backoff_mass) / total

    scores = []
    for doc_id, text in rows:
        unigram_counts = [counts[(token,)] for token in tokenize_document(text)]
        base_score = sum(
            math.log10(
                (c + 0.1) / (context_totals[()] + 0.1 * (distinct_successors[()] + 1))
            )
            for c in unigram_counts
        )
        score = sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text))
        approx_scores = (
            pytest.approx(value, rel=1e-10) for value in (base_score, score)
        )
        scores.append(
            (
                doc_id,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                *approx_scores,
            )
        )
    return scores


def test_sample_document_scores_match_reference(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/documents.parquet")
    rows = sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows]
    train_texts = [
        text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out
    ]

    result = language_model_scores(spark, odd_dir)
    assert rows_of(result.drop("held_out", "train_tokens")) == reference_scores(
        train_texts, rows
    )
    token_count = sum(len(tokenize_document(text)) for text in train_texts)
    expected = [
        (doc_id, is_held_out, token_count)
        for (doc_id, _), is_held_out in zip(rows, held_out)
    ]
    assert rows_of(result, "doc_id", "held_out", "train_tokens") == expected


@pytest.mark.parametrize("order, discount", [(1, 1.0), (2, 0.5), (3, 1.0), (5, 0.75)])
def test_edge_cases_match_reference_across_lanes_and_shards(
    frame, with_clashing_columns, order, discount
):
    rng = random.Random(order)
    texts = [
        generate_text(rng, rng.choice([1, 2, 3, 9, 300]), ["a", "B", "É"])
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        " \t\r\n",
        "é É a\xa0b A\vb",
        "the end. </s>",
        "the " * 9000,
        *["a b"] * 9,
    ]
    rows = [(None, "a b a"), (0, texts[0]), *enumerate(texts)]
    documents = with_clashing_columns(frame(TEXT_SCHEMA, *rows)).repartition(3)

    settings = NgramSettings(order, discount, shard_ngrams=3000 * order, passes=2)
    model = NgramModel.fit(
        encode_corpus(documents.filter("doc_id % 4 != 0"), 700), settings
    )
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4]
    scores = model.score(encode_corpus(documents, lane_tokens=900))
    assert model.shards.count() > 3
    assert rows_of(scores) == reference_scores(train_texts, rows, settings)


def test_more_lanes_and_shards_than_tasks(frame):
    rng = random.Random(6)
    rows = [(doc_id, generate_text(rng, 200, ["a", "b", "c"])) for doc_id in range(40)]
    corpus = encode_corpus(frame(TEXT_SCHEMA, *rows), lane_tokens=500)
    model = NgramModel.fit(
        corpus, NgramSettings(shard_ngrams=2000, passes=2, max_tasks=2)
    )
    scores = model.score(corpus)
    assert min(corpus.count(), model.shards.count()) > 8
    assert max(len(model.shards.inputFiles()), len(scores.inputFiles())) == 2
    assert rows_of(scores) == reference_scores([text for _, text in rows], rows)


def test_held_out_text_scores_higher_than_shuffled_text(spark, frame, tmp_path):
    rng = random.Random(8)
    phrases = [words(rng, 5) for _ in range(40)]

    def sample_text():
        return " ".join(
            word for phrase in rng.choices(phrases, k=12) for word in phrase
        )

    train_documents = frame(
        TEXT_SCHEMA, *((doc_id, sample_text()) for doc_id in range(100))
    )
    NgramModel.fit(encode_corpus(train_documents)).save(str(tmp_path))
    held_out_text = sample_text()
    shuffled_text = " ".join(rng.sample(held_out_text.split(), 60))
    corpus = encode_corpus(
        frame(TEXT_SCHEMA, (1, held_out_text), (2, shuffled_text), (3, "zzz " * 60))
    )
    model = NgramModel.load(spark, str(tmp_path))
    held_out_row, shuffled_row, oov_row = sorted(model.score(corpus).collect())
    assert held_out_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        held_out_row.score
        > held_out_row.base_score
        > shuffled_row.score
        > oov_row.score
    )


def test_empty_tables(frame):
    empty_corpus, corpus = (
        encode_corpus(frame(TEXT_SCHEMA, *rows))
        for rows in ([], [(1, "a b"), (2, None)])
    )
    assert rows_of(NgramModel.fit(empty_corpus).score(corpus)) == [
        (1, 3, 0, 0, 0),
        (2, 1, 0, 0, 0),
    ]
    assert rows_of(NgramModel.fit(corpus).score(empty_corpus)) == []


def test_rejects_discount_above_one():
    with pytest.raises(ValueError, match="discount"):
        replace(NgramSettings(), discount=1.5)


@pytest.mark.parametrize("setting", ["shard_ngrams", "passes", "max_tasks"])
def test_rejects_zero_for_partitioning_settings(setting):
    with pytest.raises(ValueError, match="There must be"):
        NgramSettings(**{setting: 0})
