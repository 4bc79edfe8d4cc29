"""Tests for the corpus pipeline stages, run individually and end to end."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, length, lit, replace

import corpus_pipeline
from tests.comparison import rows_of
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    generate_text,
    words,
)
from tillwise.llm.staging import stage

LABEL_SCHEMA = "doc_id long, quality int"


def test_each_stage_produces_expected_output(
    spark, frame, with_clashing_columns, tmp_path
):
    rng = random.Random(14)
    good_texts = {i: generate_text(rng, rng.randint(150, 250)) for i in range(40)} | {
        40: generate_text(rng, 30_000)
    }
    # Synthetic email address.
    good_texts[5] += " someone@example.org"
    junk_texts = {
        i: "### ".join(words(rng, rng.randint(150, 250))) for i in range(100, 120)
    }
    edge_cases = {
        200: good_texts[1],
        201: replace_random_words(rng, good_texts[2], 1),
        202: None,
        203: "",
    }
    texts = good_texts | junk_texts | edge_cases
    rows = [(i, text, None, ["a", "b", None][i % 3], None) for i, text in texts.items()]
    labels = [(i, 1) for i in range(20)] + [(i, 0) for i in range(100, 110)]
    frame(LABEL_SCHEMA, *labels).write.parquet(str(tmp_path / "labels.parquet"))

    results = [with_clashing_columns(frame(DOCUMENT_SCHEMA, *rows, rows[3]))]
    for name, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], str(tmp_path)), name))
    raw, filtered, deduplicated, redacted, mixed, packed = results

    assert all(result.dtypes == raw.dtypes for result in results[:-1])
    assert rows_of(filtered, "doc_id") == [
        (i,) for i in sorted([*good_texts, 3, 200, 201])
    ]
    assert rows_of(deduplicated, "doc_id", "text") == list(good_texts.items())
    redacted_texts = {
        i: text.replace("someone@example.org", "[EMAIL]")
        for i, text in good_texts.items()
    }
    expected_redacted = [(i, text, len(text)) for i, text in redacted_texts.items()]
    assert rows_of(redacted, "doc_id", "text", "n_chars") == expected_redacted
    copy_counts = Counter(rows_of(mixed, "doc_id", "text"))
    assert (
        set(copy_counts) <= set(redacted_texts.items())
        and max(copy_counts.values()) > 1
    )
    assert rows_of(packed.filter("piece = 0"), "doc_id") == rows_of(mixed, "doc_id")


@pytest.fixture(scope="module")
def odd_documents(frame, with_clashing_columns):
    """Build edge cases: rows the quality filter would drop, a long text and a duplicate row."""
    # Synthetic email address.
    long_text = f"{generate_text(random.Random(15), 60_000)} someone@example.org"
    texts = {i: [None, "", " \n"][i % 3] for i in range(30)} | {
        30: long_text,
        31: "short",
    }
    rows = [(i, text, None, None, None) for i, text in texts.items()]
    return stage(with_clashing_columns(frame(DOCUMENT_SCHEMA, *rows, rows[-1])), "odd")


def apply_stage(name, documents):
    return dict(corpus_pipeline.STAGES)[name](
        documents.sparkSession, documents, "unused"
    )


def test_deduplication_keeps_all_blank_texts(odd_documents):
    assert (
        rows_of(apply_stage("minhash_near_dedup", odd_documents))
        == rows_of(odd_documents)[:-1]
    )


def test_redaction_preserves_blank_texts_and_scans_long_texts_in_full(odd_documents):
    redacted = apply_stage("pii_redaction", odd_documents)
    expected_text = replace("text", lit("someone@example.org"), lit("[EMAIL]"))
    expected = odd_documents.withColumns(
        {"text": expected_text, "n_chars": length(expected_text)}
    )
    assert rows_of(redacted) == rows_of(expected)


def test_mixing_samples_blank_and_non_blank_texts_equally(odd_documents):
    mixed = rows_of(apply_stage("source_mixing", odd_documents))
    baseline = apply_stage(
        "source_mixing", odd_documents.withColumn("text", lit("words"))
    )
    assert [row[:1] for row in mixed] == rows_of(baseline, "doc_id")
    assert set(mixed) <= set(rows_of(odd_documents)) and {None, ""} <= {
        row[1] for row in mixed
    }


def test_packing_encodes_blank_text_as_end_token(odd_documents):
    packed = apply_stage("best_fit_packing", odd_documents)
    blank_rows = rows_of(packed.filter("doc_id < 30"), "doc_id", "token_ids")
    assert blank_rows == [(i, bytes(4)) for i in range(30)]
    assert (
        packed.filter("doc_id = 30").count() > 30
        and packed.filter("doc_id = 31").count() == 2
    )
    assert packed.select("sequence_id", "offset").distinct().count() == packed.count()


def test_run_with_nulls_fills_sequences_and_cleans_up_intermediate_tables(
    spark, odd_dir
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))
    packed = corpus_pipeline.run(spark, odd_dir)
    (new_marker,) = set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers
    assert new_marker.parent.name.startswith("best_fit_packing")
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("size"))
    mean_size, max_size = sizes.agg(avg("size"), F.max("size")).first()
    assert mean_size > 2000 and max_size == 2048


def test_empty_input_produces_empty_output(spark, frame, tmp_path):
    frame(DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    frame(LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
