"""Tests for Poisson replication against the expected distribution and its inverse CDF."""

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.comparison import rows_of
from tillwise.llm.mixing import repetition_rates, replicate
from tillwise.llm.queries import mixed_documents

SOURCE_TEXT_SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(scope="module")
def documents(frame):
    sources = ["web"] * 16_000 + ["books"] * 4000 + ["unwanted"] * 100
    return frame(
        SOURCE_TEXT_SCHEMA,
        *((i, source, "0123456789") for i, source in enumerate(sources)),
    )


def test_copy_counts_follow_poisson_distribution_and_match_weights(documents):
    rates = repetition_rates(documents, {"web": 1, "books": 1, "absent": 5})
    assert rows_of(rates, "source", "share") == [
        ("books", 0.5),
        ("unwanted", 0.0),
        ("web", 0.5),
    ]
    mixed = replicate(documents, rates).collect()

    for source, num_docs in (("web", 16_000), ("books", 4000)):
        copy_counts = Counter(row.doc_id for row in mixed if row.source == source)
        assert copy_counts.total() == pytest.approx(10_050, rel=0.04)
        rate = 10_050 / num_docs
        histogram = Counter(copy_counts.values())
        for count in range(1, 6):
            probability = math.exp(-rate) * rate**count / math.factorial(count)
            assert histogram[count] / num_docs == pytest.approx(probability, abs=0.02)
    assert len({(row.doc_id, row.copy) for row in mixed}) == len(mixed)
    assert (
        abs(np.corrcoef([row.doc_id for row in mixed], range(len(mixed)))[0, 1]) < 0.03
    )


def test_sampling_depends_on_seed_not_partitioning(documents):
    rates = repetition_rates(documents)
    baseline = rows_of(replicate(documents, rates), "doc_id", "copy")
    assert (
        rows_of(replicate(documents.repartition(7), rates), "doc_id", "copy")
        == baseline
    )
    assert rows_of(replicate(documents, rates, seed=1), "doc_id", "copy") != baseline


def test_row_order_is_deterministic_across_partition_counts(
    documents, session_settings
):
    rates = repetition_rates(documents)
    epoch = replicate(documents, rates).collect()
    assert [row.shuffle_key for row in epoch] == sorted(
        row.shuffle_key for row in epoch
    )
    session_settings({"spark.sql.shuffle.partitions": "37"})
    assert replicate(documents.repartition(3), rates).collect() == epoch


def test_mixed_documents_match_inverse_cdf_reference(spark, odd_dir):
    def spark_hash(*values):
        return reduce(
            lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42
        )

    rows = pq.read_table(f"{odd_dir}/documents.parquet").to_pylist()
    chars = Counter()
    for row in rows:
        chars[row["source"]] += len(row["text"] or "")
    expected = []
    for row in filter(lambda row: chars[row["source"]], rows):
        rate = (
            chars.total()
            / sum(map(math.sqrt, chars.values()))
            / math.sqrt(chars[row["source"]])
        )
        doc_hash = spark_hash(bytes(4), str(row["doc_id"]).encode())
        copy, residual = 0, (doc_hash >> 11) / 2**53
        while (
            residual := residual - math.exp(-rate) * rate**copy / math.factorial(copy)
        ) >= 0:
            shuffle_key = spark_hash(
                doc_hash.to_bytes(8, "little"), copy.to_bytes(4, "little")
            )
            expected.append((shuffle_key ^ 1 << 63, row["doc_id"], copy))
            copy += 1
    epoch = mixed_documents(spark, odd_dir).select("doc_id", "copy").collect()
    assert list(map(tuple, epoch)) == [entry[1:] for entry in sorted(expected)]


def test_handles_nulls_duplicates_and_probability_underflow(
    frame, with_clashing_columns
):
    rows = [
        (None, None, "ab"),
        (1, "a", "c"),
        (1, "a", "c"),
        (2, "a", None),
        (3, "silent", ""),
    ]
    documents = with_clashing_columns(frame(SOURCE_TEXT_SCHEMA, *rows))
    mixed = replicate(
        documents, repetition_rates(documents, epochs=2000), numbered=False
    )
    assert mixed.dtypes == documents.dtypes
    counts = dict(mixed.groupBy("doc_id").agg(F.count("*")).collect())
    assert counts == pytest.approx({None: 2000, 1: 4000, 2: 2000}, rel=0.1)


def test_long_text_is_replicated_without_truncation(frame):
    documents = frame(SOURCE_TEXT_SCHEMA, (1, "a", "x" * 2_000_000))
    mixed = replicate(documents, repetition_rates(documents, epochs=8))
    assert rows_of(mixed.select(length("text").alias("size")).distinct()) == [
        (2_000_000,)
    ]


def test_empty_input_produces_empty_mix(frame):
    assert (
        rows_of(
            replicate(
                frame(SOURCE_TEXT_SCHEMA),
                repetition_rates(frame(SOURCE_TEXT_SCHEMA), {}),
            )
        )
        == []
    )
