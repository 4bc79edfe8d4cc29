"""Test queries end to end on the sample documents against brute-force references."""

import hashlib

import pyarrow.parquet as pq
import pytest

from tests.comparison import rows_of
from tests.llm.test_near_duplicates import all_pairs
from tests.llm.test_pii import REFERENCE_RULES, exact_spans
from tests.llm.test_quality import counted_plainly
from tests.llm.test_repeated_passages import reference_repeated_passages
from tillwise.llm import queries
from tillwise.llm.minhash import MinHashSettings


@pytest.fixture(scope="module")
def texts(odd_dir):
    rows = pq.read_table(f"{odd_dir}/documents.parquet").to_pylist()
    return sorted((row["doc_id"], row["text"]) for row in rows)


def test_near_duplicates(spark, odd_dir, texts):
    expected = all_pairs(texts, MinHashSettings(shingle_words=3, min_percent=85))
    assert rows_of(queries.near_duplicates(spark, odd_dir)) == expected


def test_quality_counts(spark, odd_dir, texts):
    expected = [(doc_id, *counted_plainly(text)) for doc_id, text in texts]
    assert [
        row[:6] for row in rows_of(queries.classify_document_quality(spark, odd_dir))
    ] == expected


def test_personal_data_digests(spark, odd_dir, texts):
    expected = []
    for doc_id, text in texts:
        spans = exact_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert [
        row[:6] for row in rows_of(queries.personal_data_spans(spark, odd_dir))
    ] == expected


def test_repeated_bytes(spark, odd_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_repeated_passages(texts, 100)
    ]
    assert rows_of(queries.repeated_bytes(spark, odd_dir)) == expected
