"""Test Orchard's nearest-neighbor search and vector quantization against brute-force search."""

import hashlib
import math
import sys
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparison import rows_of
from tillwise.llm.orchard import OrchardCodebook
from tillwise.llm.queries import vector_codes
from tillwise.llm.vector_codes import Codebooks, QuantizationSettings, fit_codebooks

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def nearest(codebook, subvector):
    distances = [
        sum((x - y) ** 2 for x, y in zip(entry, subvector)) for entry in codebook
    ]
    return distances.index(min(distances)), min(distances)


def as_long(number):
    return number if number < 2**63 else None


def brute_force_report(rows):
    """Compute the expected `vector_codes` rows using arbitrary-precision integers."""
    valid_rows = sorted(
        (
            row
            for row in rows
            if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
        ),
        key=lambda row: row[:2],
    )
    int_vectors = [
        [math.floor(256 * Fraction(x)) for x in vector] for _, vector, _ in valid_rows
    ]
    width = len(int_vectors[0]) // 16
    centroids, assignments = [], []
    for offset in range(0, 16 * width, width):
        subvectors = [vector[offset : offset + width] for vector in int_vectors]
        codebook = subvectors[:64]
        for _ in range(2):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[nearest(codebook, subvector)[0]].append(subvector)
            means = (
                [sum(xs) // len(xs) for xs in zip(*cluster)] for cluster in clusters
            )
            codebook = [mean or previous for mean, previous in zip(means, codebook)]
        centroids += codebook
        assignments.append([nearest(codebook, subvector) for subvector in subvectors])

    digest = hashlib.sha256(
        ",".join(str(x) for entry in centroids for x in entry).encode()
    ).hexdigest()
    codes = [
        bytes(index for index, _ in matches).hex() for matches in zip(*assignments)
    ]
    errors = [sum(error for _, error in matches) for matches in zip(*assignments)]
    error_by_label = Counter()
    for (*_, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    return sorted(
        (vec_id, code, as_long(error), as_long(error_by_label[label]), digest)
        for (vec_id, _, label), code, error in zip(valid_rows, codes, errors)
    )


points = st.lists(
    st.lists(st.integers(-4, 4), min_size=3, max_size=3), min_size=1, max_size=30
)


@settings(deadline=None, max_examples=300)
@given(points, points, st.sampled_from([np.int64, object]))
def test_search_is_exact_with_ties_and_duplicates(codebook, subvectors, dtype):
    result = OrchardCodebook(np.array(codebook, dtype)).nearest(
        np.array(subvectors, dtype)
    )
    assert list(zip(result.entries, result.distances)) == [
        nearest(codebook, subvector) for subvector in subvectors
    ]


def test_search_prunes_most_distance_computations():
    rng = np.random.default_rng(3)
    codebook, subvectors = (rng.integers(-99, 99, (count, 4)) for count in (256, 5000))
    assert OrchardCodebook(codebook).nearest(subvectors).measured.mean() < 32


def test_sample_embeddings_match_brute_force(spark, odd_dir):
    table = pq.read_table(
        f"{odd_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    )
    rows = [tuple(row.values()) for row in table.to_pylist()]
    assert rows_of(vector_codes(spark, odd_dir)) == brute_force_report(rows)


def test_edge_case_rows_match_brute_force(
    spark, frame, with_clashing_columns, tmp_path
):
    rng = np.random.default_rng(4)
    matrix = rng.integers(-3, 4, (150, 32)) / 300
    matrix[::3], matrix[100] = matrix[0], 1e8 * matrix[100]
    rows = [
        (i // 2 - 9, row, [1, 2, None][i % 7 % 3])
        for i, row in enumerate(matrix.tolist())
    ]
    rows += [
        (-99, [invalid] + [0.5] * 31, 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [(-98, None, 2), (500, [0.0] * 32, None), rows[5]]
    vectors = with_clashing_columns(frame(VECTOR_SCHEMA, *rows)).repartition(5)
    vectors.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert rows_of(vector_codes(spark, str(tmp_path))) == brute_force_report(rows)


def test_handles_small_input_and_mismatched_dimensions(frame):
    rows = [
        (2, [1.0, -0.001], 0),
        (None, [0.0, 0.0], 0),
        (1, [], 0),
        (0, [1.0, 2.0, 3.0], 0),
    ]
    vectors = frame(VECTOR_SCHEMA, *rows)
    codebooks = fit_codebooks(vectors, QuantizationSettings(parts=2))
    assert codebooks.entries.tolist() == [[[256], [0]], [[-1], [0]]]
    encoded = rows_of(codebooks.encode(vectors), "vec_id", "code", "error")
    assert encoded == [
        (None, b"\1\1", 0),
        (0, None, None),
        (1, None, None),
        (2, b"\0\0", 0),
    ]


def test_reloaded_codebooks_decode_with_reported_error(spark, frame, tmp_path):
    matrix = np.random.default_rng(5).normal(size=(300, 8))
    vectors = frame(
        VECTOR_SCHEMA,
        *((i, row, 0) for i, row in enumerate(matrix.tolist())),
        (300, [], 0),
    )
    fit_codebooks(vectors, QuantizationSettings(parts=4)).save(spark, str(tmp_path))
    codebooks = Codebooks.load(spark, str(tmp_path))
    decoded = codebooks.encode(vectors).select(
        "vec_id", "error", codebooks.decode(col("code"))
    )
    *rows, last = sorted(decoded.collect())
    differences = (
        np.floor(256 * matrix) + 0.5 - 256 * np.array([row[2] for row in rows])
    )
    assert np.square(differences).sum(axis=1).tolist() == [row.error for row in rows]
    assert tuple(last) == (300, None, None)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]], ids=["empty", "all dropped"])
def test_returns_no_rows_without_valid_vectors(spark, frame, tmp_path, rows):
    frame(VECTOR_SCHEMA, *rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert rows_of(vector_codes(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    "factors",
    [
        {3: 1e7, 70: 3e6, 71: 2e7},
        {5: 1e30, 80: -1e12, 90: 1e307},
        dict.fromkeys(range(100), 1e9),
    ],
    ids=["around the limit", "outliers", "all long"],
)
def test_vectors_overflowing_int64_match_brute_force(spark, frame, tmp_path, factors):
    matrix = np.random.default_rng(6).uniform(-1, 1, (100, 32))
    matrix[list(factors)] *= np.array([*factors.values()])[:, None]
    rows = [(i, row, i % 5) for i, row in enumerate(matrix.tolist())]
    frame(VECTOR_SCHEMA, *rows).repartition(3).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert rows_of(vector_codes(spark, str(tmp_path))) == brute_force_report(rows)


def test_max_double_round_trips_through_saved_codebooks(spark, frame, tmp_path):
    vectors = frame(VECTOR_SCHEMA, (1, [sys.float_info.max, -1e30], 0))
    fit_codebooks(vectors, QuantizationSettings(parts=2)).save(spark, str(tmp_path))
    codebooks = Codebooks.load(spark, str(tmp_path))
    decoded = codebooks.encode(vectors).select("error", codebooks.decode(col("code")))
    assert tuple(decoded.first()) == (0, [sys.float_info.max, -1e30])
