"""Test graph-based nearest neighbour search against brute-force matrix multiplication."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import rows_of
from tests.conftest import get_test_data_path
from tests.stage_counts import counted_rows
from tillwise.llm.neighbours import (
    build_index,
    recall,
    search_brute_force,
    search_index,
)
from tillwise.llm.pruned_graph import GraphSettings, invert_vectors, robust_prune
from tillwise.llm.queries import nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("clusters", [0, 30])
def test_recall_against_brute_force(frame, clusters):
    rng = np.random.default_rng(12)
    matrix = rng.normal(size=(4000, 32)) * rng.uniform(0.5, 2, (4000, 1))
    if clusters:
        matrix += 5 * rng.normal(size=(clusters, 32))[rng.integers(clusters, size=4000)]
    vectors = frame(VECTOR_SCHEMA, *enumerate(matrix.tolist()))
    settings = GraphSettings(search_beam=48, min_shard_vectors=1000)
    index = build_index(vectors, settings)
    queries = vectors.filter("vec_id % 20 = 0")

    scores = matrix[::20] @ matrix.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    ground_truth = search_brute_force(index, queries, 20)
    assert [row[2] for row in rows_of(ground_truth)] == np.argsort(-scores)[
        :, :20
    ].ravel().tolist()
    result = search_index(index, queries, 20, settings)
    assert recall(result, ground_truth) >= 0.95
    assert all(
        math.isclose(score, scores[query_id // 20, i])
        for query_id, _, i, score in rows_of(result)
    )


def recall_against_numpy(result, matrix, queries):
    """Return recall@20. ``queries`` maps ids to vectors; row indices are the ids in ``matrix``."""
    retrieved = set(rows_of(result, "query_id", "vec_id"))
    top_ids = {
        query_id: np.argsort(-matrix @ vector)[:21]
        for query_id, vector in queries.items()
    }
    ground_truth = {
        (query_id, i)
        for query_id, ids in top_ids.items()
        for i in ids[ids != query_id][:20]
    }
    return len(retrieved & ground_truth) / len(ground_truth)


@pytest.mark.parametrize("lengths", ["as given", "one outlier", "many magnitudes"])
def test_query_recall_on_sample_embeddings(spark, tmp_path, lengths):
    embeddings = pq.read_table(
        f"{get_test_data_path('sf0.1')}/embeddings.parquet"
    ).sort_by("vec_id")
    matrix = np.array(embeddings["embedding"].to_pylist())
    if lengths == "one outlier":
        matrix[7] *= 1e7
    elif lengths == "many magnitudes":
        matrix *= 10.0 ** np.random.default_rng(1).choice(
            [-150, -4, 0, 0, 0, 3], (len(matrix), 1)
        )
    table = pa.table({"vec_id": np.arange(len(matrix)), "embedding": matrix.tolist()})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    queries = {i: matrix[i] for i in range(0, len(matrix), 20)}
    assert (
        recall_against_numpy(nearest_neighbours(spark, str(tmp_path)), matrix, queries)
        >= 0.95
    )


@pytest.mark.slow
def test_beam_width_scales_for_large_high_dimensional_shard(spark):
    matrix = np.random.default_rng(2).normal(size=(16_384 + 300, 256))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        pa.table({"vec_id": range(len(matrix)), "embedding": [*matrix]})
    )
    index = build_index(
        vectors.filter("vec_id < 16384"), GraphSettings(min_shard_vectors=16_384)
    )
    assert rows_of(index.select("shard").distinct()) == [(0,)]
    result = search_index(index, vectors.filter("vec_id >= 16384"))
    queries = dict(enumerate(matrix[16_384:], start=16_384))
    assert recall_against_numpy(result, matrix[:16_384], queries) >= 0.9


def test_index_is_shuffled_once_regardless_of_query_count(spark):
    def make_unit_vectors(count):
        return spark.range(count).selectExpr(
            "id AS vec_id", "array(cos(id), sin(id)) AS embedding"
        )

    index = build_index(make_unit_vectors(3000))
    settings = GraphSettings(search_beam=8)
    with counted_rows(spark) as row_counts:
        assert (
            len(search_index(index, make_unit_vectors(40_000), 1, settings).toArrow())
            == 40_000
        )
    # All remaining shuffles have one row per query.
    assert (
        3000 <= row_counts["shuffled"] % 40_000 < 3100
        and row_counts["shuffled"] < 4 * 40_000
    )


def test_duplicate_vectors_break_ties_by_lowest_id(frame):
    rows = [
        (i, [3.0, 0.0] if i % 3 == 0 else [math.cos(i), math.sin(i)])
        for i in range(900)
    ]
    vectors = frame(VECTOR_SCHEMA, *rows)
    settings = GraphSettings(min_shard_vectors=100)
    result = search_index(
        build_index(vectors, settings), vectors.filter("vec_id = 3"), 4, settings
    )
    assert rows_of(result) == [
        (3, 1, 0, 9.0),
        (3, 2, 6, 9.0),
        (3, 3, 9, 9.0),
        (3, 4, 12, 9.0),
    ]


def test_invalid_vectors_are_ignored(frame, with_clashing_columns):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
    ]
    vectors = with_clashing_columns(
        frame(VECTOR_SCHEMA, *rows, (8, [-1.0, 0.0]), (9, [1.0, 1.0, 1.0]))
    )
    result = search_index(build_index(vectors), vectors)
    assert rows_of(result) == [(7, 1, 8, -1.0), (8, 1, 7, -1.0)]


def test_empty_index_returns_no_results(frame):
    assert (
        rows_of(
            search_index(
                build_index(frame(VECTOR_SCHEMA)), frame(VECTOR_SCHEMA, (1, [1.0]))
            )
        )
        == []
    )


def test_pruning_prefers_diverse_neighbour_over_closer_occluded_candidate():
    angles = np.array([0.0, 0.1, 0.15, -0.4])
    points = invert_vectors(np.column_stack([np.cos(angles), np.sin(angles)]))
    neighbours = robust_prune(
        points, np.array([0]), np.array([[2, 3, 1]]), GraphSettings(degree=3)
    )
    assert neighbours.tolist() == [[1, 3, len(points)]]


def test_pruning_matches_sequential_reference():
    rng = np.random.default_rng(3)
    settings = GraphSettings(degree=12)
    points = invert_vectors(rng.normal(size=(300, 5)))
    candidates = np.array(
        [rng.choice(np.arange(200, 301), 40, replace=False) for _ in range(200)]
    )

    def distance(i, j):
        return math.dist(points[i, :-2], points[j, :-2])

    def reference_prune(node):
        ranked = sorted(
            {*candidates[node]} - {300}, key=lambda candidate: distance(node, candidate)
        )
        selected = []
        for factor in (1, settings.relaxation):
            for rank, candidate in enumerate(ranked):
                closer = {*selected} & {*ranked[: rank + 1]}
                if all(
                    factor * distance(neighbour, candidate) > distance(node, candidate)
                    for neighbour in closer
                ):
                    selected.append(candidate)
        return (selected + [300] * settings.degree)[: settings.degree]

    result = robust_prune(points, np.arange(200), candidates, settings)
    assert result.tolist() == [reference_prune(node) for node in range(200)]
