"""Nearest neighbour search by inner product, using robust-pruned graphs over random shards.

Vectors are bucketed by norm and hash-partitioned by id into shards, so clusters and duplicates
cannot cause task skew, and outliers do not distort the graph of the other vectors. Each shard has
its own graph. A task loads a graph once and streams all queries through it, then the results of
all shards are merged into a global top k.

All functions take tables of ``vec_id`` and ``embedding`` and ignore other columns. A row is skipped
if its id is null, or its vector is null, empty, all zero or contains a null or non-finite value.
Duplicate ids keep the lexicographically smallest vector. Only vectors of the same dimension are
compared. An empty vector or query table returns no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    log2,
    pmod,
    rint,
    row_number,
    sequence,
    size,
    transform,
    try_divide,
    xxhash64,
)

from tillwise.llm.blocks import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    run_offsets,
    concat_ranges,
)
from tillwise.llm.pruned_graph import (
    BATCH_SIZE,
    GraphSearcher,
    GraphSettings,
    build_graph,
)
from tillwise.llm.staging import stage
from tillwise.workspace import prepare_lookup_table, checkpoint, create_local_dataframe

Batches = Iterator[pa.RecordBatch]
# Takes a shard's rows, its vectors and the first query batch; returns a function that maps queries
# to candidate nodes.
CandidateGenerator = Callable[
    [pa.Table, np.ndarray, np.ndarray], Callable[[np.ndarray], np.ndarray]
]

_NODE_SCHEMA = "shard int, node int, vec_ids array<long>, embedding array<double>, edges array<int>"
_HIT_SCHEMA = "query_id long, vec_id long, score double"
_VECTOR_GROUP_KEY = ["dimensions", "octave"]


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Build the graph index as a storable table, with one node per distinct vector per shard."""
    valid_vectors = stage(
        _prepare_valid_vectors(vectors).withColumn("octave", _norm_bucket()), "vectors"
    )
    layout, n_shards = [], 0
    for dimensions, norm_bucket, count in sorted(
        valid_vectors.groupBy(_VECTOR_GROUP_KEY).count().collect()
    ):
        min_shards = math.ceil(count * dimensions * 8 / settings.max_shard_bytes)
        group_shards = max(
            round(math.sqrt(count / settings.min_shard_vectors)), min_shards
        )
        layout.append((dimensions, norm_bucket, n_shards, group_shards))
        n_shards += group_shards
    schema = "dimensions int, octave int, first int, shards int"
    shard_ranges = prepare_lookup_table(
        create_local_dataframe(vectors.sparkSession, layout, schema)
    )
    shard_id = (col("first") + pmod(xxhash64("vec_id"), col("shards"))).cast("int")
    sharded = valid_vectors.join(shard_ranges, _VECTOR_GROUP_KEY).select(
        shard_id.alias("shard"), F.hash("vec_id").alias("turn"), "vec_id", "embedding"
    )

    def build_shard_graph(rows: pa.Table) -> pa.Table:
        return _build_shard(rows, settings)

    by_shard = sharded.repartitionById(max(n_shards, 1), "shard").groupBy("shard")
    return stage(by_shard.applyInArrow(build_shard_graph, _NODE_SCHEMA), "graphs")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top k hits.

    The score is the inner product of the original vectors in double precision, with ties broken by
    smaller id. A query's own id is excluded. If there are fewer than k candidates, all are returned.
    """
    return _search(
        index, queries, k, partial(_graph_candidate_generator, k=k, settings=settings)
    )


def search_brute_force(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Search like `search_index`, but score every vector to get the ground truth for `recall`."""
    return _search(index, queries, k, partial(_exhaustive_candidate_generator, k=k))


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(
        coalesce(try_divide(F.count("hit"), F.count("*")), lit(1.0))
    ).first()[0]


def _prepare_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_non_zero = exists("embedding", lambda x: x != 0)
    return (
        typed.filter(col("vec_id").isNotNull() & is_finite & is_non_zero)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _norm_bucket() -> Column:
    """Return log2 of the L2 norm, rounded to the nearest integer.

    Scaling by the largest absolute component keeps the squares from overflowing or underflowing.
    """

    def round_log2_norm(max_abs: Column) -> Column:
        sum_squares = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + (x / max_abs) ** 2
        )
        return rint(log2(max_abs) + log2(sum_squares) / 2).cast("int")

    return transform(array(array_max(transform("embedding", F.abs))), round_log2_norm)[
        0
    ]


def _search(
    index: DataFrame, queries: DataFrame, k: int, proposer: CandidateGenerator
) -> DataFrame:
    # Shards of the same dimension have consecutive ids, so one row per dimension is enough.
    shard_ranges = checkpoint(
        index.filter(col("node") == 0)
        .groupBy(size("embedding").alias("dimensions"))
        .agg(F.min("shard").alias("first"), F.max("shard").alias("last"))
    )
    n_shards = (shard_ranges.agg(F.max("last")).first()[0] or 0) + 1
    valid_queries = stage(_prepare_valid_vectors(queries), "queries").join(
        prepare_lookup_table(shard_ranges), "dimensions"
    )
    shard_id = explode(sequence("first", "last")).alias("shard")
    hits = (
        index.unionByName(
            valid_queries.select(shard_id, "vec_id", "embedding"),
            allowMissingColumns=True,
        )
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", asc_nulls_last("node"), xxhash64("vec_id"))
        .mapInArrow(partial(_search_shards, k=k, proposer=proposer), _HIT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return _flatten_lists(rows["embedding"])[0].reshape(len(rows), -1)


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def _build_shard(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    rows = rows.sort_by([("turn", "ascending"), ("vec_id", "ascending")])
    vectors = _to_embedding_matrix(rows)
    ids = rows["vec_id"].to_numpy()
    _, first_rows, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    unique_rows, id_counts = np.unique(first_rows[inverse], return_counts=True)
    edges = build_graph(vectors[unique_rows], settings)
    is_valid_edge = edges < len(edges)
    return pa.table(
        {
            "shard": rows["shard"].take(unique_rows),
            "node": np.arange(len(unique_rows), dtype=np.int32),
            "vec_ids": _to_list_array(
                ids[np.lexsort((ids, first_rows[inverse]))], id_counts
            ),
            "embedding": rows["embedding"].take(unique_rows),
            "edges": _to_list_array(edges[is_valid_edge], is_valid_edge.sum(axis=1)),
        }
    )


def _graph_candidate_generator(
    nodes: pa.Table,
    vectors: np.ndarray,
    first: np.ndarray,
    k: int,
    settings: GraphSettings,
) -> Callable:
    neighbours, degrees = _flatten_lists(nodes["edges"])
    edges = np.full((len(nodes), degrees.max()), len(nodes), np.int32)
    edges[sizes_to_segment_ids(degrees), concat_ranges(0, degrees)] = neighbours
    searcher = GraphSearcher(vectors, edges, max(settings.search_beam, k + 1))
    searcher.widen_until(settings.min_recall, first[: settings.probe_queries], k + 1)
    return searcher.search


def _exhaustive_candidate_generator(
    nodes: pa.Table, vectors: np.ndarray, _: np.ndarray, k: int
) -> Callable:
    def find_candidates(queries: np.ndarray) -> np.ndarray:
        scores = queries @ vectors.T
        cutoff = np.sort(scores, axis=1)[:, [-min(k + 1, len(nodes))]]
        return np.where(
            scores >= cutoff - 1e-9 * np.abs(cutoff), np.arange(len(nodes)), len(nodes)
        )

    return find_candidates


def _search_shards(batches: Batches, k: int, proposer: CandidateGenerator) -> Batches:
    """Search each shard in a partition.

    Rows must be grouped by shard: first its nodes in order, then its queries in random order.
    """

    def iter_runs() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            is_query = batch["node"].is_null().to_numpy(zero_copy_only=False)
            keys = 2 * batch["shard"].to_numpy() + is_query
            for start, end in pairwise(run_offsets(keys)):
                yield divmod(keys[start], 2), batch.slice(start, end - start)

    for (_, is_query_group), group in groupby(iter_runs(), itemgetter(0)):
        group_batches = map(itemgetter(1), group)
        if not is_query_group:
            nodes = pa.Table.from_batches(group_batches)
        else:
            yield from _search_shard(
                nodes, _coalesce_batches(group_batches), k, proposer
            )


def _coalesce_batches(batches: Batches) -> Batches:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        *full, last = (
            rows.slice(start, BATCH_SIZE) for start in range(0, len(rows), BATCH_SIZE)
        )
        yield from full
        pending = [last]
    yield from pending


def _search_shard(
    nodes: pa.Table, batches: Batches, k: int, proposer: CandidateGenerator
) -> Batches:
    """Compute exact scores for the candidate nodes and keep the top ``k`` ids per query."""
    vectors, (ids, id_counts) = _to_embedding_matrix(nodes), _flatten_lists(
        nodes["vec_ids"]
    )
    find_candidates = None
    id_offsets = sizes_to_offsets(id_counts)
    for batch in batches:
        queries = _to_embedding_matrix(batch)
        find_candidates = find_candidates or proposer(nodes, vectors, queries)
        candidates = find_candidates(queries)
        query_idx = np.nonzero(candidates < len(nodes))[0]
        node_idx = candidates[candidates < len(nodes)]
        scores = np.zeros(len(node_idx))
        for query_axis, vector_axis in zip(queries.T, vectors.T):
            scores += query_axis[query_idx] * vector_axis[node_idx]
        hit_counts = np.minimum(id_counts[node_idx], k + 1)
        query_ids = np.repeat(batch["vec_id"].to_numpy()[query_idx], hit_counts)
        vec_ids = ids[concat_ranges(id_offsets[node_idx], hit_counts)]
        top_k = _top_k_per_query(query_ids, vec_ids, np.repeat(scores, hit_counts), k)
        yield pa.record_batch(list(top_k), ["query_id", "vec_id", "score"])


def _top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    top_k = order[concat_ranges(0, np.diff(run_offsets(query_ids[order]))) < k]
    return query_ids[top_k], vec_ids[top_k], scores[top_k]
