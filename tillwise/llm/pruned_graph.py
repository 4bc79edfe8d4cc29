"""Construction and beam search of a robust-pruned proximity graph over one shard of vectors.

Based on Subramanya et al. (NeurIPS 2019). Searches run in lockstep so that NumPy can vectorise
them. Every array of node ids uses the number of points as its "no node" sentinel.

The inner product is not a metric, so the graph is built on the vectors' inversions in the unit
sphere (Zhou et al., NeurIPS 2019). Inversion moves high-norm vectors, which rank highest for most
queries, to the centre, where they become hubs. Vectors of equal norm keep their neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillwise.llm.blocks import sizes_to_segment_ids, run_offsets, concat_ranges

BATCH_SIZE = 256

# A beam entry packs into one integer, from high to low bits: distance, node id, expanded flag.
_EMPTY = np.iinfo(np.int64).max
_NODE_MASK = (1 << 31) - 1
_MIN_NORM = 1e-3
_REDUNDANT = np.uint8(2)
# Gather vectors in chunks of this many bytes so that they stay in the CPU cache.
_CACHED_BYTES = 1 << 17


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph density, beam width and shard size.

    Pruning keeps up to ``degree`` edges per node. An edge is redundant if a selected neighbour is
    closer to its target by a factor of ``relaxation``. A shard's beam width starts at
    ``search_beam`` and grows until the first ``probe_queries`` queries reach ``min_recall`` on it.

    Shard count and size scale with the table, from ``min_shard_vectors`` per shard up to
    ``max_shard_bytes`` of vector data. A task needs about eight times that much memory.
    """

    degree: int = 32
    relaxation: float = 1.2
    build_beam: int = 64
    search_beam: int = 128
    min_recall: float = 0.95
    probe_queries: int = 64
    min_shard_vectors: int = 4096
    max_shard_bytes: int = 64 << 20


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Return each vector's out-neighbours. Vectors must be distinct, non-zero and in random order.

    Points are inserted in batches: a greedy search finds candidate neighbours, pruning selects
    among them, and reverse edges are added. A node is pruned again once it has more than 1.5 times
    ``degree`` edges.
    """
    n_nodes = len(vectors)
    points = invert_vectors(vectors)
    edges = np.full((n_nodes, settings.degree * 3 // 2), n_nodes, np.int32)
    n_inserted = 1
    while n_inserted < n_nodes:
        new_nodes = np.arange(
            n_inserted, min(n_inserted + min(1 + n_inserted // 4, BATCH_SIZE), n_nodes)
        )
        n_seeds = min(n_inserted, settings.build_beam)
        _, visited = _beam_search(
            points,
            edges,
            _to_distance_queries(points[new_nodes]),
            n_seeds,
            settings.build_beam,
        )
        edges[new_nodes, : settings.degree] = robust_prune(
            points, new_nodes, visited, settings
        )
        _add_reverse_edges(points, edges, new_nodes, settings)
        n_inserted += len(new_nodes)
    return edges


class GraphSearcher:
    """Maximum inner product search over one graph, using a beam of size ``width``."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray, width: int) -> None:
        # Mean-centre the vectors: a shared offset does not affect ranking but costs precision.
        scaled = _scale_to_unit_ball(vectors)
        self._points = (scaled - scaled.mean(axis=0)).astype(np.float32)
        self._edges, self.width = edges, width

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return the top nodes found per query by inner product, or all if they fit in the beam."""
        if self.width >= len(self._points):
            return np.tile(np.arange(len(self._points)), (len(queries), 1))
        negated_queries = -_directions(queries).astype(np.float32)
        return _beam_search(
            self._points, self._edges, negated_queries, self.width, self.width
        )[0]

    def widen_until(self, min_recall: float, queries: np.ndarray, k: int) -> None:
        """Increase the beam width until recall@k on ``queries`` reaches ``min_recall``."""
        if self.width >= len(self._points):
            return
        products = _directions(queries).astype(np.float32) @ self._points.T
        is_top_k = products >= np.partition(products, -k, axis=1)[:, [-k]]
        is_top_k = np.pad(is_top_k, ((0, 0), (0, 1)))

        def compute_recall() -> float:
            hits = np.take_along_axis(is_top_k, self.search(queries), axis=1).sum(
                axis=1
            )
            return np.minimum(hits, k).mean() / k

        while self.width < len(self._points) and compute_recall() < min_recall:
            self.width += (self.width + 1) // 2


def invert_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return rows ``[y, |y|^2, 1]`` for the unit-sphere inversions ``y = x / |x|^2``."""
    radii = 1 / np.maximum(
        np.linalg.norm(_scale_to_unit_ball(vectors), axis=1), _MIN_NORM
    )
    return _append_ones_column(
        np.column_stack([_directions(vectors) * radii[:, None], radii**2])
    )


def _beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, n_seeds: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``width`` nearest nodes found and all expanded nodes for each query.

    A lower inner product between a query and a point means they are closer. The search starts from
    the first ``n_seeds`` nodes and repeatedly expands the nearest unexpanded node.
    """
    n_nodes, max_degree = edges.shape
    seen = np.zeros((len(queries), n_nodes + 1), bool)
    seen[:, :n_seeds] = seen[:, n_nodes] = True
    seen = seen.ravel()
    results = np.empty((len(queries), width), np.int64)
    beam = np.full((len(queries), width + max_degree), _EMPTY)
    beam[:, :n_seeds] = _encode_beam_entries(
        queries @ points[:n_seeds].T, np.arange(n_seeds)
    )
    active, visited = np.arange(len(queries)), []
    while True:
        beam.sort(axis=1)
        positions = (beam[:, :width] & 1).argmin(axis=1)
        nearest = beam[np.arange(len(beam)), positions]
        if (done := (nearest & 1).astype(bool)).any():
            results[active[done]] = beam[done, :width]
            beam, active, positions, nearest = (
                a[~done] for a in (beam, active, positions, nearest)
            )
        if not len(active):
            return np.minimum(results >> 1 & _NODE_MASK, n_nodes), np.column_stack(
                visited
            )
        beam[:, width:] = _EMPTY
        beam[np.arange(len(beam)), positions] = nearest | 1
        visited.append(np.full(len(queries), n_nodes))
        visited[-1][active] = nodes = nearest >> 1 & _NODE_MASK

        neighbours = edges.take(nodes, axis=0)
        seen_indices = neighbours + (active * (n_nodes + 1))[:, None]
        unseen_slots = np.flatnonzero(~seen.take(seen_indices))
        seen[seen_indices.take(unseen_slots)] = True
        rows = unseen_slots // max_degree
        unseen_nodes = neighbours.take(unseen_slots)
        distances = _compute_inner_products(
            points, unseen_nodes, queries, active.take(rows)
        )
        beam.ravel()[unseen_slots + (rows + 1) * width] = _encode_beam_entries(
            distances, unseen_nodes
        )


def _compute_inner_products(
    points: np.ndarray,
    nodes: np.ndarray,
    queries: np.ndarray,
    query_indices: np.ndarray,
) -> np.ndarray:
    products = np.empty(len(nodes), np.float32)
    chunk_size = max(_CACHED_BYTES // points[0].nbytes, 1)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(nodes), chunk_size)
    ):
        pairs = points.take(nodes[chunk], axis=0), queries.take(
            query_indices[chunk], axis=0
        )
        np.einsum("ij,ij->i", *pairs, out=products[chunk])
    return products


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select up to ``degree`` directionally diverse neighbours from each node's candidates.

    Candidates are taken nearest first, skipping any that is closer to a selected neighbour than to
    the node. Remaining slots are filled with candidates that pass only the relaxed rule.
    """
    n_nodes, rows = len(points), np.arange(len(nodes))
    chunk_size = max(_CACHED_BYTES // (points[0].nbytes * candidates.shape[1]), 1)
    chunks = (
        slice(start, start + chunk_size) for start in range(0, len(nodes), chunk_size)
    )
    results = (
        _compute_occlusions(
            points, nodes[chunk], candidates[chunk], settings.relaxation
        )
        for chunk in chunks
    )
    candidates, occlusions = map(np.concatenate, zip(*results))
    occlusion_levels = np.where(candidates < n_nodes, np.uint8(0), _REDUNDANT)
    selected = np.full((len(nodes), settings.degree), n_nodes, np.int32)
    for slot in range(settings.degree):
        best = occlusion_levels.argmin(axis=1)
        selected[:, slot] = np.where(
            occlusion_levels[rows, best] < _REDUNDANT, candidates[rows, best], n_nodes
        )
        np.maximum(occlusion_levels, occlusions[rows, best], out=occlusion_levels)
        occlusion_levels[rows, best] = _REDUNDANT
    return selected


def _compute_occlusions(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, relaxation: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates sorted nearest first, and their pairwise occlusion levels.

    A level counts the pruning rules (strict, relaxed) under which one candidate excludes another.
    """
    candidate_points = points.take(candidates, axis=0, mode="clip")
    node_dists = _clamp_positive(
        candidate_points @ _to_distance_queries(points[nodes])[:, :, None]
    )[:, :, 0]
    candidates = np.take_along_axis(candidates, node_dists.argsort(axis=1), axis=1)
    candidate_points = points.take(candidates, axis=0, mode="clip")
    node_dists = np.sort(node_dists)[:, None]
    pair_dists = _clamp_positive(
        _to_distance_queries(candidate_points) @ candidate_points.swapaxes(1, 2)
    )
    levels = (pair_dists <= node_dists).view(np.uint8) + (
        pair_dists <= node_dists / relaxation**2
    )
    return candidates, levels * (node_dists >= node_dists.swapaxes(1, 2))


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    n_nodes, max_degree = edges.shape
    rows, columns = np.nonzero(edges[new_nodes] < n_nodes)
    neighbours = edges[new_nodes[rows], columns]
    order = np.argsort(neighbours, kind="stable")
    group_offsets = run_offsets(neighbours[order])
    targets = neighbours[order][group_offsets[:-1]]
    n_added = np.diff(group_offsets)
    degrees = (edges[targets] < n_nodes).sum(axis=1)

    adjacency = np.pad(
        edges[targets], ((0, 0), (0, n_added.max())), constant_values=n_nodes
    )
    adjacency[sizes_to_segment_ids(n_added), concat_ranges(degrees, n_added)] = (
        new_nodes[rows[order]]
    )
    overflow_rows = np.flatnonzero(degrees + n_added > max_degree)
    for start in range(0, len(overflow_rows), BATCH_SIZE):
        batch = overflow_rows[start : start + BATCH_SIZE]
        adjacency[batch, : settings.degree] = robust_prune(
            points, targets[batch], adjacency[batch], settings
        )
        adjacency[batch, settings.degree :] = n_nodes
    edges[targets] = adjacency[:, :max_degree]


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    return scaled / np.linalg.norm(scaled, axis=1).max()


def _directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _append_ones_column(matrix: np.ndarray) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, 1)), constant_values=1).astype(np.float32)


def _to_distance_queries(points: np.ndarray) -> np.ndarray:
    """Return queries whose inner product with an `invert_vectors` row is the squared distance."""
    queries = -2 * points
    queries[..., -2], queries[..., -1] = points[..., -1], points[..., -2]
    return queries


def _clamp_positive(distances: np.ndarray) -> np.ndarray:
    return np.maximum(distances, np.float32(1e-7))


def _encode_beam_entries(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack distances and node ids into integers that sort by distance.

    Floats sort like their bit patterns once the non-sign bits of negative values are flipped.
    """
    bits = distances.view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1
