"""Near-duplicate document detection using MinHash LSH.

1. Compute a sketch of every text in one pass. Texts with identical shingle sets are linked to the
   one with the smallest id, and only that representative is processed further.
2. Bucket signatures that match in a band, and split the buckets into blocks of bounded size.
3. Compare signatures within each tile of one or two blocks. Text is joined in only for documents
   with a candidate match, and matches are verified on the full shingle sets. A tile emits a
   spanning forest rather than all matching pairs.
4. Compute connected components with the large-star/small-star algorithm.

Buckets are never truncated; see `bucket_tiles` for how large ones are handled. Documents that share
a long template but little else are pruned first by an exact bound, so they are never paired.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, xxhash64

from tillwise.llm.blocks import (
    binary_array,
    iter_text_blocks,
    iter_group_aligned_batches,
)
from tillwise.llm.bucket_tiles import (
    BUCKET_KEY,
    bucket_members,
    seats_across_blocks,
    assign_members_to_blocks,
    find_unresolved_buckets,
)
from tillwise.llm.components import connected_components
from tillwise.llm.minhash import (
    MinHashSettings,
    Tiles,
    shingle_sets,
    compute_signatures,
)
from tillwise.llm.staging import use_small_batches, stage
from tillwise.workspace import prepare_lookup_table

Batches = Iterator[pa.RecordBatch]

_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature binary"
_TILE_ASSIGNMENT_SCHEMA = (
    "doc_id long, tile long, band int, side int, component long, signature binary"
)


def near_duplicate_groups(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component. Texts are split on ASCII
    whitespace and A-Z is lowercased. A text shorter than the shingle width has one shingle. A null
    or blank text has none and matches nothing. Rows sharing a ``doc_id`` are treated as one
    document with their matches combined; a row with a null id has no component and is kept. Texts
    are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    unstaged_sketches = texts.mapInArrow(
        partial(_compute_sketches, settings=settings), _SKETCH_SCHEMA
    )
    with use_small_batches(documents.sparkSession):
        sketches = stage(unstaged_sketches, "sketches")
        components = _find_duplicate_components(sketches, texts, settings)
    return _with_component(sketches, components).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows with no words or a null id are kept. Rows sharing a ``doc_id`` are deduplicated to one.
    """
    groups = near_duplicate_groups(documents, settings)
    id_counts = groups.groupBy(col("doc_id").alias("id"), "kept").count()
    duplicate_ids = prepare_lookup_table(
        id_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )
    join_condition = documents["doc_id"] == duplicate_ids["id"]
    unique_rows = documents.join(duplicate_ids, join_condition, "left_anti")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_rows
    repeated_id_rows = documents.join(
        duplicate_ids.filter("kept"), join_condition, "left_semi"
    )
    return unique_rows.union(repeated_id_rows.dropDuplicates(["doc_id"]))


def _find_duplicate_components(
    sketches: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    originals = stage(
        valid_sketches.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id")
        ),
        "originals",
    )
    original_ids = originals.select("fingerprint", col("doc_id").alias("first"))
    exact_links = valid_sketches.join(original_ids, "fingerprint").select(
        "doc_id", "first"
    )

    verify_links = partial(
        _verify_candidate_links, originals=originals, texts=texts, settings=settings
    )
    members = stage(bucket_members(originals, settings), "buckets")
    components = connected_components(
        verify_links(assign_members_to_blocks(members)).union(exact_links)
    )

    split_members = stage(
        _with_component(members.filter(col("blocks") > 1), components), "cut-buckets"
    )
    unresolved = find_unresolved_buckets(split_members, settings)
    if not unresolved.filter(col("stray_blocks") > 1).isEmpty():
        unresolved_members = split_members.join(unresolved, BUCKET_KEY, "left_semi")
        split_members = stage(
            _prune_unmatchable_members(unresolved_members, originals, texts, settings),
            "cut-buckets",
        )
        unresolved = find_unresolved_buckets(split_members, settings)
    if not unresolved.isEmpty():
        tile_assignments = stage(
            seats_across_blocks(split_members, unresolved), "seats"
        )
        components = connected_components(
            verify_links(tile_assignments).union(components)
        )
    return components


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _prune_unmatchable_members(
    members: DataFrame,
    originals: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Drop bucket members with too many exclusive shingles to match any other member.

    A set of n shingles, u of which no other member has, shares at most n - u with a candidate.
    Their union has at least n shingles, plus the candidate's exclusive ones.
    """
    member_ids = prepare_lookup_table(members.select("doc_id").distinct())
    fingerprint_hash = xxhash64("fingerprint").alias("holder")
    compute_shingles = partial(_compute_shingle_lists, width=settings.shingle_words)
    exclusive_counts = (
        texts.join(member_ids, "doc_id", "left_semi")
        .mapInArrow(compute_shingles, "fingerprint binary, shingles array<long>")
        .select(fingerprint_hash, explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("last_holder"))
        .filter(col("holder") == col("last_holder"))
        .groupBy("holder")
        .count()
    )
    n_shingles = col("n_shingles")
    n_exclusive = coalesce("count", lit(0))
    slack = 100 * (n_shingles - n_exclusive) - settings.min_percent * n_shingles
    bounds = (
        originals.join(member_ids, "doc_id", "left_semi")
        .select("doc_id", n_shingles, fingerprint_hash)
        .join(exclusive_counts.hint("merge"), "holder", "left")
        .groupBy("doc_id")
        .agg(F.min(n_exclusive).alias("own"), F.max(slack).alias("slack"))
    )
    with_bounds = members.join(prepare_lookup_table(bounds), "doc_id")
    min_exclusive = prepare_lookup_table(
        with_bounds.groupBy(BUCKET_KEY).agg(F.min("own").alias("least_own"))
    )
    can_match = col("slack") >= settings.min_percent * col("least_own")
    return (
        with_bounds.join(min_exclusive, BUCKET_KEY)
        .filter(can_match)
        .select(*members.columns)
    )


def _verify_candidate_links(
    seats: DataFrame, originals: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Verify the candidate pairs in each tile, first by signature and then by full shingle set.

    Texts are filtered by id alone, a far smaller lookup than the tile assignments with signatures.
    """

    def map_tiles(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        partitioned = df.repartition("tile").sortWithinPartitions("tile", "doc_id")
        return partitioned.mapInArrow(partial(func, settings=settings), schema)

    with_signatures = seats.join(
        originals.select("doc_id", "signature").hint("merge"), "doc_id"
    )
    candidates = stage(
        map_tiles(with_signatures, _verify_signatures, _TILE_ASSIGNMENT_SCHEMA),
        "plausible",
    )
    candidate_texts = texts.join(
        prepare_lookup_table(candidates.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    with_texts = candidate_texts.join(candidates.hint("merge"), "doc_id")
    return map_tiles(with_texts, _verify_sets, "node long, other long")


def _compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        hashlib.sha256(part).digest()[:16] for part in np.split(shingles, offsets[1:-1])
    ]


def _compute_shingle_lists(batches: Batches, width: int) -> Batches:
    for block in iter_text_blocks(batches):
        shingles, offsets = shingle_sets(block["text"], width)
        sets = pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )
        yield pa.record_batch(
            {"fingerprint": _compute_fingerprints(shingles, offsets), "shingles": sets}
        )


def _compute_sketches(batches: Batches, settings: MinHashSettings) -> Batches:
    for block in iter_text_blocks(batches):
        shingles, offsets = shingle_sets(block["text"], settings.shingle_words)
        signatures = compute_signatures(shingles, offsets, settings)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": np.diff(offsets),
                "fingerprint": _compute_fingerprints(shingles, offsets),
                "signature": binary_array(
                    signatures, np.arange(len(block) + 1) * signatures[0].nbytes
                ),
            }
        )


def _verify_signatures(batches: Batches, settings: MinHashSettings) -> Batches:
    for batch in iter_group_aligned_batches(batches, "tile"):
        yield batch.filter(Tiles(batch, settings).with_partners())


def _verify_sets(batches: Batches, settings: MinHashSettings) -> Batches:
    for batch in iter_group_aligned_batches(batches, "tile"):
        old_labels = batch["component"].to_numpy()
        new_labels = Tiles(batch, settings).merged_components()
        changed = old_labels != new_labels
        yield pa.record_batch(
            {"node": old_labels[changed], "other": new_labels[changed]}
        )
