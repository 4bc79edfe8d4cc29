"""Assign MinHash bucket members to size-bounded tiles without losing candidate pairs.

A bucket that fits in one block is resolved in one tile. Larger buckets take two passes. The first
assigns members to overlapping random blocks, each including the bucket's representative, which
connects a large cluster of near-duplicates in linear time. The second compares members outside the
main component against all other blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    substring,
    when,
    xxhash64,
)

from tillwise.llm.minhash import MinHashSettings
from tillwise.workspace import prepare_lookup_table

BUCKET_KEY = ["band", "bucket"]


def bucket_members(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's number of ``blocks``."""
    band_width = 2 * settings.band_rows
    starts = range(1, settings.bands * band_width, band_width)
    band_hashes = [
        xxhash64(substring("signature", start, band_width)) for start in starts
    ]
    min_load = max(settings.block_shingles // settings.block_documents, 1)
    members = sketches.select(
        "doc_id",
        greatest("n_shingles", lit(min_load)).alias("load"),
        posexplode(array(*band_hashes)).alias(*BUCKET_KEY),
    )
    sizes = members.groupBy(BUCKET_KEY).agg(
        F.count("*").alias("size"),
        _required_block_count(F.sum("load"), settings).alias("blocks"),
    )
    return members.join(prepare_lookup_table(sizes.filter(col("size") > 1)), BUCKET_KEY)


def assign_members_to_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to up to two random blocks of its bucket, and the representative to all.

    The representative is the document with the largest total size over its multi-block buckets,
    typically the original among its edited copies.
    """
    block_ids = array_distinct(
        array(_random_block("blocks", 1), _random_block("blocks", 2))
    )
    assignments = members.select(
        *BUCKET_KEY, "doc_id", explode(block_ids).alias("block")
    )

    multi_block_members = members.filter(col("blocks") > 1)
    size_totals = prepare_lookup_table(
        multi_block_members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    )
    representatives = (
        multi_block_members.join(size_totals, "doc_id")
        .groupBy(*BUCKET_KEY, "blocks")
        .agg(F.max(struct("company", "doc_id"))["doc_id"].alias("doc_id"))
        .select(*BUCKET_KEY, "doc_id", _explode_range(col("blocks")).alias("block"))
    )
    return assignments.union(representatives).select(
        "doc_id",
        xxhash64(*BUCKET_KEY, "block").alias("tile"),
        "band",
        lit(0).alias("side"),
        col("doc_id").alias("component"),
    )


def find_unresolved_buckets(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return buckets that span multiple components, with the ``main`` one and the block counts."""
    component_loads = members.groupBy(*BUCKET_KEY, "component").agg(
        F.sum("load").alias("load")
    )
    layouts = component_loads.groupBy(BUCKET_KEY).agg(
        F.max(struct("load", "component"))["component"].alias("main"),
        _required_block_count(F.max("load"), settings).alias("main_blocks"),
        _required_block_count(F.sum("load") - F.max("load"), settings).alias(
            "stray_blocks"
        ),
    )
    return prepare_lookup_table(layouts.filter(col("stray_blocks") > 0))


def seats_across_blocks(members: DataFrame, unresolved_buckets: DataFrame) -> DataFrame:
    """Assign tiles that pair each non-main block with itself and all other blocks in its bucket."""
    is_main = col("component") == col("main")
    n_minor_blocks = col("stray_blocks")
    own_block = when(is_main, n_minor_blocks + _random_block("main_blocks"))
    n_paired_blocks = when(is_main, n_minor_blocks).otherwise(
        n_minor_blocks + col("main_blocks")
    )
    return (
        members.join(unresolved_buckets, BUCKET_KEY)
        .withColumn("own", own_block.otherwise(_random_block("stray_blocks")))
        .withColumn("met", _explode_range(n_paired_blocks))
        .select(
            "doc_id",
            xxhash64(*BUCKET_KEY, least("own", "met"), greatest("own", "met")).alias(
                "tile"
            ),
            "band",
            signum(col("own") - col("met")).cast("int").alias("side"),
            "component",
        )
    )


def _required_block_count(load: Column, settings: MinHashSettings) -> Column:
    return ceil(load / settings.block_shingles)


def _random_block(block_count_col: str, salt: int = 0) -> Column:
    return pmod(xxhash64("doc_id", "band", lit(salt)), col(block_count_col))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
