"""Supply per-host lookup data to page-processing tasks once per task rather than once per page."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tillwise import workspace
from tillwise.llm.blocks import run_offsets

Batches = Iterator[pa.RecordBatch]
# Pairs of a host's lookup value (None if missing) and a batch of its pages.
HostPages = Iterator[tuple[str | None, pa.RecordBatch]]

_PAGES_PER_SALT_BUCKET = 4096


def map_with_host_lookup(
    pages: DataFrame,
    host_lookup: DataFrame,
    func: Callable[[HostPages], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to all ``pages``, using a materialised ``host`` to ``known`` text lookup.

    The lookup table is broadcast if its measured size is small enough. Otherwise each host's pages
    are salted into buckets of bounded size, and its lookup row is replicated to every bucket and
    sorted ahead of the pages.
    """
    lookup_bytes = (
        host_lookup.agg(F.sum(octet_length("host") + octet_length("known"))).first()[0]
        or 0
    )
    if lookup_bytes <= workspace.MAX_BROADCAST_BYTES:
        broadcast_lookup = pages.sparkSession.sparkContext.broadcast(
            dict(host_lookup.collect())
        )
        return pages.mapInArrow(
            lambda batches: func(_iter_broadcast_host_pages(batches, broadcast_lookup)),
            schema,
        )

    required_buckets = ceil(count("*") / _PAGES_PER_SALT_BUCKET).alias("shares")
    skewed_hosts = workspace.prepare_lookup_table(
        pages.groupBy("host").agg(required_buckets).filter("shares > 1")
    )
    num_buckets = coalesce("shares", lit(1))
    page_salt = pmod(xxhash64(*pages.columns), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_pages, salted_lookup = (
        df.join(skewed_hosts, "host", "left").withColumn("share", salt)
        for df, salt in ((pages, page_salt), (host_lookup, all_salts))
    )
    return (
        salted_pages.unionByName(salted_lookup, allowMissingColumns=True)
        .repartition(
            workspace.get_full_parallelism(pages.sparkSession), "host", "share"
        )
        .sortWithinPartitions("host", col("known").isNull())
        .select(*pages.columns, "known")
        .mapInArrow(lambda batches: func(_iter_shuffled_host_pages(batches)), schema)
    )


def _split_by_host(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for start, end in pairwise(
        run_offsets(batch["host"].dictionary_encode().indices.to_numpy())
    ):
        yield batch["host"][start].as_py(), batch.slice(start, end - start)


def _iter_broadcast_host_pages(
    batches: Batches, broadcast_lookup: Broadcast
) -> HostPages:
    for batch in batches:
        for host, rows in _split_by_host(batch.sort_by("host")):
            yield broadcast_lookup.value.get(host), rows


def _iter_shuffled_host_pages(batches: Batches) -> HostPages:
    current_lookup: dict[str, str] = {}
    for batch in batches:
        for host, rows in _split_by_host(batch):
            if num_lookup_rows := len(rows) - rows["known"].null_count:
                current_lookup = {host: rows["known"][0].as_py()}
            if num_lookup_rows < len(rows):
                yield current_lookup.get(host), rows.slice(num_lookup_rows)
