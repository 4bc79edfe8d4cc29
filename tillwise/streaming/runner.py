"""Helpers for reading a table as a file stream and incrementally updating a target table.

Each run processes the files that have arrived since the previous run and then stops. The checkpoint
and target table share one directory, so the next run in that directory resumes exactly where the
last one ended. Every target table is empty until the first file arrives.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tillwise.operators.merging import count_changes
from tillwise.sources.files import child_path, exists, list_names, write_atomically
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.tables import RetailTables
from tillwise.workspace import checkpoint

MAX_FILES_PER_BATCH = 1000

# Late sales are always accepted, so state is never evicted. Use RocksDB to keep it off the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()

BatchTransform = Callable[[DataFrame], DataFrame]
MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a Parquet table (a single file or a growing directory) with its declared schema."""
    tables = RetailTables(spark, data_dir)
    if tables.folder.file_format != "parquet":
        raise ValueError("Only Parquet tables can be read as streams.")
    # The file source needs a directory or a glob. An exact-name glob covers files and directories.
    escaped_path = re.sub(
        r"[*?\[\]{},]", r"\\\g<0>", tables.folder.path_of(table).rstrip("/")
    )
    return (
        spark.readStream.schema(tables.load(table).schema)
        .option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        .option("maxFileAge", "36500d")
        .parquet(re.sub("[^/]+$", r"{\g<0>}", escaped_path))
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, regardless of how late the duplicates arrive.

    Unlike an aggregation, ``dropDuplicates`` shuffles every input row. Each Arrow batch is
    deduplicated before the shuffle, so a heavily duplicated row cannot cause task skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def upsert_stream(stream: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Upsert the changed rows of a stateful stream and return the target table.

    Writes are idempotent: a micro-batch replayed after a restart writes the same rows again.
    """
    table = KeyedTable(stream.sparkSession, child_path(folder, "table"), keys)
    _drain(stream, folder, table.upsert)
    return _create_empty_batch(stream) if table.last_label() is None else table.read()


def accumulate_stream(
    stream: DataFrame,
    folder: str,
    keys: Sequence[str],
    aggregate: BatchTransform,
    merge: MergeFunction = count_changes,
    part: Column | None = None,
) -> DataFrame:
    """Aggregate each micro-batch, merge it into the target table and return the table.

    The table is the only state. The batch ID is committed with its rows, so a replayed batch is
    detected and skipped. Only existing rows that share a key with the batch are shuffled.
    """
    table = KeyedTable(stream.sparkSession, child_path(folder, "table"), keys, part)

    def write_batch(batch: DataFrame, label: str) -> None:
        last_label = table.last_label()
        if last_label is None:
            table.upsert(aggregate(batch), label)
        elif last_label != label:
            updates = checkpoint(aggregate(batch))
            table.upsert(merge(table.read(matching=updates), updates, keys), label)

    _drain(stream, folder, write_batch)
    return (
        aggregate(_create_empty_batch(stream))
        if table.last_label() is None
        else table.read()
    )


def append_stream(
    stream: DataFrame, folder: str, transform: BatchTransform
) -> DataFrame:
    """Append each transformed micro-batch as a Parquet subdirectory and return the target table."""
    spark = stream.sparkSession
    table_path = child_path(folder, "table")

    def write_batch(batch: DataFrame, label: str) -> None:
        if not exists(spark, child_path(table_path, label)):
            write_atomically(spark, table_path, label, transform(batch).write.parquet)

    _drain(stream, folder, write_batch)
    if not list_names(spark, table_path):
        return transform(_create_empty_batch(stream))
    return spark.read.parquet(table_path, recursiveFileLookup=True)


def _create_empty_batch(stream: DataFrame) -> DataFrame:
    return stream.sparkSession.createDataFrame([], stream.schema).limit(0)


def _drain(
    stream: DataFrame, folder: str, store: Callable[[DataFrame, str], None]
) -> None:
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: store(batch, f"batch-{batch_id}"))
        .option("checkpointLocation", child_path(folder, "checkpoint"))
        .trigger(availableNow=True)
    )
    with _apply_state_store_defaults(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them on startup."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
