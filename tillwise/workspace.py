"""Helpers for storing intermediate results and sizing partitions for the cluster.

Reused intermediate results are materialised in the shared directory set by
``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillwise.sources.files import child_path, temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 << 20

Result = TypeVar("Result")

# A thread-local Spark property. `run_concurrently` propagates it like any other local property.
_ACTIVE_SCRATCH_DIR_KEY = "tillwise.scratch"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode defaults to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillwise-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the active scratch directory, or else in the shared directory."""
    parent = spark.sparkContext.getLocalProperty(
        _ACTIVE_SCRATCH_DIR_KEY
    ) or get_shared_dir(spark)
    return child_path(parent, f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Stage tables in a new temporary directory that is deleted when the context exits.

    Write or collect any results you need before exiting. Checkpoints are not affected: Spark
    cleans them up if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    with temporary_folder(spark, get_shared_dir(spark)) as scratch_dir:
        previous_dir = spark.sparkContext.getLocalProperty(_ACTIVE_SCRATCH_DIR_KEY)
        spark.sparkContext.setLocalProperty(_ACTIVE_SCRATCH_DIR_KEY, scratch_dir)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_ACTIVE_SCRATCH_DIR_KEY, previous_dir)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage_as_parquet(
    frame: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Stage a wide table as Parquet. Unlike `checkpoint`, this allows pruning columns and rows."""
    spark = frame.sparkSession
    path = make_unique_path(spark, label)
    frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def prepare_lookup_table(frame: DataFrame) -> DataFrame:
    """Prepare a derived table as the right side of a join with a fact table.

    Spark's size estimates ignore rows generated by ``explode``, so the table is checkpointed and
    measured. A small table is broadcast. A large table uses a sort-merge join, and because it is
    now a plain scan, adaptive query execution can split skewed partitions on the fact side.
    """
    lookup = checkpoint(frame)
    size_bytes = (
        lookup.agg(F.sum(_estimate_value_bytes(F.struct("*"), frame.schema))).first()[0]
        or 0
    )
    return (
        broadcast(lookup) if size_bytes <= MAX_BROADCAST_BYTES else lookup.hint("merge")
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a Spark row: an 8-byte word plus any variable-length data."""
    word_size = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            word_size,
        )
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return coalesce(word_size + array_bytes, word_size)
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(word_size + octet_length(value), word_size)
    return word_size


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table(dict(zip(struct.names, map(list, columns)))), struct
    )


def get_full_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a fan-out step, which must not be coalesced by input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def compute_bounded_partition_count(
    spark: SparkSession, rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a partition count of one per core, adjusted to keep each within the row limits."""
    target_count = min(spark.sparkContext.defaultParallelism, rows // min_rows)
    return max(target_count, math.ceil(rows / max_rows), 1)


def compute_core_aligned_partition_count(
    spark: SparkSession, rows: int, max_rows: int
) -> int:
    """Return the smallest multiple of the core count that keeps partitions within ``max_rows``."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(rows / max_rows / num_cores), 1)


def compute_training_partition_count(rows: int, min_rows: int, max_rows: int) -> int:
    """Return a partition count for model training, based only on the data size.

    Training results depend on partitioning, so the count must not vary with the cluster. Partition
    count and size grow together until each partition holds ``max_rows``.
    """
    return math.ceil(max(math.sqrt(rows / min_rows), rows / max_rows, 2))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs share the cluster."""
    get_shared_dir(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
