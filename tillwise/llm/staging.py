"""Helpers for staging intermediate results in shared storage and limiting task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwise.workspace import make_unique_path, scratch, stage_as_parquet

BATCH_BYTES = 4 << 20

_WIDE_ROWS_PER_READ = 4
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it survives executor loss.

    Upstream shuffle files are not read again after the write, so eager cleanup is enabled. A
    multi-phase job then only needs enough disk for its largest phase, not for all phases combined.
    """
    with _override_conf(df.sparkSession, _WRITE_CONF):
        return stage_as_parquet(df, label)


def stage_and_release(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the result of ``build`` as `stage` does, then release its intermediate staged tables."""
    path = make_unique_path(spark, label)
    with scratch(spark):
        df = build()
        with _override_conf(spark, _WRITE_CONF):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python workers to about `BATCH_BYTES` within this context.

    By default a batch holds 10,000 rows regardless of text length, and each task keeps several
    off-heap copies of it.
    """
    return _override_conf(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Apply `use_small_batches` and reduce the Parquet reader batch size for megabyte-sized rows."""
    reader_conf = {
        "spark.sql.parquet.columnarReaderBatchSize": str(_WIDE_ROWS_PER_READ)
    }
    with use_small_batches(spark), _override_conf(spark, reader_conf):
        yield


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
