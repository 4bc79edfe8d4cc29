"""Helpers for small metadata files on any Hadoop file system (local, HDFS, object store)."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def child_path(folder: str, *names: str) -> str:
    """Join path components, preserving a URI scheme such as ``hdfs://``."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted non-hidden entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it on exit."""
    folder = child_path(parent, f"scratch-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def write_atomically(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a hidden temporary path, then rename it to commit atomically."""
    temp_path = child_path(folder, f".{name}-{uuid.uuid4().hex}")
    write_fn(temp_path)
    file_system, target_path = _resolve_hadoop_path(spark, child_path(folder, name))
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_hadoop_path(spark, temp_path)[1], target_path
    ):
        raise OSError(f"Could not add {name} to {folder}")


def write_json(spark: SparkSession, folder: str, name: str, value: Any) -> None:
    """Atomically write a new single-line JSON file."""

    def write(path: str) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(value).encode() + b"\n")

    write_atomically(spark, folder, name, write)


def read_json(spark: SparkSession, folder: str, name: str) -> Any:
    """Read a file written by `write_json`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, child_path(folder, name))
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


class Journal:
    """An append-only log of JSON records numbered from 1.

    The latest record is found by binary search to avoid listing the folder.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def __len__(self) -> int:
        def is_missing(number: int) -> bool:
            return not exists(self._spark, child_path(self._folder, f"{number}.json"))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def read(self, number: int) -> Any:
        return read_json(self._spark, self._folder, f"{number}.json")

    def last(self) -> Any:
        """Return the latest record, or None if the journal is empty."""
        number = len(self)
        return self.read(number) if number else None

    def append(self, record: Any) -> int:
        """Append a record and return its sequence number."""
        number = len(self) + 1
        write_json(self._spark, self._folder, f"{number}.json", record)
        return number


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
