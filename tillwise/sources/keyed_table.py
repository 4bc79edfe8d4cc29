"""A merge-on-read Parquet table with crash-safe upserts.

Each upsert writes only its own rows to a new folder, then commits the table's folder list to a
journal. Readers see only committed folders, so an interrupted write is never visible.
Assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import collect_set, desc, lit, row_number

from tillwise.sources.files import Journal, child_path, list_names, size_in_bytes
from tillwise.workspace import prepare_lookup_table

# Partition -> folder -> size in bytes. The base snapshot comes first, followed by its deltas.
Partitions = dict[str, dict[str, int]]


class KeyedTable:
    """A table with one current row per combination of ``keys``, using null-safe key matching.

    ``part`` is a partition expression over the keys, such as the month. A partition is compacted
    once its deltas exceed ``compact_share`` of its base size; other partitions are not rewritten.
    Upsert cost therefore scales with the size of the changes, not the age of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        part: Column | None = None,
        compact_share: float = 0.25,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._part = part
        self._compact_share = compact_share
        self._journal = Journal(spark, child_path(folder, "_journal"))

    def last_label(self) -> Any:
        """Return the label of the latest committed upsert, or None if there is none."""
        return (self._journal.last() or {}).get("label")

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys present in ``matching``."""
        if (manifest := self._journal.last()) is None:
            raise FileNotFoundError(f"Nothing has been written to {self._folder} yet.")
        keys_df = (
            None
            if matching is None
            else prepare_lookup_table(matching.select(self._keys).distinct())
        )
        if keys_df is None or self._part is None:
            return self._current(manifest, manifest["parts"], keys_df)
        return self._current(
            manifest, matching.agg(collect_set(self._part)).first()[0], keys_df
        )

    def upsert(self, df: DataFrame, label: Any) -> None:
        """Atomically upsert ``df`` with a JSON ``label``. Keys must be unique within ``df``."""
        partitions: Partitions = (self._journal.last() or {}).get("parts", {})
        for name, new_folder in self._write(df).items():
            partitions[name] = partitions.get(name, {}) | new_folder
        manifest = {"label": label, "schema": df.schema.toDDL(), "parts": partitions}
        self._journal.append(manifest)

        sizes = {name: list(folders.values()) for name, folders in partitions.items()}
        threshold = self._compact_share
        if to_compact := [
            name
            for name, (base, *deltas) in sizes.items()
            if sum(deltas) > threshold * base
        ]:
            compacted = self._write(self._current(manifest, to_compact, None))
            self._journal.append(manifest | {"parts": partitions | compacted})

    def superseded_folders(self) -> list[str]:
        """List folders that new readers no longer need. The table itself never deletes files."""
        partitions: Partitions = (self._journal.last() or {}).get("parts", {})
        active_folders = {name for folders in partitions.values() for name in folders}
        return [
            child_path(self._folder, write_folder, partition_folder)
            for write_folder in list_names(self._spark, self._folder)
            for partition_folder in list_names(
                self._spark, child_path(self._folder, write_folder)
            )
            if child_path(write_folder, partition_folder) not in active_folders
        ]

    def _write(self, df: DataFrame) -> Partitions:
        version = len(self._journal) + 1
        write_folder = f"{version:010d}-{uuid.uuid4().hex}"
        path = child_path(self._folder, write_folder)
        partitioned_df = df.withColumn("part", lit("all"))
        if self._part is not None:
            partitioned_df = df.withColumn("part", self._part).hint("rebalance", "part")
        partitioned_df.withColumn("_write", lit(version)).write.parquet(
            path, partitionBy="part"
        )
        return {
            partition_folder.removeprefix("part="): {
                child_path(write_folder, partition_folder): size_in_bytes(
                    self._spark, child_path(path, partition_folder)
                )
            }
            for partition_folder in list_names(self._spark, path)
        }

    def _current(
        self,
        manifest: dict,
        partition_names: Collection[str],
        keys_df: DataFrame | None,
    ) -> DataFrame:
        """Return the latest row per key in the given partitions.

        Each scan is filtered to ``keys_df``, if given. Only partitions with deltas need a merge.
        """

        def scan(folders: list[str]) -> DataFrame:
            reader = self._spark.read.schema(f"{manifest['schema']}, _write int")
            df = reader.parquet(*(child_path(self._folder, name) for name in folders))
            return df if keys_df is None else join_on_keys(df, keys_df, "left_semi")

        def join_on_keys(
            left_df: DataFrame, right_df: DataFrame, how: str
        ) -> DataFrame:
            return left_df.join(
                right_df,
                [left_df[key].eqNullSafe(right_df[key]) for key in self._keys],
                how,
            )

        partitions = [
            list(folders)
            for name, folders in manifest["parts"].items()
            if name in partition_names
        ]
        current_df = scan([base for base, *deltas in partitions if not deltas])
        if changed_partitions := [
            folders for folders in partitions if len(folders) > 1
        ]:
            base_df = scan([base for base, *_ in changed_partitions])
            deltas_df = scan(
                [name for _, *deltas in changed_partitions for name in deltas]
            )
            recency_rank = row_number().over(
                Window.partitionBy(self._keys).orderBy(desc("_write"))
            )
            latest_df = (
                deltas_df.withColumn("_age", recency_rank)
                .filter("_age = 1")
                .drop("_age")
            )
            current_df = current_df.union(
                join_on_keys(base_df, deltas_df, "left_anti")
            ).union(latest_df)
        return current_df.drop("_write")
