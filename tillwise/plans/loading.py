"""Data export and ingestion jobs: CSV exports, POS file ingestion and nightly merges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when, xxhash64

from tillwise.functions.calendar import EMPTY_SPAN
from tillwise.operators.merging import (
    has_load_date,
    delivered_qty,
    aggregate_demand_by_load_date,
    build_initial_sales,
    replace_load_contributions,
    month_partition,
    get_sales_upserts,
)
from tillwise.operators.panel import SERIES_DAY_KEYS, TARGET
from tillwise.operators.profiling import profile_columns
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.outputs import Outputs
from tillwise.sources.schemas import RETAIL_SCHEMAS, SALE_COLUMNS
from tillwise.sources.tables import RetailTables, TableFolder
from tillwise.sources.till_exports import (
    accepted_sales,
    parse_till_lines,
    get_rejected_lines,
)
from tillwise.workspace import checkpoint, run_concurrently


def export_tables(
    tables: RetailTables, outputs: Outputs, names: Collection[str]
) -> RetailTables:
    """Export the named tables as CSV and return a `RetailTables` backed by the exported files.

    Any exported value may contain newlines, so the files are read in multiline mode. Exports are
    split into files of bounded size, which keeps reads parallel.
    """
    folder = TableFolder(outputs.tables_folder, "csv", multiline=names, crlf=False)
    exported = RetailTables(tables.spark, folder)

    def export_and_load(name: str) -> None:
        outputs.publish(name, tables.load(name))
        exported.load(name)

    if any(
        tables.folder.path_of(name) == exported.folder.path_of(name) for name in names
    ):
        raise ValueError("An export cannot replace the files that it reads.")
    run_concurrently(tables.spark, (partial(export_and_load, name) for name in names))
    return exported


def retail_tables_csv_export_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the eight retail tables as CSV, load them back, and profile every loaded column."""
    tables = RetailTables(spark, data_dir)
    outputs = Outputs(spark, output_dir, data_dir)
    return profile_columns(export_tables(tables, outputs, RETAIL_SCHEMAS).load_all())


def sales_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw POS lines, write the valid ones as typed sales and quarantine the rest."""
    parsed = checkpoint(
        parse_till_lines(RetailTables(spark, data_dir).load("sales_csv_lines"))
    )
    run = Outputs(spark, output_dir, data_dir).start_run("sales_csv_ingest")
    run.keep("accepted_sales", accepted_sales(parsed))
    run.keep("quarantine", get_rejected_lines(parsed))
    run.finish({"data_dir": data_dir}, dict(parsed.groupBy("status").count().collect()))
    return parsed.drop("line")


def sales_csv_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected POS lines into a sales table keyed by transaction ID.

    The first run initializes the table from the existing sales. Reruns are idempotent.
    """
    tables = RetailTables(spark, data_dir)
    table_path = Outputs(spark, output_dir, data_dir).path("sales")
    target = KeyedTable(spark, table_path, ["transaction_id"])
    if target.last_label() is None:
        target.upsert(build_initial_sales(tables.sales), "loaded-sales")
    parsed = checkpoint(parse_till_lines(tables.load("sales_csv_lines")).drop("line"))
    accepted = accepted_sales(parsed)
    target.upsert(
        get_sales_upserts(target.read(matching=accepted), accepted), "till-exports"
    )
    return target.read().select(*SALE_COLUMNS, "origin")


def delivery_stamps(sales: DataFrame) -> dict[str, str]:
    """Return a fingerprint of each load date's source file metadata, reading only one column."""
    file_cols = (
        f"_metadata.{field}"
        for field in ("file_path", "file_size", "file_modification_time")
    )
    fingerprint_col = F.sum(xxhash64(*file_cols).cast("decimal(38, 0)"))
    fingerprints = dict(sales.groupBy("load_date").agg(fingerprint_col).collect())
    if None in fingerprints:
        raise ValueError("Sales without a load_date cannot be merged by delivery.")
    return {
        day.isoformat(): str(fingerprint) for day, fingerprint in fingerprints.items()
    }


def merge_daily_loads(
    table: KeyedTable,
    sales: DataFrame,
    fingerprints: Mapping[str, str],
    cutoff_date: dt.date,
) -> None:
    """Incrementally merge loads up to and including ``cutoff_date`` into the daily demand table.

    Each daily row records the contribution of every load. A merge replaces those entries, so it is
    idempotent. The fingerprints from `delivery_stamps` are committed with the rows. Any load with
    a new fingerprint is merged: the current load, missed loads and loads whose rows changed. Loads
    deleted from the source are removed from the table regardless of their date.
    """
    last_label = table.last_label()
    old_state = last_label or {}
    eligible = {
        day: value
        for day, value in fingerprints.items()
        if day <= cutoff_date.isoformat()
    }
    new_state = {
        day: value for day, value in old_state.items() if day in fingerprints
    } | eligible
    pending = sorted(
        day
        for day in {*old_state, *new_state}
        if old_state.get(day) != new_state.get(day)
    )
    if not pending and last_label is not None:
        return
    load_dates = [dt.date.fromisoformat(day) for day in pending]
    changes = aggregate_demand_by_load_date(
        sales.filter(col("load_date").isin(load_dates))
    )
    if last_label is not None:
        affected_rows = changes = checkpoint(changes)
        if not old_state.keys().isdisjoint(pending):
            # A previously merged load may have contributed to days it no longer has rows for.
            stale_rows = table.read().filter(has_load_date(load_dates))
            affected_rows = changes.union(stale_rows.select(*changes.columns))
        changes = replace_load_contributions(
            table.read(matching=affected_rows), changes, load_dates
        )
    table.upsert(
        changes.withColumn(TARGET, delivered_qty(col("deliveries"))), new_state
    )


def daily_demand_nightly_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest load, including late-arriving rows, into daily demand and report changes."""
    sales = RetailTables(spark, data_dir).sales
    table_path = Outputs(spark, output_dir, data_dir).path("daily_demand")
    table = KeyedTable(spark, table_path, SERIES_DAY_KEYS, month_partition())
    fingerprints = delivery_stamps(sales)
    latest_load_date = max(
        map(dt.date.fromisoformat, fingerprints), default=EMPTY_SPAN.last
    )
    merge_daily_loads(table, sales, fingerprints, latest_load_date - dt.timedelta(1))
    merge_daily_loads(table, sales, fingerprints, latest_load_date)

    prior_loads = F.filter(
        "deliveries", lambda entry: entry["load_date"] < latest_load_date
    )
    action = (
        when(size(prior_loads) == size("deliveries"), "unchanged")
        .when(size(prior_loads) == 0, "inserted")
        .otherwise("updated")
    )
    daily_demand = table.read().filter(col(TARGET).isNotNull())
    return daily_demand.select(
        *SERIES_DAY_KEYS,
        delivered_qty(prior_loads).alias("previous_qty"),
        TARGET,
        action.alias("action"),
    )
