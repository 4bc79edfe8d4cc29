"""Check that merge shuffle volume scales with the incoming batch rather than the target table."""

import uuid

import pytest
from pyspark.sql.functions import col

from tests.comparison import rows_of
from tests.sample_tables import POS_HEADER, timestamp_at, day, make_sale, write_table
from tests.stage_counts import counted_rows
from tillwise.plans import loading
from tillwise.streaming.jobs import stream_latest_transactions

STORED_SALES_COUNT = 30_000


@pytest.fixture(autouse=True)
def no_table_counts_as_small(session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def deliver(tmp_path):
    """Seed a large sales table with unique keys and return a function that appends a file."""

    def append_sales(*rows):
        path = tmp_path / "sales_transactions.parquet" / f"{uuid.uuid4().hex}.parquet"
        write_table(path, "sales_transactions", rows)

    append_sales(
        *(
            make_sale(f"t{n}", timestamp_at(1), product_id=f"p{n}")
            for n in range(STORED_SALES_COUNT)
        )
    )
    return append_sales


def test_stream_shuffles_only_micro_batch_transactions(spark, tmp_path, deliver):
    dirs = str(tmp_path), str(tmp_path / "out")
    stream_latest_transactions(spark, *dirs)
    for load_day in (5, 6):
        deliver(
            make_sale("t7", timestamp_at(1), qty=load_day, load_date=day(load_day)),
            make_sale("new", timestamp_at(load_day)),
        )
        with counted_rows(spark) as row_counts:
            result_df = stream_latest_transactions(spark, *dirs)
        assert 0 < row_counts["shuffled"] < 100
    changed_rows = rows_of(
        result_df.filter("times_seen > 1"), "transaction_id", "qty", "times_seen"
    )
    assert changed_rows == [("new", 1, 2), ("t7", 6, 3)]
    assert result_df.count() == STORED_SALES_COUNT + 1


@pytest.mark.usefixtures("deliver")
def test_csv_upsert_shuffles_only_incoming_transactions(spark, tmp_path):
    lines = []
    for export_id in (1, 2, 3):
        file_lines = [POS_HEADER, f"t{export_id},2024-01-05 10:00:00,p,1.50,9,,,s,"]
        lines += [
            (f"export_{export_id}.csv", line_no, text)
            for line_no, text in enumerate(file_lines, 1)
        ]
        write_table(tmp_path / "sales_csv_lines.parquet", "sales_csv_lines", lines)
        with counted_rows(spark) as row_counts:
            result_df = loading.sales_csv_upsert(
                spark, str(tmp_path), str(tmp_path / "out")
            )
        assert (row_counts["shuffled"] < 100) == (export_id > 1)
    assert rows_of(result_df.filter("qty = 9"), "transaction_id") == [
        ("t1",),
        ("t2",),
        ("t3",),
    ]


def test_nightly_merge_computes_delivery_stamps_once_and_shuffles_only_affected_rows(
    spark, tmp_path, deliver, monkeypatch
):
    dirs = (str(tmp_path), str(tmp_path / "out"))
    stamp_calls = []
    delivery_stamps = loading.delivery_stamps
    loading.daily_demand_nightly_merge(spark, *dirs)
    deliver(
        make_sale("late", timestamp_at(1), product_id="p3", qty=4, load_date=day(9)),
        make_sale("new", timestamp_at(8)),
    )
    monkeypatch.setattr(
        loading,
        "delivery_stamps",
        lambda df: stamp_calls.append(1) or delivery_stamps(df),
    )
    with counted_rows(spark) as row_counts:
        result_df = loading.daily_demand_nightly_merge(spark, *dirs)

    # Expect one scan of the load dates and one of the stored month.
    assert (
        len(stamp_calls) == 1
        and STORED_SALES_COUNT < row_counts["read"] < 2.1 * STORED_SALES_COUNT
    )
    assert row_counts["shuffled"] < 100
    changed_rows = rows_of(
        result_df.filter(col("action") != "unchanged"), "action", "daily_qty"
    )
    assert changed_rows == [("inserted", 1), ("updated", 5)]
