"""Tests for CSV I/O, POS export parsing, keyed tables and incremental merges."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.comparison import assert_matches_sql, rows_of
from tests.sample_tables import timestamp_at, day, make_sale, write_table
from tillwise.operators.merging import (
    build_initial_sales,
    month_partition,
    get_sales_upserts,
)
from tillwise.plans import customers, features, loading, loading_sql
from tillwise.plans.shared_sql import DAILY_DEMAND
from tillwise.sources.csv_files import csv_path, read_csv, write_csv
from tillwise.sources.files import Journal
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.outputs import OUTPUT_ROOT_SETTING, Outputs
from tillwise.sources.schemas import SALE_COLUMNS, SCHEMAS
from tillwise.sources.tables import RetailTables, TableFolder
from tillwise.sources.till_exports import accepted_sales, parse_till_lines
from tillwise.streaming.jobs import stream_daily_demand

SPECIAL_CHAR_STRINGS = [" a ", "a,b", '"', '""', 'x"y', "\\", '\\"', "#", "null"]
EDGE_CASE_STRINGS = [
    *SPECIAL_CHAR_STRINGS,
    "a\nb",
    "a\r\nb",
    "\r",
    "a\0b",
    "\ufeff",
    "ก😀",
]


def test_csv_round_trip_preserves_edge_case_strings(spark, frame, tmp_path):
    schema = "text string, number int"
    rows = [(text, number) for number, text in enumerate(EDGE_CASE_STRINGS)]
    write_csv(frame(schema, ("stale", 0)), str(tmp_path), "notes")
    write_csv(
        frame(schema, *rows, *rows, ("", -1), (None, None)), str(tmp_path), "notes"
    )
    loaded_df = read_csv(spark, csv_path(str(tmp_path), "notes"), schema, crlf=False)
    assert rows_of(loaded_df) == [(None, None), (None, -1), *sorted(rows * 2)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_with_bom_resolves_columns_by_name(spark, tmp_path, line_end):
    lines = [
        "transaction_id,sum,qty,price,datetime,product_id,customer_id,promotion_id,store_id,po_id",
        "t1,3.0,2,1.5,2024-03-10 02:30:00,p1,c1,,s1,o1",
    ]
    path = tmp_path / "till.csv"
    path.write_bytes(line_end.join([*lines, ""]).encode("utf-8-sig"))
    tables = RetailTables(
        spark, TableFolder("unused", "csv", {"sales_transactions": str(path)})
    )
    sale_time = dt.datetime(2024, 3, 10, 2, 30)
    assert rows_of(tables.sales) == [
        ("t1", sale_time, "p1", 1.5, 2, "c1", None, "s1", "o1", None)
    ]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "content",
    [
        "a,b\nx,1\ny,2\r\n",
        "a,b\r\nx,1\ny,2\n",
        'a,b\nx,"1"\r\n   \n\r\ny,"2"',
        "\ufeffa,b\r\nx,1\r\ny,2\r\n \r\n",
    ],
)
def test_line_endings_and_blank_lines_do_not_affect_values(
    spark, tmp_path, content, multiline
):
    path = tmp_path / "mixed.csv"
    path.write_bytes(content.encode())
    loaded_df = read_csv(spark, str(path), "a string, b string", multiline)
    assert rows_of(loaded_df) == [("x", "1"), ("y", "2")]
    assert loaded_df.count() == 2


@pytest.mark.parametrize("multiline", [True, False])
def test_small_csv_has_single_partition_only_in_multiline_mode(
    spark, tmp_path, session_settings, multiline
):
    session_settings({"spark.sql.files.maxPartitionBytes": "200"})
    lines = (f'{number},"a, ""b"""' + "\r" * (number % 2) for number in range(50))
    path = tmp_path / "notes.csv"
    path.write_bytes("\n".join(["number,note", *lines, ""]).encode("utf-8-sig"))

    loaded_df = read_csv(spark, str(path), "number int, note string", multiline)
    assert (loaded_df.rdd.getNumPartitions() == 1) == multiline
    assert rows_of(loaded_df) == [(number, 'a, "b"') for number in range(50)]


@pytest.mark.parametrize(
    "record, multiline",
    [
        ("many,x", True),
        ("many,x", False),
        ("1", True),
        ("1,x,y", False),
        ('1,"x\n2"', False),
    ],
)
def test_csv_missing_columns_and_malformed_records_raise(
    spark, tmp_path, record, multiline
):
    path = tmp_path / "counts.csv"
    path.write_text(f"qty,note\n{record}\n")
    with pytest.raises(ValueError, match="lacks the columns price"):
        read_csv(spark, str(path), "qty int, price double", multiline)
    with pytest.raises(Exception, match="(?i)malformed.record"):
        read_csv(spark, str(path), "qty int", multiline).filter("qty > 5").count()


@pytest.mark.parametrize("query", [features.daily_demand, stream_daily_demand])
def test_missing_parquet_column_raises(spark, sales_of, tmp_path, query):
    sales_of(make_sale("t", timestamp_at(1))).drop("qty").write.parquet(
        f"{tmp_path}/sales_transactions.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns qty"):
        query(spark, str(tmp_path))


def test_parquet_read_conforms_to_declared_schema(spark, sales_of, tmp_path):
    sales_df = sales_of(make_sale("t", timestamp_at(1)))
    for dtype in ("int", "short"):
        source_df = sales_df.select(*sales_df.columns[::-1], lit(1).alias("extra"))
        source_df = source_df.withColumn("qty", col("qty").cast(dtype))
        source_df.write.parquet(f"{tmp_path}/{dtype}/sales_transactions.parquet")
        loaded_df = RetailTables(spark, f"{tmp_path}/{dtype}").sales
        assert (loaded_df.dtypes, rows_of(loaded_df)) == (
            sales_df.dtypes,
            rows_of(sales_df),
        )


def test_runs_with_shared_output_root_overwrite_and_resume(
    spark, tmp_path, session_settings
):
    def add_sale_and_run_jobs(dataset, transaction_id):
        path = (
            tmp_path
            / dataset
            / "sales_transactions.parquet"
            / f"{transaction_id}.parquet"
        )
        write_table(
            path, "sales_transactions", [make_sale(transaction_id, timestamp_at(1))]
        )
        customers.customer_segments_job(spark, str(tmp_path / dataset))
        return rows_of(
            stream_daily_demand(spark, str(tmp_path / dataset)), "sales_rows"
        )

    session_settings({OUTPUT_ROOT_SETTING: str(tmp_path / "out")})
    assert [
        add_sale_and_run_jobs("one", "a"),
        add_sale_and_run_jobs("one", "b"),
        add_sale_and_run_jobs("two", "c"),
    ] == [[(1,)], [(2,)], [(1,)]]
    first_output_dir, _ = sorted((tmp_path / "out").iterdir())
    published_df = Outputs(spark, str(first_output_dir)).published(
        "customer_segments", "frequency int"
    )
    assert rows_of(published_df) == [(2,)]
    assert (
        len(
            list(first_output_dir.glob("streams/daily_demand/checkpoint/commits/[0-9]"))
        )
        == 2
    )


def make_pos_line(**overrides):
    defaults = dict(
        zip(
            SALE_COLUMNS,
            ["t", "2024-01-05 10:00:00", "p", "1.50", "2", "", "", "s", ""],
        )
    )
    return ",".join((defaults | overrides).values())


def test_pos_line_status_reports_first_failed_validation(frame):
    # The malformed lines are synthetic test data.
    invalid_times = [
        "2023-02-29 10:00:00",
        "2024-1-05 10:00:00",
        "2024-01-05T10:00:00",
        "2024-01-05",
    ]
    invalid_times += [
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
        "2024-01-05 10:00:00 ",
    ]
    lines_by_status = {
        "ok": [
            make_pos_line(price="-007.5", qty="-2147483648.0"),
            make_pos_line(price='"1"', qty='""', datetime='"2024-02-29 00:00:00"'),
            make_pos_line(po_id='"' + 'a "" ,' * 100_000 + '"'),
        ],
        "bad_shape": [
            " ",
            make_pos_line(po_id="a,b"),
            *(
                make_pos_line(product_id=text)
                for text in ['"', 'a"b', '"a"b', ' "a"', '"a""']
            ),
        ],
        "missing_required": [
            make_pos_line(transaction_id='""'),
            make_pos_line(store_id="", qty="x"),
        ],
        "bad_datetime": [
            make_pos_line(datetime=text, price="x") for text in invalid_times
        ],
        "bad_number": [
            *(
                make_pos_line(price=text)
                for text in ["1.", ".5", "+1", "1e3", "NaN", '"1,5"', "๑"]
            ),
            *(
                make_pos_line(qty=text)
                for text in ["2.5", "2.00", " 2", "2147483648", "-"]
            ),
        ],
    }
    expected = sorted(
        (line, status) for status, lines in lines_by_status.items() for line in lines
    )
    input_rows = [
        ("export.csv", line_no, line) for line_no, (line, _) in enumerate(expected)
    ]
    parsed_df = parse_till_lines(frame(SCHEMAS["sales_csv_lines"], *input_rows))
    assert rows_of(parsed_df, "line", "status") == expected


def test_ingest_writes_valid_sales_and_quarantines_invalid_lines(
    spark, awkward_dir, tmp_path
):
    loading.sales_csv_ingest(spark, awkward_dir, str(tmp_path))
    (run_dir,) = tmp_path.glob("runs/sales_csv_ingest/*")
    assert spark.read.parquet(str(run_dir / "accepted_sales")).count() == 5
    quarantined_rows = rows_of(
        spark.read.parquet(str(run_dir / "quarantine")), "line_no", "status", "line"
    )
    assert len(quarantined_rows) == 5
    assert quarantined_rows[0] == (
        8,
        "bad_shape",
        "t2,2024-03-01 10:00:00,p2,1,1,c1,,s1",
    )


def test_keyed_table_keeps_latest_row_per_key_after_compaction(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_share=2.5)
    expected = {}
    for step, keys in enumerate(
        [["a", None], ["b"], ["b", None], [], ["a", "c"], ["c"]]
    ):
        table.upsert(
            frame("key string, step int", *[(key, step) for key in keys]),
            f"step.{step}",
        )
        expected |= dict.fromkeys(keys, step)
        assert sorted(rows_of(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert table.last_label() == f"step.{step}"

    superseded_dirs = {
        Path(folder).parent.name for folder in table.superseded_folders()
    }
    assert len(superseded_dirs) == 4
    assert not superseded_dirs & {
        Path(file).parents[1].name for file in table.read().inputFiles()
    }


def test_compaction_rewrites_only_modified_partitions(spark, frame, tmp_path):
    schema = "date date, qty int"
    table = KeyedTable(spark, str(tmp_path), ["date"], month_partition())
    table.upsert(frame(schema, (day(1), 1), (day(40), 2), (day(70), 3)), "first")
    files_before = set(table.read().inputFiles())
    updates_df = frame(schema, (day(40), 5))
    assert rows_of(table.read(matching=updates_df)) == [(day(40), 2)]

    table.upsert(updates_df, "second")
    files_after = set(table.read().inputFiles())
    assert rows_of(table.read(), "qty") == [(1,), (3,), (5,)]
    assert len(files_after) == 3
    assert {Path(file).parent.name for file in files_before ^ files_after} == {
        "part=2024-02"
    }


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(100_000), "first")
    for step in range(3):
        table.upsert(spark.range(step, step + 1), "later")
    assert not table.superseded_folders()
    assert table.read().count() == 100_000


def test_journal_returns_last_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.last() is None
    assert [(journal.append(f"é{n}"), journal.last()) for n in range(9)] == [
        (n + 1, f"é{n}") for n in range(9)
    ]


def test_failed_upsert_leaves_table_unchanged(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(frame("id bigint", (-1,)), "good")
    failing_df = spark.range(8).filter(assert_true(col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        table.upsert(failing_df, "bad")
    assert (table.last_label(), rows_of(table.read())) == ("good", [(-1,)])


@pytest.mark.parametrize(
    "job, sql",
    [
        (loading.sales_csv_upsert, loading_sql.SALES_CSV_UPSERT),
        (loading.daily_demand_nightly_merge, loading_sql.DAILY_DEMAND_NIGHTLY_MERGE),
    ],
    ids=["sales", "daily_demand"],
)
def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, job, sql
):
    original_append = Journal.append

    def fail_before_second_commit(journal, record):
        if len(journal):
            raise InterruptedError
        original_append(journal, record)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "append", fail_before_second_commit)
        job(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), sql, awkward_dir)


def test_nightly_merge_backfills_missed_loads(spark, awkward_dir, tmp_path):
    keys = ["product_id", "store_id", "date"]
    table = KeyedTable(spark, str(tmp_path), keys, month_partition())
    sales_df = RetailTables(spark, awkward_dir).sales
    for run_day in (20, 21, 90, 21, 200):
        loading.merge_daily_loads(
            table, sales_df, loading.delivery_stamps(sales_df), day(run_day)
        )
    assert_matches_sql(
        table.read().select(*keys, "daily_qty"), DAILY_DEMAND, awkward_dir
    )


def test_merge_handles_inserts_and_deletes_in_processed_loads(spark, tmp_path):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def write_sales(name, *rows):
        path = data_dir / "sales_transactions.parquet" / f"{name}.parquet"
        write_table(path, "sales_transactions", rows)

    def run_merge():
        merged_df = loading.daily_demand_nightly_merge(
            spark, str(data_dir), str(output_dir)
        )
        assert_matches_sql(
            merged_df, loading_sql.DAILY_DEMAND_NIGHTLY_MERGE, str(data_dir)
        )
        return rows_of(merged_df, "date", "daily_qty")

    write_sales(
        "a", make_sale("t1", timestamp_at(1)), make_sale("t2", timestamp_at(40), qty=2)
    )
    assert run_merge() == [(day(1), 1), (day(40), 2)]
    write_sales(
        "b",
        make_sale("t3", timestamp_at(40), qty=4),
        make_sale("t4", timestamp_at(3), qty=8, load_date=day(41)),
    )
    write_sales("c", make_sale("t5", timestamp_at(1), qty=16))
    assert run_merge() == [(day(1), 17), (day(3), 8), (day(40), 6)]

    files_before = set(output_dir.rglob("*"))
    assert run_merge() == [(day(1), 17), (day(3), 8), (day(40), 6)]
    assert set(output_dir.rglob("*")) == files_before
    write_sales("b", make_sale("t3", timestamp_at(40), qty=5))
    assert run_merge() == [(day(1), 17), (day(40), 7)]

    write_sales(
        "d",
        make_sale("t6", timestamp_at(70), qty=32),
        make_sale("t7", timestamp_at(1), qty=64, load_date=day(71)),
    )
    assert run_merge() == [(day(1), 81), (day(40), 7), (day(70), 32)]
    write_sales("d")
    assert run_merge() == [(day(1), 17), (day(40), 7)]
    for name in "abc":
        write_sales(name)
    assert run_merge() == []


def test_older_export_does_not_overwrite_newer_records(spark, awkward_dir, tmp_path):
    tables = RetailTables(spark, awkward_dir)
    accepted_df = accepted_sales(
        parse_till_lines(tables.load("sales_csv_lines")).checkpoint()
    )
    target_table = KeyedTable(spark, str(tmp_path), ["transaction_id"])
    target_table.upsert(build_initial_sales(tables.sales), "opening")
    for file_name in ("export_2.csv", "export_1.csv"):
        export_df = accepted_df.filter(col("file_name") == file_name)
        target_table.upsert(
            get_sales_upserts(target_table.read(), export_df), file_name
        )
    assert_matches_sql(
        target_table.read().drop("source_line"),
        loading_sql.SALES_CSV_UPSERT,
        awkward_dir,
    )


def test_run_log_and_latest_model_exclude_unfinished_runs(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    first_run, second_run, _unfinished_run = (
        outputs.start_run("job") for _ in range(3)
    )
    with pytest.raises(FileNotFoundError):
        outputs.latest_model_folder("job")

    first_run.finish({"trees": {"depth": 7}}, {"rmse": 1.5, "mape": None})
    second_run.finish({}, {})
    assert outputs.latest_model_folder("job") == second_run.model_folder
    logged_runs = outputs.run_log().orderBy("run_id").collect()
    assert [row.run_id for row in logged_runs] == [first_run.run_id, second_run.run_id]
    assert logged_runs[0].parameters == {"trees.depth": "7"}
    assert logged_runs[0].metrics == {"rmse": 1.5, "mape": None}
