"""Streams end in the same table whatever the order of arrival, and through stops and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql
from tests.sample_tables import make_edge_case_tables, write_table, write_tables
from tillwise.streaming import jobs, jobs_sql, runner

STREAMS = {
    jobs.stream_daily_demand: ("sales_transactions", jobs_sql.DAILY_DEMAND_WITH_ROWS),
    jobs.stream_latest_transactions: (
        "sales_transactions",
        jobs_sql.LATEST_TRANSACTIONS,
    ),
    jobs.stream_customer_rfm: ("sales_transactions", jobs_sql.CUSTOMER_RFM),
    jobs.stream_sale_quality_counts: (
        "sales_transactions",
        jobs_sql.SALE_QUALITY_COUNTS,
    ),
    jobs.stream_pair_scoring: ("score_requests", jobs_sql.PAIR_SCORES),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_arrivals_and_a_crash_change_nothing(
    spark, tmp_path, monkeypatch, job
):
    source, sql = STREAMS[job]
    tables = make_edge_case_tables()
    rows = tables.pop(source)
    random.Random(5).shuffle(rows)
    data_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(runner, "MAX_FILES_PER_BATCH", 1)

    def arrive(part):
        write_table(
            tmp_path / f"in/{source}.parquet/{part}.parquet", source, rows[part::3]
        )

    drain = runner._drain

    def crash_after_storing(stream, folder, store):
        def store_and_crash(batch, label):
            store(batch, label)
            raise InterruptedError

        drain(stream, folder, store_and_crash)

    arrive(0)
    assert_matches_sql(job(spark, data_dir, output_dir), sql, data_dir)

    arrive(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(runner, "_drain", crash_after_storing)
        job(spark, data_dir, output_dir)

    arrive(2)
    assert_matches_sql(job(spark, data_dir, output_dir), sql, data_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), sql, data_dir)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_is_empty_until_its_first_file_arrives(spark, tmp_path, job):
    source, sql = STREAMS[job]
    tables = make_edge_case_tables()
    rows = tables.pop(source)
    data_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    (tmp_path / f"in/{source}.parquet").mkdir()
    nothing = job(spark, data_dir, output_dir)
    assert nothing.collect() == []

    write_table(tmp_path / f"in/{source}.parquet/0.parquet", source, rows)
    filled = job(spark, data_dir, output_dir)
    assert filled.dtypes == nothing.dtypes
    assert_matches_sql(filled, sql, data_dir)


def test_a_stream_leaves_the_session_as_it_found_it(spark, awkward_dir):
    before = spark.conf.getAll
    jobs.stream_customer_rfm(spark, awkward_dir)
    assert spark.conf.getAll == before
    assert not spark.streams.active


def test_scores_are_only_ever_appended(spark, tmp_path):
    tables = make_edge_case_tables()
    requests = tables.pop("score_requests")
    data_dir = write_tables(tmp_path / "in", tables)
    files = []
    for part in range(2):
        file = tmp_path / f"in/score_requests.parquet/{part}.parquet"
        write_table(file, "score_requests", requests[part::2])
        scores = jobs.stream_pair_scoring(spark, data_dir, str(tmp_path / "out"))
        files.append(set(scores.inputFiles()))
    assert files[0] < files[1]
    assert spark.read.parquet(*files[1]).count() == len(requests)
