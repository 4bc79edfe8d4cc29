"""Test corpus operator execution: JVM-only plans, disabled broadcasts and executor loss."""

import re

import pyarrow as pa
import pytest

from tests.comparison import rows_of
from tillwise import workspace
from tillwise.llm import pii, queries
from tillwise.llm.queries import read_table
from tillwise.llm.staging import BATCH_BYTES, use_small_batches

NATIVE_PLANS = {
    "chat": lambda spark, data_dir: queries.compute_conversation_digests(
        read_table(spark, data_dir, "conversations")
    ),
    "votes": lambda spark, data_dir: pii.find_candidate_spans(
        read_table(spark, data_dir, "documents")
    ),
    "spans": queries.personal_data_spans,
    "mixing": queries.mixed_documents,
}


@pytest.mark.parametrize("name", NATIVE_PLANS)
def test_native_plans_run_no_python_on_executors(spark, small_dir, name):
    plan = (
        NATIVE_PLANS[name](spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batch_sizes(batches):
        yield pa.record_batch({"bytes": [batch.nbytes for batch in batches]})

    texts = spark.range(200, numPartitions=1).selectExpr(
        "repeat(id % 10, 100000) AS text"
    )
    with use_small_batches(spark):
        sizes = [
            size
            for (size,) in texts.mapInArrow(measure_batch_sizes, "bytes long").collect()
        ]
    assert sum(sizes) >= 20_000_000
    assert max(sizes) < 1.1 * BATCH_BYTES


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.near_duplicates,
        queries.packed_pieces,
        queries.personal_data_spans,
        queries.repeated_bytes,
        queries.mixed_documents,
        queries.nearest_neighbours,
        queries.vector_codes,
        queries.aligned_tokens,
        queries.language_model_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_without_broadcast_and_after_executor_loss(
    spark, small_dir, monkeypatch, session_settings, query
):
    settings_before = spark.conf.getAll
    expected = rows_of(query(spark, small_dir))
    assert spark.conf.getAll == settings_before

    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    result = query(spark, small_dir)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows_of(result) == expected
