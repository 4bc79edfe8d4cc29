"""Collect input and shuffle row counts from Spark's stage metrics."""

from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError


@contextmanager
def counted_rows(spark):
    """Yield ``read`` and ``shuffled`` row counts for stages run in the block, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    totals = {"read": 0, "shuffled": 0}
    first_stage_id = sc.dagScheduler().nextStageId()
    yield totals
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        # Long sessions evict skipped stages from the status store; those stages processed no rows.
        with suppress(Py4JJavaError):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            totals["read"] += stage.inputRecords()
            totals["shuffled"] += stage.shuffleWriteRecords()
