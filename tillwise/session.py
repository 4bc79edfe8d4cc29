"""SparkSession builder with defaults tuned for tillwise jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # One product, store or card can make up a third of sales, so always split skewed join partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs checkpoint every iteration; let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Jobs generate more classes than the default codegen cache holds, and reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The library also works with externally created sessions."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("tillwise").config(map=options).getOrCreate()
