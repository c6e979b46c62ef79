"""SparkSession factory shared by the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run generates far more classes than the default 100 cache entries, many of them twice.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With artifact isolation, a streaming query recompiles its generated code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The config is for tuning only and does not affect results."""
    builder = SparkSession.builder.appName("salesmart").config(
        map={**DEFAULT_SPARK_CONFIG, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
