"""Build a Spark session with the configuration that the library's query plans are designed for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    # Adaptive query execution uses runtime statistics to size shuffles, pick broadcast joins and split skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A run repeats the same few plans for every table and day; the default 100-entry codegen cache is too small.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("vaultweave").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
