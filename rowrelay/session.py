"""Optional Spark session settings tuned for wide, generated query plans."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # The JVM won't JIT-compile larger methods, which whole-stage codegen can emit for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single service batch uses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Without this, checkpoint files accumulate until a long-running service stops.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(name: str = "rowrelay") -> SparkSession.Builder:
    """Return a builder with ``SETTINGS``, leaving master, memory and shared dirs to the cluster."""
    return SparkSession.builder.appName(name).config(map=SETTINGS)
