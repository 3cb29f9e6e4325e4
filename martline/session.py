"""SparkSession factory with defaults tuned for these jobs. Every job also runs on an externally created session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions, Spark otherwise reports average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Loads rebuild their query plans every minute; capturing a call site per expression slows that down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One batch generates more classes than the default codegen cache holds, so every batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, each listing of the landing zone launches one task per subdirectory, up to 10,000.
    LISTING_TASKS_SETTING: "256",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
