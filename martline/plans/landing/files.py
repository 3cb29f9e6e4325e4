"""Reports on landed files, built from the landing lines and file events tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.logic import is_true
from martline.functions.text import is_blank, matches_fully
from martline.functions.variant import DOCUMENT, with_parsed_json
from martline.operators.keyed import lookup_join, union_by_name
from martline.sources.inputs import open_store, read_table, repartition_small_scan
from martline.sources.landing import ACCOUNT_FILES, ORDER_FILES
from martline.sources.tables import FILE_EVENTS, LANDING_LINES
from martline.streaming.ingest import QUARANTINE


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its size and the ingest path patterns it matches, if any."""
    return (
        read_table(spark, data_dir, LANDING_LINES)
        .selectExpr(
            "file_path", "line_no", "landed_at", "octet_length(line) + 1 AS size"
        )
        .distinct()
        .groupBy("file_path")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count("*").alias("line_count"),
            F.sum("size").alias("size_bytes"),
        )
        .withColumn("for_orders", matches_fully("file_path", ORDER_FILES))
        .withColumn("for_accounts", matches_fully("file_path", ACCOUNT_FILES))
    )


def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed, non-blank lines and return them with each file's total and malformed line counts."""
    lines = read_table(spark, data_dir, LANDING_LINES).filter(
        matches_fully("file_path", ORDER_FILES, ACCOUNT_FILES)
    )
    malformed = with_parsed_json(repartition_small_scan(lines), "line").filter(
        DOCUMENT.is_absent() & ~is_blank("line")
    )
    quarantined = open_store(spark, store_dir).publish(
        QUARANTINE, malformed.select(*QUARANTINE.columns).distinct()
    )
    counts_by_file = (
        union_by_name(
            [
                lines.select("file_path", "line_no").distinct(),
                quarantined.selectExpr("file_path", "1 AS malformed"),
            ]
        )
        .groupBy("file_path")
        .agg(
            F.count("line_no").alias("file_lines"),
            F.count("malformed").alias("file_malformed"),
        )
    )
    return lookup_join(quarantined, counts_by_file, ["file_path"])


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order or account file as LOADED, FAILED, PENDING or MISSED (needs a catch-up load)."""

    def event_time_for(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("event_time"))

    created_at = event_time_for("CREATED")
    loaded_at = event_time_for("LOADED")
    state = (
        F.when(F.count(loaded_at) > 0, "LOADED")
        .when(F.count(event_time_for("LOAD_FAILED")) > 0, "FAILED")
        .when(F.count(event_time_for("NOTIFIED")) > 0, "PENDING")
        .otherwise("MISSED")
    )
    return (
        read_table(spark, data_dir, FILE_EVENTS)
        .filter(matches_fully("file_path", ORDER_FILES, ACCOUNT_FILES))
        .drop("size_bytes")
        .distinct()
        .groupBy("file_path")
        .agg(
            state.alias("state"),
            F.min(created_at).alias("created_at"),
            F.min(loaded_at).alias("loaded_at"),
            F.count(loaded_at).alias("load_count"),
            is_true(F.max(created_at) > F.max(loaded_at)).alias("changed_since_load"),
        )
    )
