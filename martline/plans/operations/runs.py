"""Health reports for scheduled loads and their tables. When given a store, the run reports read its run log."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.clock import EPOCH, timestamp_ntz_lit, seconds_between
from martline.operators.keyed import alias_columns, union_by_name
from martline.operators.ordered import (
    lead_monotonic,
    min_after,
    sum_after,
    with_running_aggregates,
)
from martline.operators.slices import sampled_ordering
from martline.orders.marts import MART_TABLES
from martline.sources.inputs import read_table
from martline.sources.runlog import FAILED, SUCCEEDED, logged_days, read_runs
from martline.sources.store import Store
from martline.sources.tables import (
    ACCOUNT_VERSIONS,
    ACCOUNTS_RAW,
    ORDER_CHANGES,
    ORDERS_RAW,
    REJECTED_RECORDS,
    TASK_RUNS,
)

_LOAD_KEYS = ["deployment", "name"]
_RUN_ORDER = ["scheduled_time", "run_id"]


def table_health_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the raw tables, change feed, marts, dead-letter table and account history."""
    counts = [
        read_table(spark, data_dir, table).select(
            F.lit(table.name).alias("metric"), F.count("*").alias("row_count")
        )
        for table in (
            ORDERS_RAW,
            ORDER_CHANGES,
            *MART_TABLES,
            REJECTED_RECORDS,
            ACCOUNTS_RAW,
        )
    ]
    history_metrics = {
        ACCOUNT_VERSIONS.name: F.count("*"),
        "current_versions": F.count_if("is_current"),
        "expired_versions": F.count_if(~F.col("is_current")),
    }
    version_counts = read_table(spark, data_dir, ACCOUNT_VERSIONS).select(
        *alias_columns(history_metrics)
    )
    return union_by_name(
        [
            *counts,
            version_counts.unpivot([], list(history_metrics), "metric", "row_count"),
        ]
    )


def _latest_scheduled_time(runs: DataFrame) -> datetime:
    return runs.agg(F.max("scheduled_time")).first()[0] or EPOCH


def recent_task_runs(
    spark: SparkSession, data_dir: str, hours: int = 2, now: datetime | None = None
) -> DataFrame:
    """Return runs from the last ``hours`` with their errors, ranked newest first per deployment and load.

    ``now`` defaults to the latest scheduled time. For a store's run log, only the relevant days are read.
    """
    store = Store(spark, data_dir)
    log_dates = logged_days(store)

    def read_runs_since(start_date: date) -> DataFrame:
        return (
            TASK_RUNS.conform(read_runs(store, start_date))
            if log_dates
            else read_table(spark, data_dir, TASK_RUNS)
        )

    cutoff = (
        now or _latest_scheduled_time(read_runs_since(max(log_dates, default=date.min)))
    ) - timedelta(hours=hours)
    runs = read_runs_since(cutoff.date()).drop("rows_staged")
    recent = runs.filter(F.col("scheduled_time") >= timestamp_ntz_lit(cutoff))
    ranked = with_running_aggregates(
        recent,
        sampled_ordering(recent, _LOAD_KEYS, _RUN_ORDER),
        newer=sum_after(F.lit(1)),
    )
    return ranked.selectExpr(*runs.columns, "newer + 1 AS position")


def task_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed runs into outages, each with its first error and recovery time.

    Only a successful run ends an outage, so failures are grouped by the next successful run.
    """
    finished_runs = read_table(spark, data_dir, TASK_RUNS).filter(
        F.col("state").isin(SUCCEEDED, FAILED)
    )
    success = F.when(F.col("state") == SUCCEEDED, F.struct(*_RUN_ORDER))
    return (
        with_running_aggregates(
            finished_runs,
            sampled_ordering(finished_runs, _LOAD_KEYS, _RUN_ORDER),
            recovery=min_after(success),
        )
        .filter(F.col("state") == FAILED)
        .groupBy(*_LOAD_KEYS, "recovery")
        .agg(
            F.min(F.struct(*_RUN_ORDER, "error_message")).alias("first"),
            F.max("scheduled_time").alias("last_failed_at"),
            F.count("*").alias("failed_runs"),
        )
        .selectExpr(
            "first.run_id AS first_run_id",
            *_LOAD_KEYS,
            "first.scheduled_time AS started_at",
            "last_failed_at",
            "failed_runs",
            "first.error_message AS first_error",
            "recovery.scheduled_time AS recovered_at",
        )
    )


def missed_task_runs(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Find gaps in each load's one-minute schedule since its first run, such as when the load was suspended.

    A gap still open at ``now`` (by default, the latest scheduled time of any load) has a null ``resumed_at``.
    """
    minute = F.expr("INTERVAL 1 MINUTE")
    schedule = read_table(spark, data_dir, TASK_RUNS).select(
        *_LOAD_KEYS, "scheduled_time"
    )
    ordering = sampled_ordering(schedule, _LOAD_KEYS, ["scheduled_time"])
    gap_start = F.col("scheduled_time")
    gap_end = F.coalesce(
        "resumed_at",
        timestamp_ntz_lit(now or _latest_scheduled_time(schedule)) + minute,
    )
    return (
        with_running_aggregates(
            schedule.distinct(), ordering, resumed_at=lead_monotonic("scheduled_time")
        )
        .select(
            *_LOAD_KEYS,
            (gap_start + minute).alias("first_missed"),
            "resumed_at",
            (F.floor(seconds_between(gap_start, gap_end) / 60) - 1)
            .cast("bigint")
            .alias("missed_minutes"),
        )
        .filter("missed_minutes > 0")
    )


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of duration on batch size per load and estimate the largest batch that runs in a minute."""
    # Rounding errors give constant values a tiny variance, so Spark's own zero-variance check is not enough.
    size_varies, duration_varies = (
        F.min(name) < F.max(name) for name in ("rows_staged", "seconds")
    )
    slope = F.when(duration_varies, F.regr_slope("seconds", "rows_staged")).otherwise(
        0.0
    )
    return (
        read_table(spark, data_dir, TASK_RUNS)
        .filter((F.col("state") == SUCCEEDED) & F.isnotnull("rows_staged"))
        .filter("completed_time >= scheduled_time")
        .withColumn(
            "seconds", seconds_between(F.col("scheduled_time"), F.col("completed_time"))
        )
        .groupBy("name")
        .agg(
            F.count("*").alias("runs"),
            F.when(size_varies, F.regr_intercept("seconds", "rows_staged")).alias(
                "base_seconds"
            ),
            F.when(size_varies, slope).alias("seconds_per_row"),
        )
        .withColumn(
            "rows_per_minute",
            F.expr(
                "if(seconds_per_row > 0, (60 - base_seconds) / seconds_per_row, NULL)"
            ),
        )
    )
