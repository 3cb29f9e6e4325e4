"""Balance and status reports over time. Duplicate and overlapping versions are counted as is, unless noted."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.clock import seconds_between
from martline.functions.logic import all_not_null
from martline.operators.intervals import (
    daily_totals,
    has_duration,
    merge_intervals,
    totals_timeline,
    with_totals_at,
)
from martline.sources.inputs import read_table
from martline.sources.tables import ACCOUNT_VERSIONS, MART_ORDERS

_BALANCE_METRIC_COLUMNS = (
    "versions",
    "CAST(total_balance AS decimal(38,2)) AS total_balance",
)


def _balance_metrics() -> dict[str, Column]:
    """Return the values that a version contributes to the totals during its validity interval."""
    return {"versions": F.lit(1), "total_balance": F.col("balance")}


def branch_daily_balances(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 4, 1),
    last_day: date = date(2026, 7, 10),
) -> DataFrame:
    """Return the count and total balance of the versions valid at each midnight, per branch and status."""
    versions = read_table(spark, data_dir, ACCOUNT_VERSIONS)
    totals = daily_totals(
        versions, ["branch", "status"], _balance_metrics(), first_day, last_day
    )
    return totals.filter("versions > 0").selectExpr(
        "day AS as_of_date", "branch", "status", *_BALANCE_METRIC_COLUMNS
    )


def account_average_balance(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2026, 4, 1),
    last_month: date = date(2026, 7, 1),
) -> DataFrame:
    """Return the time-weighted average, minimum and maximum balance per account and month."""
    from_month = F.trunc(
        F.greatest(F.to_date("valid_from"), F.lit(first_month)), "month"
    )
    to_month = F.trunc(F.least(F.to_date("valid_to"), F.lit(last_month)), "month")
    start = F.greatest("valid_from", F.col("month").cast("timestamp_ntz"))
    end = F.least("valid_to", F.add_months("month", 1).cast("timestamp_ntz"))
    covered_seconds = F.sum("seconds").cast("double")
    return (
        read_table(spark, data_dir, ACCOUNT_VERSIONS)
        .filter(
            has_duration()
            & all_not_null(["account_id", "balance"])
            & (from_month <= to_month)
        )
        .withColumn(
            "month",
            F.explode(F.sequence(from_month, to_month, F.expr("INTERVAL 1 MONTH"))),
        )
        .filter(start < end)
        .withColumn("seconds", seconds_between(start, end))
        .groupBy("account_id", "month")
        .agg(
            (covered_seconds / timedelta(days=1).total_seconds()).alias("covered_days"),
            (
                F.sum(F.col("balance") * F.col("seconds")).cast("double")
                / covered_seconds
            ).alias("average_balance"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
        )
    )


def account_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods that each account spent in one status, ignoring balance and branch changes."""
    keys = ["account_id", "status"]
    periods = merge_intervals(
        read_table(spark, data_dir, ACCOUNT_VERSIONS).filter(all_not_null(keys)), keys
    )
    return periods.withColumnsRenamed(
        {"valid_from": "spell_from", "valid_to": "spell_to", "intervals": "versions"}
    )


def account_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct status transitions and the distinct accounts involved, per month and status pair."""
    versions = read_table(spark, data_dir, ACCOUNT_VERSIONS)
    ends = versions.selectExpr(
        "account_id", "valid_to AS instant", "status AS from_status"
    ).distinct()
    starts = versions.selectExpr(
        "account_id", "valid_from AS instant", "status AS to_status"
    ).distinct()
    return (
        ends.join(starts, ["account_id", "instant"])
        .filter("from_status != to_status")
        .groupBy(
            F.trunc(F.to_date("instant"), "month").alias("month"),
            "from_status",
            "to_status",
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )


def orders_with_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the count and total balance of its customer's accounts as of the time it was placed."""
    orders = read_table(spark, data_dir, MART_ORDERS).drop("status")
    metrics = {
        **_balance_metrics(),
        "active_versions": (F.col("status") == "ACTIVE").cast("int"),
        "known_balances": F.isnotnull("balance").cast("int"),
    }
    versions = read_table(spark, data_dir, ACCOUNT_VERSIONS)
    return with_totals_at(
        orders, versions, ["customer_id"], "order_date", metrics
    ).selectExpr(
        *orders.columns,
        "versions",
        "active_versions",
        "CAST(if(known_balances > 0, total_balance, NULL) AS decimal(38,2)) AS total_balance",
    )


def customer_balance_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each customer's account histories into a single timeline of total balance."""
    versions = read_table(spark, data_dir, ACCOUNT_VERSIONS).filter(
        "customer_id IS NOT NULL"
    )
    timeline = totals_timeline(versions, ["customer_id"], _balance_metrics()).filter(
        "versions > 0"
    )
    return timeline.selectExpr(
        "customer_id", "valid_from", "valid_to", *_BALANCE_METRIC_COLUMNS
    )
