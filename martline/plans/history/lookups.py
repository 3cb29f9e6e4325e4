"""Current-state, point-in-time and history lookups for accounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.accounts.snapshots import ACCOUNT, read_snapshots
from martline.functions.clock import timestamp_ntz_lit
from martline.functions.logic import nulls_last
from martline.operators.intervals import as_of_join, covers
from martline.operators.ordered import with_global_rank
from martline.operators.scd2 import latest_snapshots
from martline.sources.inputs import read_table
from martline.sources.scratch import materialize
from martline.sources.tables import ACCOUNT_LOOKUPS, ACCOUNT_VERSIONS


def accounts_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions of all accounts, as read by dashboards."""
    return (
        read_table(spark, data_dir, ACCOUNT_VERSIONS)
        .filter("is_current")
        .select(*ACCOUNT.snapshot_columns)
    )


def accounts_as_of_date(
    spark: SparkSession,
    data_dir: str,
    time: datetime = datetime(2026, 7, 3),
    account_id: int | None = None,
) -> DataFrame:
    """Return the versions that were valid at ``time``, optionally filtered to one account."""
    versions = read_table(spark, data_dir, ACCOUNT_VERSIONS).filter(
        covers(timestamp_ntz_lit(time))
    )
    return (
        versions
        if account_id is None
        else versions.filter(F.col("account_id") == account_id)
    )


def account_history_lookup(
    spark: SparkSession, data_dir: str, account_id: int = 3005
) -> DataFrame:
    """Return all versions of one account, with ``position`` ranking them from oldest to newest."""
    versions = read_table(spark, data_dir, ACCOUNT_VERSIONS).filter(
        F.col("account_id") == account_id
    )
    # Ranking takes several passes over the rows, so materialize them to scan the full history only once.
    materialized = materialize(versions.drop("customer_id", "account_type"))
    return with_global_rank(
        materialized.rows, nulls_last("valid_from"), materialized.count
    )


def accounts_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup to the account versions valid at its ``as_of`` time. ``found`` is false if none match."""
    version_columns = [*ACCOUNT.tracked, "valid_from", "valid_to"]
    versions = read_table(spark, data_dir, ACCOUNT_VERSIONS).select(
        "account_id", *version_columns
    )
    joined = as_of_join(
        read_table(spark, data_dir, ACCOUNT_LOOKUPS), versions, ["account_id"], "as_of"
    )
    return joined.select(
        *ACCOUNT_LOOKUPS.columns,
        F.isnotnull("valid_from").alias("found"),
        *version_columns,
    )


def accounts_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 1 view: each account's latest raw snapshot by business time, with its snapshot count."""
    latest = latest_snapshots(read_snapshots(spark, data_dir), ACCOUNT, ties=["row_id"])
    return latest.withColumnRenamed("valid_from", "updated_at")
