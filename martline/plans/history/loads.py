"""Jobs that load the account history. Each load persists its results in a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martline.accounts.loads import (
    LOAD_COMPLETE,
    AccountsLoad,
    InitialAccountsLoad,
    history_journals,
    load_accounts,
)
from martline.accounts.snapshots import ACCOUNT, read_snapshots
from martline.operators.scd2 import latest_snapshots, preview_snapshots
from martline.sources.inputs import open_store, read_table, stream_table
from martline.sources.tables import ACCOUNT_VERSIONS, ACCOUNTS_RAW
from martline.streaming.outcomes import daily_outcomes


def accounts_initial_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create a new history in which every raw snapshot is a current version."""
    store = open_store(spark, store_dir)
    InitialAccountsLoad(store).catch_up(read_table(spark, data_dir, ACCOUNTS_RAW))
    return store.read(ACCOUNT_VERSIONS)


def accounts_batch_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all pending snapshots as one atomic batch and return the resulting history."""
    store = open_store(spark, store_dir, data_dir, [ACCOUNT_VERSIONS])
    status = load_accounts(store, read_table(spark, data_dir, ACCOUNTS_RAW))
    if status != LOAD_COMPLETE:
        raise RuntimeError(status)
    return store.read(ACCOUNT_VERSIONS)


def accounts_scheduled_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all pending raw snapshots into the history in daily batches and return the resulting history.

    ``AccountsLoad.follow`` runs the same load continuously, triggering every minute.
    """
    store = open_store(spark, store_dir, data_dir, [ACCOUNT_VERSIONS])
    AccountsLoad(store, daily=True).drain(stream_table(spark, data_dir, ACCOUNTS_RAW))
    return store.read(ACCOUNT_VERSIONS)


def accounts_load_rollback(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load daily batches with strict typing and report each as COMPLETE, FAILED or WAITING (blocked by a failure).

    A failed batch commits nothing and is retried by the next run on the same ``store_dir``.
    """
    store = open_store(spark, store_dir, data_dir, [ACCOUNT_VERSIONS])
    load = AccountsLoad(store, daily=True, strict=True)
    raw = read_table(spark, data_dir, ACCOUNTS_RAW)
    load.try_catch_up(raw, LOAD_COMPLETE)
    return daily_outcomes(load, raw, LOAD_COMPLETE, **history_journals(store))


def accounts_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, classifying each account as new, changed, unchanged or having a change the load would miss."""
    latest = latest_snapshots(
        read_snapshots(spark, data_dir), ACCOUNT, AccountsLoad.ties
    )
    preview = preview_snapshots(
        read_table(spark, data_dir, ACCOUNT_VERSIONS), latest, ACCOUNT
    )
    return preview.select("account_id", "row_id", "verdict", "is_late")
