"""History maintenance: full rebuilds, audits, repairs and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martline.accounts.loads import compact_history, publish_history
from martline.accounts.snapshots import ACCOUNT, read_snapshots
from martline.functions.logic import all_not_null, nulls_last
from martline.operators.scd2 import (
    Dimension,
    audit_history,
    build_history,
    splice_snapshots,
)
from martline.orders.documents import read_orders
from martline.orders.marts import CUSTOMERS
from martline.sources.inputs import open_store, read_table
from martline.sources.tables import ACCOUNT_VERSIONS, MART_CUSTOMERS, ORDERS_RAW, Table

CUSTOMER = Dimension(
    "customer_id",
    attributes=("name", "email", "country"),
    tracked=("name", "email", "country"),
)
CUSTOMER_VERSIONS = Table(
    "customer_versions",
    {
        **MART_CUSTOMERS.types,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
)


def _complete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = read_snapshots(spark, data_dir).select(
        *ACCOUNT.snapshot_columns, "row_id"
    )
    return snapshots.filter(
        all_not_null(["account_id", "valid_from", *ACCOUNT.tracked])
    )


def accounts_history_rebuild(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the account history from all complete snapshots, in business-time order."""
    history = build_history(
        _complete_snapshots(spark, data_dir), ACCOUNT, ties=["row_id"]
    )
    return publish_history(open_store(spark, store_dir), history)


def customer_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the customer profile history from orders, by order date. The mart overwrites earlier profiles."""
    profiles = CUSTOMERS.rows(
        read_orders(spark, data_dir, ORDERS_RAW)
    ).withColumnRenamed("order_date", "valid_from")
    return open_store(spark, store_dir).publish(
        CUSTOMER_VERSIONS, build_history(profiles, CUSTOMER, ties=["row_id"])
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incorrect current flags, invalid intervals, overlapping versions and gaps per account."""
    return audit_history(read_table(spark, data_dir, ACCOUNT_VERSIONS), ACCOUNT.key)


def history_repair(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild a corrupted history from its own versions, so that each account has contiguous validity intervals."""
    store = open_store(spark, store_dir, data_dir, [ACCOUNT_VERSIONS])
    tiebreakers = [
        nulls_last("valid_to"),
        "balance",
        "status",
        "branch",
        "customer_id",
        "account_type",
    ]
    return publish_history(
        store, build_history(store.read(ACCOUNT_VERSIONS), ACCOUNT, tiebreakers)
    )


def history_late_snapshots(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Splice late-arriving snapshots into closed versions, where the regular load would create negative intervals."""
    store = open_store(spark, store_dir, data_dir, [ACCOUNT_VERSIONS])
    history = store.read(ACCOUNT_VERSIONS)
    snapshots = _complete_snapshots(spark, data_dir)
    return publish_history(
        store, splice_snapshots(history, snapshots, ACCOUNT, ties=["row_id"])
    )


def history_compaction(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compact the history's files, grouped by current flag and sorted by account, and return its rows unchanged."""
    store = open_store(spark, store_dir, data_dir, [ACCOUNT_VERSIONS])
    compact_history(store)
    return store.read(ACCOUNT_VERSIONS)
