"""Jobs that derive, inspect, collapse and replay change feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.accounts.snapshots import ACCOUNT, read_snapshots
from martline.functions.clock import timestamp_ntz_lit
from martline.operators.changes import (
    METADATA,
    collapse_changes,
    replay_changes,
    diff_consecutive_versions,
)
from martline.orders.documents import parse_orders
from martline.orders.loads import LandedOrdersLoad, OrdersLoad
from martline.sources.inputs import open_store, raw_orders_before_feed, read_table
from martline.sources.store import Store
from martline.sources.tables import ACCOUNTS_RAW, ORDER_CHANGES, Table

RESTORED_ORDERS_RAW = Table(
    "restored_orders_raw",
    {"row_id": "bigint", "raw_data": "string", "last_change_id": "bigint"},
)


def account_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and update pairs between consecutive daily account extracts.

    An extract contains each account's latest snapshot for that load date. This derives a change feed for a source
    that only sends full extracts.
    """
    load_date = F.to_date("load_time").alias("load_date")
    (days,) = (
        read_table(spark, data_dir, ACCOUNTS_RAW)
        .select(F.sort_array(F.collect_set(load_date)))
        .first()
    )
    next_dates = F.map_from_arrays(
        F.lit(days[:-1]).cast("array<date>"), F.lit(days[1:]).cast("array<date>")
    )
    order_by = ["updated_at", "row_id"]
    snapshots = read_snapshots(spark, data_dir).select(
        load_date, ACCOUNT.key, *ACCOUNT.attributes, *order_by
    )
    with_key = snapshots.filter(F.isnotnull(ACCOUNT.key))
    return diff_consecutive_versions(
        with_key, [ACCOUNT.key], order_by, "load_date", next_dates[F.col("load_date")]
    )


def pending_changes(
    spark: SparkSession,
    data_dir: str,
    read_until: datetime = datetime(2026, 7, 15),
    store_dir: str | None = None,
) -> DataFrame:
    """Return the changes that an orders load has not yet consumed, without modifying any store passed in.

    Uses the load in ``store_dir``, or the order flow if ``data_dir`` is its store. Otherwise, creates a new load
    in scratch space with the changes before ``read_until`` marked as consumed.
    """
    changes = read_table(spark, data_dir, ORDER_CHANGES)
    source = Store(spark, data_dir)
    store = Store(spark, store_dir or data_dir)
    if store.root == source.root and source.latest().version:
        load = LandedOrdersLoad(store)
    elif store_dir:
        load = OrdersLoad(store)
    else:
        load = OrdersLoad(open_store(spark, None))
        load.skip(changes.filter(F.col("changed_at") < timestamp_ntz_lit(read_until)))
    pending = load.pending(changes)
    return parse_orders(pending).select(
        "change_id", "row_id", "changed_at", *METADATA, "order_id"
    )


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the change log to the net change per raw row, to minimize the work for a lagging consumer."""
    return collapse_changes(
        read_table(spark, data_dir, ORDER_CHANGES),
        ["row_id"],
        "change_id",
        ["raw_data"],
    )


def raw_orders_as_of(
    spark: SparkSession,
    data_dir: str,
    time: datetime = datetime(2026, 7, 13),
    store_dir: str | None = None,
) -> DataFrame:
    """Restore the raw orders as of ``time`` to a separate table by replaying the change log on the base snapshot."""
    base = raw_orders_before_feed(spark, data_dir)
    changes = read_table(spark, data_dir, ORDER_CHANGES).filter(
        F.col("changed_at") <= timestamp_ntz_lit(time)
    )
    restored = replay_changes(base, changes, ["row_id"], "change_id").withColumnRenamed(
        "change_id", "last_change_id"
    )
    return open_store(spark, store_dir).publish(RESTORED_ORDERS_RAW, restored)
