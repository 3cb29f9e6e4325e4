"""Stream monitors that process all available data and stop. Rerunning with the same ``store_dir`` resumes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martline.sources.inputs import open_store, stream_table
from martline.sources.tables import ACCOUNTS_RAW, FILE_EVENTS, ORDER_CHANGES, ORDERS_RAW
from martline.streaming.dedupe import DEDUPED_ORDERS, OrderDedupe
from martline.streaming.load_delays import LOAD_DELAYS, PENDING_ARRIVALS, LoadDelays
from martline.streaming.status_events import STATUS_EVENTS, AccountStatusEvents
from martline.streaming.summaries import RejectRates, RevenueDeltas


def stream_order_dedupe(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw orders against identical documents from the previous 24 hours."""
    store = open_store(spark, store_dir)
    OrderDedupe(store).drain(stream_table(spark, data_dir, ORDERS_RAW))
    return store.read(DEDUPED_ORDERS).select("row_id", "order_id", "load_time")


def stream_reject_rate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the reject rate of order documents over one-hour windows that slide every 15 minutes."""
    store = open_store(spark, store_dir)
    RejectRates(store).drain(stream_table(spark, data_dir, ORDERS_RAW))
    return store.read(RejectRates.table)


def stream_revenue_deltas(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the net change in order count and revenue per day and status from the change feed."""
    store = open_store(spark, store_dir)
    RevenueDeltas(store).drain(stream_table(spark, data_dir, ORDER_CHANGES))
    return store.read(RevenueDeltas.table)


def stream_account_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Emit an event for each snapshot that changes an account's status. Late-arriving snapshots are ignored."""
    store = open_store(spark, store_dir)
    AccountStatusEvents(store).drain(stream_table(spark, data_dir, ACCOUNTS_RAW))
    return store.read(STATUS_EVENTS)


def stream_file_load_delays(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify the load of each order or account file arrival as on time, slow or overdue."""
    store = open_store(spark, store_dir)
    LoadDelays(store).drain(stream_table(spark, data_dir, FILE_EVENTS))
    return store.read(LOAD_DELAYS).union(store.read(PENDING_ARRIVALS))
