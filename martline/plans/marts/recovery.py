"""Jobs that exercise crash recovery and failed-batch rollback in the orders load."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.operators.merge import VERSION
from martline.orders.loads import LOAD_COMPLETE, OrdersLoad, RelayedOrdersLoad
from martline.orders.marts import MART_TABLES, as_one_batch
from martline.orders.validation import DEAD_LETTERS, FROM_DOCUMENT, FROM_ITEM
from martline.sources.inputs import open_store, read_table
from martline.sources.runlog import read_runs
from martline.sources.scratch import WriteResult
from martline.sources.store import Store, Transaction
from martline.sources.tables import ORDER_CHANGES, RELAYED_CHANGES
from martline.streaming.outcomes import daily_outcomes


class InjectedFailureError(RuntimeError):
    """The deliberate stop of a recovery drill."""


class StoppingOrdersLoad(OrdersLoad):
    """A daily orders load that injects a failure into one batch, after all writes but before the commit."""

    def __init__(self, store: Store, stop_in_batch: int) -> None:
        super().__init__(store, as_one_batch, daily=True)
        self.batches_left = stop_in_batch

    def apply(self, transaction: Transaction, staged: WriteResult) -> None:
        """Write the batch, then raise ``InjectedFailureError`` if it is the one configured to fail."""
        super().apply(transaction, staged)
        self.batches_left -= 1
        if not self.batches_left:
            raise InjectedFailureError(
                "Stopped by the recovery drill before the commit"
            )


def orders_load_recovery(
    spark: SparkSession,
    data_dir: str,
    stop_in_batch: int = 2,
    store_dir: str | None = None,
) -> DataFrame:
    """Load daily batches with one injected failure and a restart. Return attempt and dead-letter counts per day."""
    store = open_store(spark, store_dir, data_dir, MART_TABLES)
    changes = read_table(spark, data_dir, ORDER_CHANGES)
    with suppress(InjectedFailureError):
        StoppingOrdersLoad(store, stop_in_batch).catch_up(changes)
    reopened_store = Store(spark, store.root)
    OrdersLoad(reopened_store, as_one_batch, daily=True).catch_up(changes)
    return _batch_audit(reopened_store)


def orders_load_rollback(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load relayed changes in daily batches with strict casting and report each day as COMPLETE, FAILED or WAITING.

    A batch with a value that cannot be cast is rolled back, blocks all later batches, and is retried by the next run
    with the same ``store_dir``.
    """
    store = open_store(spark, store_dir, data_dir, MART_TABLES)
    load = RelayedOrdersLoad(store, as_one_batch, daily=True, strict=True)
    changes = read_table(spark, data_dir, RELAYED_CHANGES)
    load.try_catch_up(changes, LOAD_COMPLETE)
    journals = dict(
        zip(
            ("order_rows", "customer_rows", "item_rows"),
            map(store.journal, MART_TABLES),
        )
    )
    return daily_outcomes(load, changes, LOAD_COMPLETE, **journals)


def _batch_audit(store: Store) -> DataFrame:
    """Join run log metrics with committed dead-letter counts for each daily batch of the orders load."""
    batches = (
        read_runs(store)
        .filter(F.col("name") == OrdersLoad.name)
        .groupBy("batch_date")
        .agg(
            F.max("rows_staged").alias("staged_rows"),
            F.count("*").alias("attempts"),
            F.max("version").alias(VERSION),
        )
    )
    reject_counts = (
        store.journal(DEAD_LETTERS)
        .groupBy(VERSION)
        .agg(
            F.count_if(F.col("source_table") == FROM_DOCUMENT).alias(
                "document_rejects"
            ),
            F.count_if(F.col("source_table") == FROM_ITEM).alias("item_rejects"),
        )
    )
    batch_metrics = batches.join(reject_counts, VERSION, "left").fillna(
        0, ["document_rejects", "item_rejects"]
    )
    return batch_metrics.select(
        "batch_date", "staged_rows", "document_rejects", "item_rejects", "attempts"
    )
