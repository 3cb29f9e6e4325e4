"""Summary tables that are updated incrementally by adding each micro-batch's totals to the stored totals.

The table is the only state, so there is no watermark and late-arriving rows are always counted. Its size depends
on the time range covered rather than the input row count, so it is cheap to overwrite on every batch.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.operators.changes import is_delete, is_insert
from martline.operators.keyed import union_by_name
from martline.operators.rules import passes_rules
from martline.orders.documents import (
    AMOUNT_FIELDS,
    is_first_row_of_document,
    parse_orders,
)
from martline.orders.validation import DOCUMENT_RULES, ITEM_RULES, ORDER_RULES
from martline.sources.inputs import repartition_small_scan
from martline.sources.store import Transaction
from martline.sources.tables import Table
from martline.streaming.load import StreamLoad


class RunningAggregate(StreamLoad):
    """Maintains running totals of the ``amounts`` columns in ``table``, grouped by the table's keys."""

    table: Table
    amounts: tuple[str, ...]

    @abstractmethod
    def contributions(self, batch: DataFrame) -> DataFrame:
        """Return the keys and amounts that a batch adds to the running totals."""

    def derived(self) -> dict[str, Column]:
        """Return expressions for additional columns derived from the totals."""
        return {}

    def write(self, transaction: Transaction, batch: DataFrame) -> int:
        """Add the batch's contributions to the stored totals and overwrite the table."""
        totals_df = (
            union_by_name(
                [
                    self.store.read(self.table),
                    self.contributions(repartition_small_scan(batch)),
                ]
            )
            .groupBy(*self.table.keys)
            .agg(*(F.sum(name).alias(name) for name in self.amounts))
            .withColumns(self.derived())
        )
        return transaction.replace(self.table, totals_df).count


class RejectRates(RunningAggregate):
    """Tracks the rejection rate of raw orders over one-hour ``load_time`` windows that slide every 15 minutes."""

    name = "watch_reject_rates"
    table = Table(
        "reject_rates",
        {
            "window_start": "timestamp_ntz",
            "documents": "bigint",
            "rejected": "bigint",
            "reject_rate": "double",
        },
        keys=("window_start",),
    )
    amounts = ("documents", "rejected")

    def contributions(self, batch: DataFrame) -> DataFrame:
        """Flag rejected documents and emit one row for each of a document's four overlapping windows."""
        rejected_flag = F.when(~passes_rules(DOCUMENT_RULES), 1).otherwise(0)
        flagged_df = parse_orders(batch).select(
            "load_time", rejected_flag.alias("rejected")
        )
        windowed_df = flagged_df.select(
            F.window("load_time", "1 hour", "15 minutes"), "rejected"
        )
        return windowed_df.selectExpr(
            "window.start AS window_start", "1 AS documents", "rejected"
        )

    def derived(self) -> dict[str, Column]:
        """Compute ``reject_rate`` as the fraction of documents that were rejected."""
        return {"reject_rate": F.col("rejected") / F.col("documents")}


class RevenueDeltas(RunningAggregate):
    """Tracks net changes in order count and revenue from the change feed, by order day and status."""

    name = "watch_revenue_deltas"
    table = Table(
        "revenue_deltas",
        {
            "order_day": "date",
            "status": "string",
            "order_delta": "bigint",
            "revenue_delta": "decimal(38,2)",
        },
        keys=("order_day", "status"),
    )
    amounts = ("order_delta", "revenue_delta")

    def contributions(self, batch: DataFrame) -> DataFrame:
        """Return deltas for valid orders and their valid items: positive for an INSERT, negative for a DELETE."""
        sign = F.when(is_insert(), 1).otherwise(-1)
        item = F.col("item")
        revenue = F.when(
            passes_rules(ITEM_RULES, item), sign * item["qty"] * item["unit_price"]
        ).otherwise(0)
        return (
            parse_orders(
                batch.filter(is_insert() | is_delete()), item_fields=AMOUNT_FIELDS
            )
            .filter(passes_rules(ORDER_RULES))
            .withColumn("order_day", F.to_date("order_date"))
            .select("*", F.posexplode_outer("items").alias("item_pos", "item"))
            .select(
                *self.table.keys,
                F.when(is_first_row_of_document(), sign)
                .otherwise(0)
                .alias("order_delta"),
                revenue.alias("revenue_delta"),
            )
        )
