"""Load orders into the marts from the change feed, from landed files, or as a full refresh from the raw table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.concurrency import run_concurrently
from martline.functions.variant import DOCUMENT
from martline.operators.changes import (
    METADATA,
    is_actionable_change,
    is_delete,
    is_old_half,
)
from martline.operators.keyed import latest_per_key, union_by_name
from martline.operators.merge import (
    DELETE,
    INSERT,
    MATCHED_ROWS,
    UPDATE,
    VERSION,
    batch_edits,
    is_edit,
    upsert_edits,
)
from martline.orders.documents import ORDER_COLUMNS, conversion_error, parse_orders
from martline.orders.marts import (
    CUSTOMERS,
    MARTS,
    ORDER_ITEMS,
    ORDERS,
    Mart,
    MergeStrategy,
    as_one_batch,
    merge_by_arrival,
    one_by_one,
)
from martline.orders.validation import (
    DEAD_LETTERS,
    document_rejects,
    has_invalid_item,
    item_rejects,
)
from martline.sources.inputs import repartition_small_scan
from martline.sources.scratch import WriteResult, key_range_metrics, materialize
from martline.sources.store import Store, Transaction
from martline.sources.tables import ORDER_CHANGES, Table
from martline.streaming.ingest import ORDERS_TARGET, Ingest
from martline.streaming.load import StagedLoad
from martline.streaming.position import ConsumerProgress

# Status returned by a successful load.
LOAD_COMPLETE = "Load complete"

ORDERS_STAGING = Table("orders_staging", ORDER_CHANGES.types)

# Sort columns for deduplication: the greatest value identifies the latest raw row per key.
LOAD_ORDER = ("load_time", "row_id")


class OrdersLoad(StagedLoad):
    """The sole consumer of the order change feed. Writes the three marts and the dead-letter table in one commit.

    A value that fails type conversion is read as null or, in ``strict`` mode, fails the whole batch.
    """

    name = "load_orders"
    arrival = ("changed_at", "change_id")
    lookup_keys = ("order_id", "customer_id")
    staging = ORDERS_STAGING

    def __init__(
        self,
        store: Store,
        merge: MergeStrategy = one_by_one,
        daily: bool = False,
        strict: bool = False,
    ) -> None:
        super().__init__(store, daily)
        self.merge = merge
        self.strict = strict

    def parse(self, batch: DataFrame) -> DataFrame:
        """Parse documents into typed columns before staging, to avoid reparsing them for each mart."""
        checks = {"conversion_error": conversion_error()} if self.strict else {}
        return (
            parse_orders(batch, only_if=self.strict or ~is_old_half())
            .withColumns(checks)
            .drop(DOCUMENT.column)
        )

    def apply(self, transaction: Transaction, staged: WriteResult) -> None:
        """Merge valid records into the marts and append invalid ones to the dead-letter table."""
        changes = staged.rows

        def write_rejects() -> None:
            upserts = changes.filter(~is_delete())
            rejected_items = item_rejects(
                upserts.filter(has_invalid_item()), "change_id"
            )
            transaction.append(
                DEAD_LETTERS,
                document_rejects(upserts, "change_id")
                .union(rejected_items)
                .hint("rebalance"),
            )

        run_concurrently(
            self.store.spark,
            *(partial(self.merge_into, mart, transaction, staged) for mart in MARTS),
            write_rejects,
        )

    def merge_into(
        self, mart: Mart, transaction: Transaction, staged: WriteResult
    ) -> None:
        """Merge the staged changes into one mart."""
        transaction.merge(
            mart.table, self.merge(mart, mart.read_for(self.store, staged), staged.rows)
        )


class RelayedOrdersLoad(OrdersLoad):
    """The orders load for the relayed feed, whose change IDs are independent of other feeds."""

    name = "load_relayed_orders"


class LandedOrdersLoad(OrdersLoad):
    """The orders load for the change feed of the store's own raw table: landed rows, updates and deletes.

    Changes are applied sequentially. With ``group_arrivals``, new rows that landed together are merged as one batch.
    """

    name = "load_landed_orders"

    def __init__(
        self, store: Store, strict: bool = False, group_arrivals: bool = True
    ) -> None:
        super().__init__(store, one_by_one, strict=strict)
        self.group_arrivals = group_arrivals

    def totals(self) -> dict[str, Column]:
        """Add ``is_correction``. A feed commit holds either landed rows or a correction; only the latter has deletes."""
        return {**super().totals(), "is_correction": F.bool_or(is_delete())}

    def merge_into(
        self, mart: Mart, transaction: Transaction, staged: WriteResult
    ) -> None:
        """Merge into one mart. Grouped rows keep their landing time so the rest of that arrival can be added later."""
        if staged.totals["is_correction"] or not self.group_arrivals:
            return super().merge_into(mart, transaction, staged)
        target = self.store.read(
            mart.with_arrivals, among=staged.key_filter(mart.leading_key)
        )
        transaction.merge(
            mart.with_arrivals, merge_by_arrival(mart, target, staged.rows)
        )


def order_flow(
    store: Store, strict: bool = False, group_arrivals: bool = True
) -> Ingest:
    """Build the pipeline from landing folder to marts as one job: ``flow.keep_following(flow.lines(landing))``."""
    return Ingest(
        store, ORDERS_TARGET, then=LandedOrdersLoad(store, strict, group_arrivals)
    )


def load_orders(store: Store, changes: DataFrame, strict: bool = False) -> str:
    """Apply all pending changes atomically as one batch. The batch stays readable in ``ORDERS_STAGING``."""
    OrdersLoad(store, as_one_batch, strict=strict).catch_up(changes)
    return LOAD_COMPLETE


def load_report(store: Store) -> DataFrame:
    """Report the last commit's insert, update and delete counts and the resulting row count for each target."""
    in_last_commit = F.col(VERSION) == store.latest().version

    def count_matched_rows(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(MATCHED_ROWS))))

    counts = [
        F.count_if(in_last_commit & is_edit(INSERT)).alias("inserted"),
        count_matched_rows(in_last_commit & is_edit(UPDATE)).alias("updated"),
        count_matched_rows(in_last_commit & is_edit(DELETE)).alias("deleted"),
        (F.count_if(is_edit(INSERT)) - count_matched_rows(is_edit(DELETE))).alias(
            "rows_after"
        ),
    ]
    tables = {
        **{mart.name: mart.table for mart in MARTS},
        DEAD_LETTERS.name: DEAD_LETTERS,
    }
    return union_by_name(
        store.journal(table).select(F.lit(name).alias("target"), *counts)
        for name, table in tables.items()
    )


def merge_mart(store: Store, mart: Mart, feed: DataFrame) -> None:
    """Merge the changes not consumed by earlier calls into a single mart, as one batch and one commit."""
    progress = ConsumerProgress(store, f"merge_{mart.name}", "change_id")

    def merge_changes() -> None:
        actionable = mart.batch_rows(
            parse_orders(repartition_small_scan(changes.filter(is_actionable_change())))
        )
        projected = actionable.select(*mart.table.columns, *METADATA, *mart.sequence)
        source = materialize(projected, **key_range_metrics(mart.leading_key))
        edits = batch_edits(
            mart.read_for(store, source), source.rows, mart.table.keys, mart.sequence
        )
        transaction.merge(mart.table, edits)

    with store.transaction() as transaction:
        changes = progress.pending(feed)
        run_concurrently(
            store.spark, merge_changes, lambda: progress.add(transaction, changes)
        )


def latest_rows(mart: Mart, raw_orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest valid row from the parsed raw orders for each key of the orders or customers mart."""
    candidates = mart.rows(raw_orders).select(
        *mart.table.columns, *LOAD_ORDER, *extra_columns
    )
    return latest_per_key(candidates, mart.table.keys, LOAD_ORDER)


def upsert_customers(store: Store, raw_orders: DataFrame) -> None:
    """Upsert each customer's latest profile from the parsed raw orders."""
    profiles = materialize(
        latest_rows(CUSTOMERS, raw_orders), **key_range_metrics(CUSTOMERS.leading_key)
    )
    edits = upsert_edits(
        CUSTOMERS.read_for(store, profiles), profiles.rows, CUSTOMERS.table.keys
    )
    with store.transaction() as transaction:
        transaction.merge(CUSTOMERS.table, edits)


def refresh_marts(store: Store, raw_orders: DataFrame) -> None:
    """Atomically overwrite all three marts with one row per key from the parsed raw orders.

    An order's items come only from its latest valid document, so there are no orphaned items.
    """
    parsed = materialize(raw_orders.select(*ORDER_COLUMNS, "items", *LOAD_ORDER)).rows
    items = (
        ORDER_ITEMS.rows(latest_rows(ORDERS, parsed, "items"))
        .filter("item_id IS NOT NULL")
        .select(*ORDER_ITEMS.table.columns, "item_pos")
    )
    with store.transaction() as transaction:
        run_concurrently(
            store.spark,
            lambda: transaction.replace(ORDERS.table, latest_rows(ORDERS, parsed)),
            lambda: transaction.replace(
                CUSTOMERS.table, latest_rows(CUSTOMERS, parsed)
            ),
            lambda: transaction.replace(
                ORDER_ITEMS.table,
                latest_per_key(items, ORDER_ITEMS.table.keys, ["item_pos"]),
            ),
        )
