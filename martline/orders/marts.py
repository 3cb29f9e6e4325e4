"""Definitions of the three marts, the rows each extracts from an order document, and their merge strategies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.operators.changes import METADATA
from martline.operators.keyed import lookup_join, union_by_name
from martline.operators.merge import batch_edits, insert_only_edits, sequential_edits
from martline.operators.rules import Rule, passes_rules
from martline.orders.documents import explode_items
from martline.orders.validation import CUSTOMER_RULES, ITEM_RULES, ORDER_RULES
from martline.sources.scratch import WriteResult
from martline.sources.store import Store
from martline.sources.tables import MART_CUSTOMERS, MART_ORDER_ITEMS, MART_ORDERS, Table


@dataclass(frozen=True)
class Mart:
    """A curated table and the validation ``rules`` that its rows must pass.

    The grain is one row per item if ``per_item``, otherwise one per document. If ``distinct``, identical rows in a
    batch are deduplicated, because every order repeats its customer.
    """

    name: str
    table: Table
    rules: Sequence[Rule]
    per_item: bool = False
    distinct: bool = False

    @property
    def with_arrivals(self) -> Table:
        """The table with a ``landed_at`` timestamp, which is null for rows inserted or updated by other load paths."""
        return self.table._replace(
            types={**self.table.types, "landed_at": "timestamp_ntz"}
        )

    @property
    def leading_key(self) -> str:
        """The key column used to sort the mart and prune reads."""
        return self.table.keys[0]

    @property
    def sequence(self) -> list[str]:
        """The columns that determine the order of changes."""
        return ["change_id", "item_pos"] if self.per_item else ["change_id"]

    def rows(self, orders: DataFrame) -> DataFrame:
        """Extract the valid rows for this mart from parsed orders."""
        return (explode_items(orders) if self.per_item else orders).filter(
            passes_rules(self.rules)
        )

    def batch_rows(self, changes: DataFrame) -> DataFrame:
        """Build the source rows for a single MERGE from parsed changes."""
        rows = self.rows(changes)
        if self.distinct:
            return rows.groupBy(*self.table.columns, *METADATA).agg(
                F.max("change_id").alias("change_id")
            )
        return rows

    def read_for(self, store: Store, batch: WriteResult) -> DataFrame:
        """Read the stored rows that a batch may affect. For typical batch sizes, the mart is not shuffled."""
        return store.read(self.table, among=batch.key_filter(self.leading_key))


ORDERS = Mart("orders", MART_ORDERS, ORDER_RULES)
CUSTOMERS = Mart("customers", MART_CUSTOMERS, CUSTOMER_RULES, distinct=True)
ORDER_ITEMS = Mart("order_items", MART_ORDER_ITEMS, ITEM_RULES, per_item=True)

MARTS = (ORDERS, CUSTOMERS, ORDER_ITEMS)
MART_TABLES = tuple(mart.table for mart in MARTS)

# Takes a mart, its current rows and parsed changes, and returns the edits to apply.
MergeStrategy = Callable[[Mart, DataFrame, DataFrame], DataFrame]


def as_one_batch(mart: Mart, target: DataFrame, changes: DataFrame) -> DataFrame:
    """Match all changes against the mart's pre-batch state, so the result depends on batch boundaries."""
    return batch_edits(target, mart.batch_rows(changes), mart.table.keys, mart.sequence)


def one_by_one(mart: Mart, target: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute edits as if changes were applied sequentially, so the result is independent of batch boundaries."""
    return sequential_edits(target, mart.rows(changes), mart.table.keys, mart.sequence)


def merge_by_arrival(mart: Mart, target: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute edits for an insert-only feed, batching rows by arrival time and keeping the earliest batch per key.

    If the target is read ``with_arrivals``, the result is independent of how the feed is split and of processing order.
    """
    rows = mart.rows(changes).select(
        *mart.table.columns, F.col("changed_at").alias("landed_at")
    )
    if mart.distinct:
        rows = rows.groupBy(*mart.table.columns).agg(
            F.min("landed_at").alias("landed_at")
        )
        if "landed_at" in target.columns:
            rows = lookup_join(
                rows, target.filter("landed_at IS NOT NULL"), rows.columns, "left_anti"
            )
    return insert_only_edits(target, rows, mart.table.keys, "landed_at")


def union_marts(store: Store) -> DataFrame:
    """Union all three marts. ``target`` identifies each row's mart, and columns missing from that mart are null."""
    return union_by_name(
        store.read(mart.table).select(F.lit(mart.name).alias("target"), "*")
        for mart in MARTS
    )
