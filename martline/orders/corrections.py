"""Update and delete raw orders, including while the order pipeline is running.

Each correction is committed atomically with its records in the store's change feed, which also holds landed orders.
It stays pending until the pipeline loads it into the marts, with the next file or on ``Ingest.pass_on``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.functions.clock import utc_now
from martline.functions.variant import DOCUMENT
from martline.operators.changes import modifies_existing_row, is_insert, table_changes
from martline.operators.merge import DELETE, UPDATE, as_edits
from martline.orders.documents import parse_orders
from martline.orders.loads import order_flow
from martline.sources.inputs import repartition_small_scan
from martline.sources.scratch import key_range_metrics, materialize
from martline.sources.store import Store, retry_on_write_conflict
from martline.sources.tables import ORDER_CHANGES
from martline.streaming.ingest import ORDERS_TARGET


def correct_raw_orders(store: Store, corrections: DataFrame) -> None:
    """Update ``raw_data`` by ``row_id``, deleting rows whose new value is null, then load the marts.

    Unknown row IDs and unchanged payloads are ignored.
    """
    unique_payload = F.when(F.count("*") == 1, F.max("raw_data")).otherwise(
        F.raise_error("A row is corrected twice")
    )
    payloads = corrections.groupBy("row_id").agg(
        unique_payload.cast("string").alias("corrected")
    )
    staged = materialize(payloads, **key_range_metrics("row_id"))
    _edit(
        store,
        lambda: store.read(ORDERS_TARGET.raw, among=staged.key_filter("row_id")).join(
            staged.rows, "row_id"
        ),
    )
    order_flow(store).pass_on()


def remove_raw_orders(store: Store, condition: Column) -> None:
    """Delete the raw rows matching ``condition``, which may reference raw columns and parsed order fields."""
    _edit_where(store, condition, F.lit(None).cast("string"))


def update_raw_orders(store: Store, condition: Column, **fields: Column) -> None:
    """Set top-level ``fields`` in the documents of the raw rows matching ``condition``."""
    _edit_where(
        store,
        condition & DOCUMENT.is_object(),
        F.to_json(DOCUMENT.with_members(**fields)),
    )


def _edit_where(store: Store, condition: Column, corrected: Column) -> None:
    def read_matching_rows() -> DataFrame:
        orders = parse_orders(repartition_small_scan(store.read(ORDERS_TARGET.raw)))
        return orders.filter(condition).select(
            *ORDERS_TARGET.raw.columns, corrected.alias("corrected")
        )

    _edit(store, read_matching_rows)


def _edit(store: Store, read_matching_rows: Callable[[], DataFrame]) -> None:
    """Apply the ``corrected`` payload of each raw row from ``read_matching_rows``, rereading on a write conflict."""

    def commit_corrections() -> None:
        with store.transaction() as transaction:
            old = materialize(read_matching_rows()).rows
            new = (
                old.filter("corrected IS NOT NULL")
                .withColumn("raw_data", F.col("corrected"))
                .drop("corrected")
            )
            first_id = transaction.positions.get(ORDERS_TARGET.last_change_id, 0) + 1
            metadata = {
                "change_id": first_id + 2 * F.col("row_id") + is_insert().cast("int"),
                "changed_at": utc_now(),
            }
            changes = materialize(
                table_changes(old, new, ["row_id"]).withColumns(metadata),
                last_id=F.max("change_id"),
            )
            if changes.count:
                edit_type = F.when(is_insert(), UPDATE).otherwise(DELETE)
                transaction.merge(
                    ORDERS_TARGET.raw,
                    as_edits(changes.rows.filter(modifies_existing_row()), edit_type),
                )
                transaction.append(ORDER_CHANGES, changes.rows)
                transaction.positions[ORDERS_TARGET.last_change_id] = changes.totals[
                    "last_id"
                ]

    retry_on_write_conflict(commit_corrections)
