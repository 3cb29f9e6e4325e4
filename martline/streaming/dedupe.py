"""Deduplicate re-sent order documents in the raw stream while keeping revisions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.concurrency import run_concurrently
from martline.functions.clock import timestamp_ntz_lit
from martline.functions.variant import DOCUMENT
from martline.operators.keyed import lookup_join
from martline.orders.documents import parse_orders
from martline.sources.scratch import WriteResult
from martline.sources.store import Transaction
from martline.sources.tables import ORDERS_RAW, Table
from martline.streaming.load import StagedLoad

DEDUPED_ORDERS = Table("deduped_orders", {**ORDERS_RAW.types, "order_id": "bigint"})

SEEN_DOCUMENTS = Table(
    "seen_documents",
    {
        "order_id": "bigint",
        "fingerprint": "binary",
        "load_time": "timestamp_ntz",
        "row_id": "bigint",
    },
)

_DUPLICATES_STAGING = Table(
    "repeats_staging",
    {
        "fingerprint": "binary",
        "day": "date",
        "first_row": "bigint",
        "first_is_fresh": "boolean",
    },
)


class OrderDedupe(StagedLoad):
    """Drops a raw order if an equal document with its order_id, kept or dropped, arrived in the previous 24 hours.

    Deduplication state is stored in a table rather than per-key streaming state, so that duplicates are partially
    aggregated on each executor and late rows never have to be dropped.
    """

    name = "dedupe_orders"
    arrival = ("load_time", "row_id")
    lookup_keys = ("order_id",)
    staging = Table("deduped_orders_staging", ORDERS_RAW.types)

    def parse(self, batch: DataFrame) -> DataFrame:
        """Add the order_id and, where it is not null, a fingerprint that ignores JSON formatting."""
        fingerprint = F.when(F.isnotnull("order_id"), DOCUMENT.fingerprint())
        return parse_orders(batch).select(
            *DEDUPED_ORDERS.columns, fingerprint.alias("fingerprint")
        )

    def apply(self, transaction: Transaction, staged: WriteResult) -> None:
        """Deduplicate and append the batch, reading history only for its orders and with a one-day lookback."""
        occurrences = staged.rows.filter("order_id IS NOT NULL").select(
            *SEEN_DOCUMENTS.columns
        )
        history = self.store.read(SEEN_DOCUMENTS, among=staged.key_filter("order_id"))
        recent = history.filter(
            F.col("load_time")
            >= timestamp_ntz_lit(staged.totals["oldest"] - timedelta(days=1))
        )
        # Staging the duplicates makes their size known, so the join avoids shuffling the documents when it is small.
        duplicates, _ = run_concurrently(
            self.store.spark,
            lambda: transaction.stage(
                _DUPLICATES_STAGING,
                _days_with_duplicates(occurrences.unionByName(recent)),
            ),
            lambda: transaction.append(SEEN_DOCUMENTS, occurrences),
        )
        flagged = lookup_join(
            staged.rows.withColumn("day", F.to_date("load_time")),
            duplicates.rows,
            ["fingerprint", "day"],
        )
        transaction.append(
            DEDUPED_ORDERS,
            flagged.filter(
                "first_row IS NULL OR (first_is_fresh AND row_id = first_row)"
            ),
        )


def _days_with_duplicates(occurrences: DataFrame) -> DataFrame:
    """Return one row per fingerprint and calendar day that has duplicates.

    Only a day's first occurrence can be kept, and only if the previous one is more than 24 hours older.
    """
    last_seen = F.lag("last").over(Window.partitionBy("fingerprint").orderBy("day"))
    is_fresh = last_seen.isNull() | (
        F.col("first.load_time") > last_seen + F.expr("INTERVAL 24 HOURS")
    )
    return (
        occurrences.groupBy("fingerprint", F.to_date("load_time").alias("day"))
        .agg(
            F.min(F.struct("load_time", "row_id")).alias("first"),
            F.max("load_time").alias("last"),
            F.count("*").alias("sightings"),
        )
        .withColumn("first_is_fresh", is_fresh)
        .filter("sightings > 1 OR NOT first_is_fresh")
        .select(
            "fingerprint",
            "day",
            F.col("first.row_id").alias("first_row"),
            "first_is_fresh",
        )
    )
