"""Replay dead-lettered orders that pass validation after a simple repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.functions.text import trimmed_upper
from martline.functions.variant import DOCUMENT, with_parsed_json
from martline.operators.keyed import lookup_join
from martline.operators.merge import DELETE, EDIT, MATCHED_ROWS
from martline.operators.rules import passes_rules
from martline.orders.documents import ORDER_COLUMNS, parse_orders
from martline.orders.marts import CUSTOMERS, ORDERS, merge_by_arrival
from martline.orders.validation import DEAD_LETTERS, DOCUMENT_RULES, FROM_DOCUMENT
from martline.sources.scratch import key_range_metrics
from martline.sources.store import Store, Transaction
from martline.sources.tables import MART_ORDERS, REJECTED_RECORDS, Table
from martline.streaming.load import StreamLoad

# raw_data is the repaired document, ready for the orders load. The dead letter and its duplicate count are also kept.
RECOVERED_ORDERS = Table(
    "recovered_orders",
    {
        **MART_ORDERS.types,
        "email": "string",
        "raw_data": "string",
        **REJECTED_RECORDS.types,
        "copies": "bigint",
    },
)


def repair_orders(dead_letters: DataFrame, customers: DataFrame) -> DataFrame:
    """Repair rejected documents and return those that pass validation. Identical dead letters are deduplicated.

    The status is trimmed and uppercased, and a missing email is filled in if the customer has exactly one known email.
    """
    unique_email = F.when(F.min("email") == F.max("email"), F.min("email"))
    emails = customers.groupBy("customer_id").agg(unique_email.alias("known_email"))
    rejects = (
        dead_letters.filter(F.col("source_table") == FROM_DOCUMENT)
        .groupBy(*REJECTED_RECORDS.columns)
        .agg(F.count("*").alias("copies"))
    )
    valid = (
        lookup_join(
            parse_orders(rejects, "raw_row").drop(DOCUMENT.column),
            emails,
            ["customer_id"],
        )
        .withColumns(
            {
                "status": trimmed_upper("status"),
                "email": F.coalesce("email", "known_email"),
            }
        )
        .filter(passes_rules(DOCUMENT_RULES))
    )
    customer = DOCUMENT.at("customer").with_members(email=F.col("email"))
    repaired_json = F.to_json(
        DOCUMENT.with_members(status=F.col("status"), customer=customer)
    )
    return (
        with_parsed_json(valid, "raw_row")
        .withColumn("raw_data", repaired_json)
        .select(*RECOVERED_ORDERS.columns)
    )


def replay_rejects(store: Store, customers: DataFrame) -> None:
    """Move repairable records from the dead-letter table to the recovered orders table in one commit."""
    with store.transaction() as transaction:
        recovered = transaction.append(
            RECOVERED_ORDERS, repair_orders(store.read(DEAD_LETTERS), customers)
        )
        null_columns = {"source_id": F.lit(None), "item_pos": F.lit(None)}
        deletes = recovered.rows.withColumns(
            {**null_columns, EDIT: F.lit(DELETE), MATCHED_ROWS: F.col("copies")}
        )
        transaction.merge(DEAD_LETTERS, deletes)


class RecoveredOrdersLoad(StreamLoad):
    """Inserts repaired orders and their customers into the marts. Per key, the earliest rejection takes precedence.

    Items are skipped because they were loaded or rejected independently when the document first arrived.
    """

    name = "load_recovered_orders"
    staging = Table(
        "recovered_orders_staging",
        {"raw_data": "string", "changed_at": "timestamp_ntz"},
    )

    def write(self, transaction: Transaction, batch: DataFrame) -> int:
        """Merge a batch of ``RECOVERED_ORDERS``."""
        orders = parse_orders(batch.selectExpr("raw_data", "rejected_at AS changed_at"))
        projected = orders.select(*self.staging.columns, *ORDER_COLUMNS)
        staged = transaction.stage(
            self.staging, projected, **key_range_metrics("order_id", "customer_id")
        )
        for mart in (ORDERS, CUSTOMERS):
            transaction.merge(
                mart.table,
                merge_by_arrival(mart, mart.read_for(self.store, staged), staged.rows),
            )
        return staged.count


def load_recovered_orders(store: Store) -> None:
    """Merge pending recovered orders into the store's marts."""
    RecoveredOrdersLoad(store).take_appended(RECOVERED_ORDERS)
