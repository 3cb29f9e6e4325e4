"""Strict validation with no silent drops: every document and item is accepted or dead-lettered with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.concurrency import run_concurrently
from martline.functions.logic import is_true
from martline.functions.variant import DOCUMENT
from martline.operators.keyed import union_by_name
from martline.operators.rules import Rule, passes_rules, required
from martline.orders.documents import ITEM_FIELDS, ORDER_FIELDS, explode_items
from martline.orders.validation import (
    DEAD_LETTERS,
    DOCUMENT_RULES,
    NON_NEGATIVE_PRICE,
    POSITIVE_QUANTITY,
    document_rejects,
    has_invalid_item,
    item_rejects,
)
from martline.sources.scratch import materialize
from martline.sources.store import Store
from martline.sources.tables import Table

STRICT_DOCUMENT_RULES = (
    Rule("is_object", is_true, "Not an object"),
    *(rule.strict() for rule in DOCUMENT_RULES),
)
ORDER_ACCEPTED = Rule("accepted", is_true, "Order rejected")
STRICT_ITEM_RULES = (
    required("item_id", "Missing item_id"),
    POSITIVE_QUANTITY.strict(),
    required("unit_price", "Missing unit_price"),
    NON_NEGATIVE_PRICE,
)

ACCEPTED_ORDERS = Table(
    "accepted_orders",
    {"row_id": "bigint", **{field.name: field.type for field in ORDER_FIELDS}},
)
ACCEPTED_ITEMS = Table(
    "accepted_items",
    {
        "row_id": "bigint",
        "item_pos": "int",
        "order_id": "bigint",
        **{field.name: field.type for field in ITEM_FIELDS},
    },
)
# Overwritten on every run, so it is kept separate from the dead-letter table used by the loads.
UNACCEPTED_RECORDS = DEAD_LETTERS._replace(name="unaccepted_records")


def validate_strictly(store: Store, raw_orders: DataFrame) -> None:
    """Split parsed raw orders into accepted orders, accepted items and dead letters, overwriting all three atomically."""
    has_errors = ~F.col("accepted") | has_invalid_item(STRICT_ITEM_RULES)
    validated = materialize(
        raw_orders.withColumn("is_object", DOCUMENT.is_object())
        .withColumn("accepted", passes_rules(STRICT_DOCUMENT_RULES))
        .withColumn("raw_data", F.when(has_errors, F.col("raw_data")))
        .select(*ACCEPTED_ORDERS.columns, "items", "is_object", "accepted", "raw_data")
    ).rows
    invalid = validated.filter("raw_data IS NOT NULL")
    item_rules = (ORDER_ACCEPTED, *STRICT_ITEM_RULES)
    rejects = document_rejects(invalid, "row_id", STRICT_DOCUMENT_RULES), item_rejects(
        invalid, "row_id", item_rules
    )
    with store.transaction() as transaction:
        run_concurrently(
            store.spark,
            lambda: transaction.replace(UNACCEPTED_RECORDS, union_by_name(rejects)),
            lambda: transaction.replace(ACCEPTED_ORDERS, validated.filter("accepted")),
            lambda: transaction.replace(
                ACCEPTED_ITEMS,
                explode_items(validated).filter(passes_rules(item_rules)),
            ),
        )
