"""Order validation rules and dead-letter records for the rows that fail them.

Orders, customers and items are validated independently: an order without an email is loaded and also dead-lettered,
and the items of an invalid order are still loaded. A null status, quantity or price excludes a record from its mart
without producing a dead letter. ``martline.orders.strict`` closes both gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.functions.clock import utc_now
from martline.functions.variant import ELEMENT, explode_variant_array
from martline.operators.rules import Rule, first_failure_reason, passes_rules, required
from martline.orders.documents import ITEM_FIELDS, ITEMS, parse_orders
from martline.sources.tables import REJECTED_RECORDS, Table

# Allowed order statuses.
STATUSES = ("COMPLETED", "PENDING", "CANCELLED")

# The source_table values for document-level and item-level dead letters.
FROM_DOCUMENT = "ORDERS_CUSTOMERS"
FROM_ITEM = "ORDER_ITEMS"

# Validation rules, each with the error_message written to its dead letters.
HAS_ORDER_ID = required("order_id", "Missing order_id")
HAS_CUSTOMER_ID = required("customer_id", "Missing customer_id")
HAS_EMAIL = required("email", "Missing email")
VALID_STATUS = Rule(
    "status", lambda status: status.isin(*STATUSES), "Invalid status value"
)
POSITIVE_QUANTITY = Rule("qty", lambda qty: qty > 0, "Invalid quantity")
NON_NEGATIVE_PRICE = Rule("unit_price", lambda price: price >= 0, "Negative unit_price")

# A document is dead-lettered for the first rule that it fails.
DOCUMENT_RULES = (HAS_ORDER_ID, HAS_CUSTOMER_ID, HAS_EMAIL, VALID_STATUS)

# Rules a row must pass to be loaded into each mart. An item is also dead-lettered for the first rule that it fails.
ORDER_RULES = (HAS_ORDER_ID, HAS_CUSTOMER_ID, VALID_STATUS)
CUSTOMER_RULES = (HAS_CUSTOMER_ID, HAS_EMAIL)
ITEM_RULES = (POSITIVE_QUANTITY, NON_NEGATIVE_PRICE)

# Extends the rejected records schema with lineage columns: the source change or raw row, order and item position.
DEAD_LETTERS = Table(
    REJECTED_RECORDS.name,
    {
        **REJECTED_RECORDS.types,
        "source_id": "bigint",
        "order_id": "bigint",
        "item_pos": "int",
    },
    REJECTED_RECORDS.keys,
)


def has_invalid_item(rules: Sequence[Rule] = ITEM_RULES) -> Column:
    """Return a predicate matching parsed orders with at least one item that ``item_rejects`` would reject."""
    return F.exists("items", lambda item: ~passes_rules(rules, item))


def _build_dead_letters(
    records: DataFrame, rules: Sequence[Rule], source_id: str, **columns: Column
) -> DataFrame:
    metadata = {
        "error_message": first_failure_reason(rules),
        "rejected_at": utc_now(),
        "source_id": F.col(source_id),
    }
    return DEAD_LETTERS.conform(
        records.withColumns({**metadata, **columns}).filter("error_message IS NOT NULL")
    )


def document_rejects(
    orders: DataFrame, source_id: str, rules: Sequence[Rule] = DOCUMENT_RULES
) -> DataFrame:
    """Return a dead letter for each invalid parsed order, with the full document and the first failed rule."""
    return _build_dead_letters(
        orders,
        rules,
        source_id,
        source_table=F.lit(FROM_DOCUMENT),
        raw_row=F.col("raw_data"),
        item_pos=F.lit(None),
    )


def item_rejects(
    raw: DataFrame, source_id: str, rules: Sequence[Rule] = ITEM_RULES
) -> DataFrame:
    """Return a dead letter for each item in ``raw_data`` that fails a rule, containing only that array element."""
    items = explode_variant_array(parse_orders(raw), ITEMS, "item_pos").withColumns(
        ELEMENT.columns(ITEM_FIELDS)
    )
    return _build_dead_letters(
        items, rules, source_id, source_table=F.lit(FROM_ITEM), raw_row=ELEMENT.text()
    )
