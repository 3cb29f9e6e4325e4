"""Mart load jobs. Each job starts from the marts in ``data_dir`` and writes its results to a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.text import trimmed_upper
from martline.functions.variant import DOCUMENT
from martline.orders.corrections import correct_raw_orders
from martline.orders.documents import read_orders
from martline.orders.loads import (
    OrdersLoad,
    load_orders,
    load_report,
    merge_mart,
    refresh_marts,
    upsert_customers,
)
from martline.orders.marts import (
    CUSTOMERS,
    MART_TABLES,
    ORDER_ITEMS,
    ORDERS,
    Mart,
    union_marts,
)
from martline.orders.trial import compare_rule_sets
from martline.orders.validation import DOCUMENT_RULES, STATUSES
from martline.sources.inputs import open_store, read_table, stream_table
from martline.sources.tables import (
    MART_CUSTOMERS,
    ORDER_CHANGES,
    ORDERS_RAW,
    REJECTED_RECORDS,
)


def orders_batch_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the full orders load on all pending changes as one batch and return a load report per target."""
    store = open_store(spark, store_dir, data_dir, [*MART_TABLES, REJECTED_RECORDS])
    load_orders(store, read_table(spark, data_dir, ORDER_CHANGES))
    return load_report(store)


def orders_scheduled_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all pending changes into the marts, applying them sequentially, and return the marts.

    ``OrdersLoad.follow`` runs the same load continuously on a one-minute trigger.
    """
    store = open_store(spark, store_dir, data_dir, MART_TABLES)
    OrdersLoad(store).drain(stream_table(spark, data_dir, ORDER_CHANGES))
    return union_marts(store)


def _merged(
    mart: Mart, spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    store = open_store(spark, store_dir, data_dir, [mart.table])
    merge_mart(store, mart, read_table(spark, data_dir, ORDER_CHANGES))
    return store.read(mart.table)


def merge_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply all changes in a single MERGE on order_id and return the orders mart."""
    return _merged(ORDERS, spark, data_dir, store_dir)


def merge_customers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the distinct customers from all changes in a single MERGE on customer_id and return the customers mart."""
    return _merged(CUSTOMERS, spark, data_dir, store_dir)


def merge_order_items(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the items from all changes in a single MERGE on order_id and item_id and return the items mart."""
    return _merged(ORDER_ITEMS, spark, data_dir, store_dir)


def orders_rule_trial(
    spark: SparkSession,
    data_dir: str,
    old_rules: str = "order_id,customer_id",
    new_rules: str = "order_id,customer_id,status",
    store_dir: str | None = None,
) -> DataFrame:
    """Run a single MERGE of all changes under each rule set and return the orders mart rows whose counts differ.

    A rule set is a comma-separated list of fields to validate: any of order_id, customer_id, email and status.
    """
    rules_by_field = {rule.field: rule for rule in DOCUMENT_RULES}
    baseline, candidate = (
        [rules_by_field[field] for field in fields.split(",")]
        for fields in (old_rules, new_rules)
    )
    current_orders = read_table(spark, data_dir, ORDERS.table)
    changes = read_orders(spark, data_dir, ORDER_CHANGES)
    return compare_rule_sets(
        open_store(spark, store_dir),
        ORDERS,
        current_orders,
        changes,
        baseline,
        candidate,
    )


def customers_type1_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest profile from the raw orders (SCD Type 1) and return the customers mart."""
    store = open_store(spark, store_dir, data_dir, [MART_CUSTOMERS])
    upsert_customers(store, read_orders(spark, data_dir, ORDERS_RAW))
    return store.read(MART_CUSTOMERS)


def raw_status_corrections(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Normalize raw statuses that are invalid only in case or whitespace and return the updated orders mart."""
    store = open_store(spark, store_dir, data_dir, [ORDERS_RAW, *MART_TABLES])
    normalized = trimmed_upper("status")
    correctable = read_orders(spark, store.root, ORDERS_RAW).filter(
        normalized.isin(*STATUSES) & (normalized != F.col("status"))
    )
    correct_raw_orders(
        store,
        correctable.withColumn(
            "raw_data", F.to_json(DOCUMENT.with_members(status=normalized))
        ),
    )
    return store.read(ORDERS.table)


def orders_full_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild all three marts from the raw table alone, with one row per key, and return them."""
    store = open_store(spark, store_dir)
    refresh_marts(store, read_orders(spark, data_dir, ORDERS_RAW))
    return union_marts(store)
