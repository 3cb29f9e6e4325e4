"""Audits of constraints the marts don't enforce: key uniqueness, referential integrity and consistency with raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.logic import all_not_null
from martline.functions.text import trimmed_lower
from martline.operators.graph import component_roots
from martline.operators.keyed import lookup_join, union_by_name
from martline.orders.documents import read_orders
from martline.orders.loads import latest_rows
from martline.orders.marts import MARTS, ORDERS
from martline.sources.inputs import read_table
from martline.sources.scratch import materialize
from martline.sources.tables import (
    MART_CUSTOMERS,
    MART_ORDER_ITEMS,
    MART_ORDERS,
    ORDERS_RAW,
)


def _count_rows_per_side(key: str, **named_dfs: DataFrame) -> DataFrame:
    """Count each DataFrame's rows per ``key`` (aliased to ``id``), using one shuffle and no join."""
    tagged = union_by_name(
        df.select(F.col(key).alias("id"), F.lit(True).alias(name))
        for name, df in named_dfs.items()
    )
    return tagged.groupBy("id").agg(*(F.count(name).alias(name) for name in named_dfs))


def mart_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders without a customer, items without an order, and orders without items."""
    orders = read_table(spark, data_dir, MART_ORDERS)
    by_customer = _count_rows_per_side(
        "customer_id",
        orders=orders,
        customers=read_table(spark, data_dir, MART_CUSTOMERS),
    )
    by_order = _count_rows_per_side(
        "order_id", orders=orders, items=read_table(spark, data_dir, MART_ORDER_ITEMS)
    )
    missing_customer = by_customer.filter("customers = 0").selectExpr(
        "'order_without_customer' AS problem", "id", "orders AS affected_rows"
    )
    missing_order_or_items = by_order.filter("orders = 0 OR items = 0").selectExpr(
        "if(orders = 0, 'item_without_order', 'order_without_items') AS problem",
        "id",
        "orders + items AS affected_rows",
    )
    return missing_customer.unionByName(missing_order_or_items)


def mart_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each mart. ``distinct_rows = 1`` means the rows are exact duplicates."""
    duplicates = union_by_name(
        read_table(spark, data_dir, mart.table)
        .filter(all_not_null(mart.table.keys))
        .groupBy(*mart.table.columns)
        .count()
        .groupBy(*mart.table.keys)
        .agg(
            F.lit(mart.name).alias("target"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
        )
        .filter("row_count > 1")
        for mart in MARTS
    )
    return duplicates.select(
        "target", "order_id", "customer_id", "item_id", "row_count", "distinct_rows"
    )


def raw_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the orders mart with each order's latest valid raw document, including orders missing on either side."""
    values = F.struct("order_date", "status", "customer_id")
    latest = latest_rows(ORDERS, read_orders(spark, data_dir, ORDERS_RAW))
    expected = latest.select(
        "order_id", values.alias("expected"), F.col("row_id").alias("raw_row_id")
    )
    actual = (
        read_table(spark, data_dir, MART_ORDERS)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("mart_rows"),
            F.min(values).alias("lowest"),
            F.max(values).alias("highest"),
        )
    )
    finding = (
        F.when(F.isnull("mart_rows"), "missing_in_mart")
        .when(F.isnull("expected"), "missing_in_raw")
        .when(F.expr("lowest = expected AND highest = expected"), "match")
        .otherwise("differs")
    )
    joined = expected.join(actual, "order_id", "full")
    return joined.select(
        "order_id",
        finding.alias("finding"),
        F.zeroifnull("mart_rows").alias("mart_rows"),
        "raw_row_id",
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids into connected components by shared email. The smallest id in each is its ``group_id``."""
    sources = read_table(spark, data_dir, MART_CUSTOMERS), read_orders(
        spark, data_dir, ORDERS_RAW
    )
    pairs = (
        union_by_name(df.select("customer_id", "email") for df in sources)
        .filter("customer_id IS NOT NULL")
        .distinct()
    )
    customer_emails = materialize(
        pairs.withColumn("email", trimmed_lower("email"))
    ).rows

    # Link each customer only to the smallest id with the same email, to avoid an edge for every pair.
    non_empty_emails = customer_emails.filter("email != ''")
    shared_emails = (
        non_empty_emails.groupBy("email")
        .agg(
            F.min("customer_id").alias("other"),
            F.max("customer_id").alias("last_holder"),
        )
        .filter("other < last_holder")
    )
    edges = lookup_join(non_empty_emails, shared_emails, ["email"], "inner").selectExpr(
        "customer_id AS node", "other"
    )
    roots = component_roots(edges).selectExpr("node AS customer_id", "root AS group_id")

    members = union_by_name(
        [customer_emails.selectExpr("customer_id", "customer_id AS group_id"), roots]
    )
    customer_groups = members.groupBy("customer_id").agg(
        F.min("group_id").alias("group_id")
    )
    group_sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    return lookup_join(customer_groups, group_sizes, ["group_id"]).fillna(
        {"group_size": 1}
    )
