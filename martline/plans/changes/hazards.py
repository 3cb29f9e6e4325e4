"""Reports on the errors and stale rows that merging the pending changes would cause. The marts are not modified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.logic import all_not_null, is_true
from martline.operators.changes import (
    ACTION,
    METADATA,
    modifies_existing_row,
    is_actionable_change,
    is_insert,
    is_removal,
)
from martline.operators.keyed import latest_per_key, lookup_join, union_by_name
from martline.operators.rules import first_failure_reason, passes_rules
from martline.orders.documents import AMOUNT_FIELDS, ITEM_ID, ORDER_COLUMNS, read_orders
from martline.orders.marts import MARTS, Mart
from martline.orders.validation import (
    CUSTOMER_RULES,
    DOCUMENT_RULES,
    ITEM_RULES,
    ORDER_RULES,
)
from martline.sources.inputs import read_table
from martline.sources.scratch import materialize
from martline.sources.tables import (
    MART_CUSTOMERS,
    MART_ORDER_ITEMS,
    MART_ORDERS,
    ORDER_CHANGES,
)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_orders(
        spark, data_dir, ORDER_CHANGES, item_fields=[ITEM_ID, *AMOUNT_FIELDS]
    )


def _find_conflicts(mart: Mart, target: DataFrame, changes: DataFrame) -> DataFrame:
    def summarize(conflict_type: str, condition: Column) -> Column:
        return F.struct(
            F.lit(conflict_type).alias("conflict"),
            F.count_if(condition).alias("source_rows"),
            F.max(F.when(condition, F.col("change_id"))).alias("last_change_id"),
        )

    keys = mart.table.keys
    if_matched = summarize("ambiguous_change", modifies_existing_row())
    if_new = summarize("double_insert", is_insert())
    return (
        union_by_name(
            [
                mart.batch_rows(changes),
                target.select(*keys, F.lit(True).alias("in_mart")),
            ]
        )
        .filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.when(F.bool_or("in_mart"), if_matched).otherwise(if_new).alias("finding")
        )
        .select(F.lit(mart.name).alias("target"), *keys, "finding.*")
        .filter("source_rows > 1")
    )


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that multiple changes in one batch would update or delete, or insert more than once."""
    actionable = _changes(spark, data_dir).filter(is_actionable_change())
    changes = materialize(
        actionable.select("change_id", *METADATA, *ORDER_COLUMNS, "items")
    ).rows
    conflicts = union_by_name(
        _find_conflicts(mart, read_table(spark, data_dir, mart.table), changes)
        for mart in MARTS
    )
    return conflicts.select(
        "target",
        "order_id",
        "customer_id",
        "item_id",
        "conflict",
        "source_rows",
        "last_change_id",
    )


def ignored_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that a single MERGE into the orders mart would drop without a dead letter, with the reason.

    An order has ``no_status``, or is ``resent`` as a new row while its key is already in the mart. A delete has
    ``no_order_id``, its order is ``not_in_mart``, or it is an ``invalid_removal`` whose document fails validation. An
    update or delete is ``superseded`` by a later one for the same order.
    """
    is_valid = passes_rules(ORDER_RULES)
    is_rejected = is_insert() & F.isnotnull(first_failure_reason(DOCUMENT_RULES))
    flags = is_true(is_valid).alias("is_valid"), is_rejected.alias("has_letter")
    actionable = _changes(spark, data_dir).filter(is_actionable_change())
    changes = materialize(
        actionable.select("change_id", "order_id", *METADATA, *flags)
    ).rows
    keys = read_table(spark, data_dir, MART_ORDERS).select(
        "order_id", F.lit(True).alias("in_mart")
    )
    orders = (
        union_by_name(
            [
                keys,
                changes.filter(F.col("is_valid") & modifies_existing_row()).select(
                    "order_id", "change_id"
                ),
            ]
        )
        .groupBy("order_id")
        .agg(F.max("in_mart").alias("in_mart"), F.max("change_id").alias("deciding_id"))
        .filter("in_mart")
    )
    in_mart = F.isnotnull("in_mart")
    reason = (
        F.when(F.isnull("order_id"), "no_order_id")
        .when(is_removal() & ~in_mart, "not_in_mart")
        .when(
            ~F.col("is_valid"),
            F.when(is_removal(), "invalid_removal").otherwise("no_status"),
        )
        .when(~modifies_existing_row(), F.when(in_mart, "resent"))
        .when(F.col("change_id") < F.col("deciding_id"), "superseded")
    )
    joined = lookup_join(changes.filter("NOT has_letter"), orders, ["order_id"])
    return joined.select("change_id", "order_id", reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def stale_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mart items removed or invalidated by their order's latest update, which a merge by item key retains."""
    listed_ids = F.col("items.item_id")
    valid_ids = F.filter("items", lambda item: passes_rules(ITEM_RULES, item))[
        "item_id"
    ]
    changes = (
        _changes(spark, data_dir)
        .filter(modifies_existing_row() & F.isnotnull("order_id"))
        .select(
            "order_id",
            "change_id",
            ACTION,
            listed_ids.alias("listed"),
            valid_ids.alias("valid"),
        )
    )
    latest_updates = latest_per_key(changes, ["order_id"], ["change_id"]).filter(
        is_insert()
    )
    items = read_table(spark, data_dir, MART_ORDER_ITEMS).filter(
        all_not_null(MART_ORDER_ITEMS.keys)
    )
    reason = F.when(F.array_contains("listed", F.col("item_id")), "invalid").otherwise(
        "removed"
    )
    return (
        lookup_join(items, latest_updates, ["order_id"], "inner")
        .filter(~is_true(F.array_contains("valid", F.col("item_id"))))
        .select(*MART_ORDER_ITEMS.columns, reason.alias("reason"), "change_id")
    )


def customer_delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that would be deleted along with a raw order, although other orders still reference them."""
    parsed = _changes(spark, data_dir).filter(is_removal())
    removals = materialize(
        parsed.select("change_id", "order_id", "status", "customer_id", "email")
    ).rows
    removed_orders = (
        removals.filter(passes_rules(ORDER_RULES)).select("order_id").distinct()
    )
    orders = (
        read_table(spark, data_dir, MART_ORDERS)
        .select("customer_id", "order_id")
        .distinct()
    )
    union_inputs = [
        removals.filter(passes_rules(CUSTOMER_RULES)).select(
            "customer_id", "change_id"
        ),
        lookup_join(orders, removed_orders, ["order_id"], "left_anti"),
        read_table(spark, data_dir, MART_CUSTOMERS).select(
            "customer_id", F.lit(True).alias("in_mart")
        ),
    ]
    return (
        union_by_name(union_inputs)
        .groupBy("customer_id")
        .agg(
            F.count("change_id").alias("delete_changes"),
            F.count("order_id").alias("remaining_orders"),
            F.bool_or("in_mart").alias("in_mart"),
        )
        .filter("in_mart AND delete_changes > 0 AND remaining_orders > 0")
        .drop("in_mart")
    )
