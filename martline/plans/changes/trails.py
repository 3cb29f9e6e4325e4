"""Audit trails that trace individual raw rows and orders through the change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.logic import is_true
from martline.operators.changes import (
    IS_UPDATE,
    METADATA,
    as_insert_changes,
    is_actionable_change,
    is_delete,
    is_insert,
    is_new_half,
    is_old_half,
    pair_updates,
)
from martline.operators.graph import find_chain_ends
from martline.operators.keyed import union_by_name
from martline.operators.ordered import (
    collapse_runs,
    lead_monotonic,
    lag_monotonic,
    with_running_aggregates,
)
from martline.operators.slices import sampled_ordering
from martline.orders.documents import ORDER_COLUMNS, parse_orders
from martline.sources.inputs import (
    raw_orders_before_feed,
    read_table,
    repartition_small_scan,
)
from martline.sources.tables import MART_ORDERS, ORDER_CHANGES


def _read_update_pairs(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    changes = read_table(spark, data_dir, ORDER_CHANGES)
    row_images = (
        parse_orders(
            repartition_small_scan(changes), item_fields=[], only_if=F.col(IS_UPDATE)
        )
        .withColumn("item_count", F.array_size("items"))
        .select("change_id", "row_id", *METADATA, *fields)
    )
    return pair_updates(
        row_images, sampled_ordering(changes, ["row_id"], ["change_id"]), fields
    )


def update_field_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit row for each field changed by an update, with the old and new values as strings."""

    def diff_field(field: str) -> Column:
        old, new = F.col(f"old.{field}"), F.col(field)
        values = old.cast("string").alias("old_value"), new.cast("string").alias(
            "new_value"
        )
        return F.when(
            ~old.eqNullSafe(new), F.struct(F.lit(field).alias("field"), *values)
        )

    fields = [*ORDER_COLUMNS, "item_count"]
    return (
        _read_update_pairs(spark, data_dir, fields)
        .withColumn("diff", F.explode(F.array(*map(diff_field, fields))))
        .filter("diff IS NOT NULL")
        .select("change_id", "diff.field", "row_id", "diff.old_value", "diff.new_value")
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each raw row's order_id and status. An update or delete closes a version."""
    changes = read_table(spark, data_dir, ORDER_CHANGES).filter(is_actionable_change())
    columns = ["change_id", "row_id", "order_id", "status"]
    parsed = parse_orders(repartition_small_scan(changes), only_if=is_insert())
    events = parsed.select(*columns, "changed_at", is_delete().alias("removed"))
    ordering = sampled_ordering(changes, ["row_id"], ["change_id"])
    return (
        collapse_runs(
            events,
            ordering,
            ["order_id", "status", "removed"],
            carry=["changed_at", "removed"],
        )
        .filter("NOT removed")
        .selectExpr(
            *columns,
            "changed_at AS valid_from",
            "next.changed_at AS valid_to",
            "next IS NULL AS is_current",
            "CASE next.removed WHEN true THEN 'delete' WHEN false THEN 'update' END AS ended_by",
        )
    )


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each change against its row's state from the raw table and earlier changes, and count findings per day.

    Any finding other than ``consistent`` means the feed lost or duplicated a change, and the marts have drifted too.
    """
    changes = read_table(spark, data_dir, ORDER_CHANGES).filter(
        is_insert() | is_delete()
    )
    events = union_by_name(
        [changes, as_insert_changes(raw_orders_before_feed(spark, data_dir))]
    )
    ordering = sampled_ordering(events, ["row_id"], ["change_id"])
    state = F.struct(
        "change_id",
        is_insert().alias("exists"),
        is_old_half().alias("is_old_half"),
        "digest",
    )
    existed = is_true(F.col("before.exists"))
    follows_preimage = is_true(F.col("before.is_old_half"))
    finding = (
        F.when(is_insert() & existed, "row_already_there")
        .when(is_delete() & ~existed, "row_not_there")
        .when(
            is_delete() & (F.col("digest") != F.col("before.digest")),
            "other_old_document",
        )
        .when(is_new_half() != follows_preimage, "unpaired_half")
        .when(is_old_half() & ~is_true(F.col("after.is_new_half")), "lost_new_half")
        .otherwise("consistent")
    )
    lookahead = F.struct("change_id", is_new_half().alias("is_new_half"))
    hashed_events = events.withColumn("digest", F.unhex(F.md5("raw_data")))
    return (
        with_running_aggregates(
            hashed_events,
            ordering,
            before=lag_monotonic(state),
            after=lead_monotonic(lookahead),
        )
        .filter("change_id IS NOT NULL")
        .groupBy(F.to_date("changed_at").alias("change_date"), finding.alias("finding"))
        .agg(F.count("*").alias("changes"), F.min("change_id").alias("first_change_id"))
    )


def order_rekey_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order_id replaced by an update to its final ID, and flag whether the old ID is still in the mart.

    A merge never deletes the row under the old key, so rekeying leaves these rows orphaned.
    """
    edges = (
        _read_update_pairs(spark, data_dir, ["order_id"])
        .filter("old.order_id != order_id")
        .groupBy(F.col("old.order_id").alias("node"))
        .agg(F.max_by("order_id", "change_id").alias("successor"))
    )
    mart_keys = (
        read_table(spark, data_dir, MART_ORDERS)
        .selectExpr("order_id AS node", "true AS in_mart")
        .distinct()
    )
    return (
        find_chain_ends(edges)
        .join(mart_keys, "node", "left")
        .selectExpr(
            "node AS order_id",
            "last AS final_order_id",
            "hops",
            "last IS NULL AS in_loop",
            "in_mart",
        )
        .fillna({"in_mart": False})
    )
