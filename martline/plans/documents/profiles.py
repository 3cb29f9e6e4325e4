"""Data profiling for the schemaless raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.accounts.snapshots import ACCOUNT_FIELDS, read_snapshots
from martline.functions.variant import (
    DOCUMENT,
    ELEMENT,
    Field,
    VariantPath,
    explode_variant_array,
)
from martline.operators.shapes import extract_json_shape, explode_typed_paths
from martline.orders.documents import (
    ITEM_FIELDS,
    ITEMS,
    ORDER_FIELDS,
    explode_items,
    is_first_row_of_document,
    read_orders,
)
from martline.sources.inputs import read_table, repartition_small_scan
from martline.sources.tables import ACCOUNTS_RAW, ORDERS_RAW, Table

_ITEM_PREFIX = "items[]."


def flatten_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw orders to one typed row per item, including order-level fields. No validation is applied."""
    items = explode_items(read_orders(spark, data_dir, ORDERS_RAW))
    order_columns = ["order_id", "order_date", "status", "customer_id", "country"]
    return items.select(
        "row_id", "item_pos", *order_columns, *(field.name for field in ITEM_FIELDS)
    )


def _orders_with_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_variant_array(
        read_orders(spark, data_dir, ORDERS_RAW), ITEMS, "item_pos", keep_empty=True
    )


def json_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each expected order field is missing, explicitly null or populated."""

    def count_presence(label: str, column: str, index: int) -> Column:
        value = F.get(column, index)
        return F.struct(
            F.lit(label),
            F.count(column),
            F.count(value),
            F.count_if(VariantPath(value).is_json_null()),
        )

    def extract_values(parent: VariantPath, paths: Sequence[str]) -> Column:
        return F.array(*(parent.at(path).read("variant") for path in paths))

    order_paths = [*(field.path for field in ORDER_FIELDS), "customer", "items"]
    item_paths = [field.path for field in ITEM_FIELDS]
    profile = [
        *(
            count_presence(path, "in_order", index)
            for index, path in enumerate(order_paths)
        ),
        *(
            count_presence(_ITEM_PREFIX + path, "in_item", index)
            for index, path in enumerate(item_paths)
        ),
    ]
    return (
        _orders_with_elements(spark, data_dir)
        .select(
            F.when(
                is_first_row_of_document(), extract_values(DOCUMENT, order_paths)
            ).alias("in_order"),
            F.when(F.isnotnull("item_pos"), extract_values(ELEMENT, item_paths)).alias(
                "in_item"
            ),
        )
        .agg(F.array(*profile).alias("profile"))
        .selectExpr("inline(profile) AS (field, records, with_key, json_null)")
        .selectExpr(
            "field",
            "records - with_key AS absent",
            "json_null",
            "with_key - json_null AS present",
        )
    )


def _conversion_checks(
    parent: VariantPath, fields: Sequence[Field], prefix: str, item_pos: Column
) -> list[Column]:
    """Return one struct per typed field, whose ``value`` is null unless the conversion fails."""
    return [
        F.struct(
            F.lit(prefix + field.path).alias("field"),
            item_pos.alias("item_pos"),
            value.alias("value"),
        )
        for field, value in parent.unconvertible(fields).items()
    ]


def _find_conversion_errors(
    source: Table, records: DataFrame, checks: Sequence[Column]
) -> DataFrame:
    results = records.select(
        F.lit(source.name).alias("source"), "row_id", F.inline(F.array(*checks))
    )
    return results.filter("value IS NOT NULL")


def unconvertible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that cannot be cast to their column's type. Each would fail a strictly typed load."""
    null_pos = F.lit(None).cast("int")
    order_checks = [
        F.when(is_first_row_of_document(), check)
        for check in _conversion_checks(DOCUMENT, ORDER_FIELDS, "", null_pos)
    ]
    item_checks = _conversion_checks(
        ELEMENT, ITEM_FIELDS, _ITEM_PREFIX, F.col("item_pos")
    )
    snapshot_checks = _conversion_checks(DOCUMENT, ACCOUNT_FIELDS, "", null_pos)
    order_errors = _find_conversion_errors(
        ORDERS_RAW,
        _orders_with_elements(spark, data_dir),
        [*order_checks, *item_checks],
    )
    return order_errors.union(
        _find_conversion_errors(
            ACCOUNTS_RAW, read_snapshots(spark, data_dir), snapshot_checks
        )
    )


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every path and JSON type in the raw orders, at any depth, with when it was first and last seen.

    A path that appears late, or with a second type, indicates that a producer has changed its schema.
    """
    shapes = (
        repartition_small_scan(read_table(spark, data_dir, ORDERS_RAW))
        .groupBy(extract_json_shape("raw_data").alias("shape"))
        .agg(
            F.count("*").alias("documents"),
            F.min("load_time").alias("first"),
            F.max("load_time").alias("last"),
        )
        .withColumn("shape_id", F.sha2("shape", 256))
    )
    return (
        explode_typed_paths(shapes, "shape")
        .distinct()
        .groupBy("path", "json_type")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that were received more than once. Multiple distinct payloads mean a revision was ignored."""
    payloads = (
        read_orders(spark, data_dir, ORDERS_RAW)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id", DOCUMENT.fingerprint())
        .agg(
            F.count("*").alias("copies"),
            F.min("load_time").alias("first"),
            F.max(F.struct("load_time", "row_id")).alias("last"),
        )
    )
    orders = payloads.groupBy("order_id").agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("distinct_contents"),
        F.min("first").alias("first_load"),
        F.max("last")["load_time"].alias("last_load"),
        F.max("last")["row_id"].alias("latest_row_id"),
    )
    return orders.filter("deliveries > 1")
