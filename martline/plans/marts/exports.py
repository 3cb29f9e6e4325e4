"""Mart exports: the revenue report, sorted files and order documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.logic import nulls_last
from martline.operators.keyed import lookup_join
from martline.operators.ordered import sorted_across_files, with_global_rank
from martline.orders.documents import ITEM_FIELDS
from martline.sources.inputs import read_table
from martline.sources.scratch import materialize, scratch_folder, write_with_metrics
from martline.sources.tables import MART_CUSTOMERS, MART_ORDER_ITEMS, MART_ORDERS, Table

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def _aggregate_items_by_order(
    spark: SparkSession, data_dir: str, *aggregates: Column
) -> DataFrame:
    """Deduplicate item rows, then compute ``total`` and any additional ``aggregates`` per order."""
    items = (
        read_table(spark, data_dir, MART_ORDER_ITEMS)
        .filter("order_id IS NOT NULL")
        .distinct()
    )
    return items.groupBy("order_id").agg(
        F.sum(F.col("qty") * F.col("unit_price")).alias("total"), *aggregates
    )


def daily_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed orders, their customers, units and revenue by day and country, ignoring duplicate rows."""
    orders = (
        read_table(spark, data_dir, MART_ORDERS)
        .filter("status = 'COMPLETED'")
        .groupBy("order_id")
        .agg(F.min(nulls_last("order_date", "customer_id")).alias("first"))
        .select(
            "order_id",
            F.to_date("first.order_date").alias("order_day"),
            "first.customer_id",
        )
    )
    order_totals = _aggregate_items_by_order(
        spark, data_dir, F.sum("qty").alias("units")
    )
    customers = read_table(spark, data_dir, MART_CUSTOMERS)
    countries = customers.groupBy("customer_id").agg(F.min("country").alias("country"))
    return (
        lookup_join(
            orders.join(order_totals, "order_id", "left"), countries, ["customer_id"]
        )
        .groupBy("order_day", "country")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.zeroifnull(F.sum("units")).alias("units"),
            F.zeroifnull(F.sum("total")).alias("revenue"),
        )
    )


def _export_sorted(
    spark: SparkSession, data_dir: str, table: Table, export_dir: str | None
) -> DataFrame:
    sorted_df = sorted_across_files(read_table(spark, data_dir, table), table.keys)
    write_result = write_with_metrics(
        spark, sorted_df, export_dir or scratch_folder(spark, table.name)
    )
    return with_global_rank(
        write_result.rows, nulls_last(*table.keys), write_result.count
    ).select("position", *table.columns)


def orders_sorted_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export orders to a new directory, globally sorted by key in filename order. Return rows with their position."""
    return _export_sorted(spark, data_dir, MART_ORDERS, export_dir)


def customers_sorted_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export customers to a new directory, globally sorted by key in filename order. Return rows with their position."""
    return _export_sorted(spark, data_dir, MART_CUSTOMERS, export_dir)


def order_items_sorted_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export items to a new directory, globally sorted by key in filename order. Return rows with their position."""
    return _export_sorted(spark, data_dir, MART_ORDER_ITEMS, export_dir)


def order_documents_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Denormalize the marts into JSON order documents and write them under ``export_dir`` at paths ingest picks up."""
    item_columns = [field.name for field in ITEM_FIELDS]
    sorted_items = F.sort_array(F.collect_list(nulls_last(*item_columns)))
    items = F.transform(
        sorted_items,
        lambda item: F.struct(*(item[name].alias(name) for name in item_columns)),
    )
    customers = (
        read_table(spark, data_dir, MART_CUSTOMERS)
        .groupBy("customer_id")
        .agg(F.min(nulls_last("email", "name", "country")).alias("chosen"))
    )
    orders = lookup_join(
        read_table(spark, data_dir, MART_ORDERS).distinct(), customers, ["customer_id"]
    )
    nested_orders = materialize(
        lookup_join(
            orders,
            _aggregate_items_by_order(spark, data_dir, items.alias("items")),
            ["order_id"],
        ).select(
            *MART_ORDERS.columns,
            F.struct(
                "customer_id", "chosen.name", "chosen.email", "chosen.country"
            ).alias("customer"),
            F.coalesce("items", F.array()).alias("items"),
            F.zeroifnull("total").alias("total"),
        )
    ).rows
    document_fields = ["order_id", "order_date", "status", "customer", "items"]
    output_dir = export_dir or scratch_folder(spark, "export")
    nested_orders.select(*document_fields).write.options(**_JSON_WRITE_OPTIONS).json(
        f"{output_dir}/orders"
    )
    return nested_orders.select(
        *MART_ORDERS.columns,
        "customer.email",
        F.size("items").cast("bigint").alias("item_count"),
        "total",
        F.to_json(F.struct(*document_fields), _JSON_WRITE_OPTIONS).alias("document"),
    )
