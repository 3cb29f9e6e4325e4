"""Jobs that inspect and replay records from the dead-letter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.clock import EPOCH, timestamp_ntz_lit
from martline.operators.keyed import lookup_join
from martline.operators.ordered import with_global_rank
from martline.operators.rules import passes_rules
from martline.orders.documents import parse_orders, read_orders
from martline.orders.replay import RECOVERED_ORDERS, replay_rejects
from martline.orders.validation import DOCUMENT_RULES, FROM_DOCUMENT
from martline.sources.inputs import open_store, read_table, repartition_small_scan
from martline.sources.scratch import materialize
from martline.sources.tables import (
    MART_CUSTOMERS,
    MART_ORDERS,
    ORDERS_RAW,
    REJECTED_RECORDS,
)


def rejects_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dead letters with a newest-first ``position`` and their order_id, if present."""
    sort_key = F.struct(timestamp_ntz_lit(EPOCH) - F.col("rejected_at"))
    ranked = with_global_rank(read_table(spark, data_dir, REJECTED_RECORDS), sort_key)
    columns = [
        "position",
        "source_table",
        "error_message",
        "rejected_at",
        "order_id",
        "raw_row",
    ]
    return parse_orders(ranked, "raw_row").select(*columns)


def reject_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected order with the first valid document loaded after its last rejection, if any."""
    dead_letters = read_table(spark, data_dir, REJECTED_RECORDS).filter(
        F.col("source_table") == FROM_DOCUMENT
    )
    rejected_orders = materialize(
        parse_orders(repartition_small_scan(dead_letters), "raw_row")
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("rejects"),
            F.min("rejected_at").alias("first_rejected_at"),
            F.max("rejected_at").alias("last_rejected_at"),
        )
    ).rows
    valid_orders = read_orders(spark, data_dir, ORDERS_RAW).filter(
        passes_rules(DOCUMENT_RULES)
    )
    fixes = (
        lookup_join(valid_orders, rejected_orders, ["order_id"], "inner")
        .filter("load_time > last_rejected_at")
        .groupBy("order_id")
        .agg(
            F.min(
                F.struct(
                    F.col("load_time").alias("fixed_at"),
                    F.col("row_id").alias("fixed_row_id"),
                )
            ).alias("fix")
        )
    )
    return rejected_orders.join(fixes, "order_id", "left").select(
        *rejected_orders.columns, "fix.*"
    )


def reject_replay(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Repair orders rejected only for a misspelled status or missing email and stage them for the next load."""
    store = open_store(spark, store_dir, data_dir, [REJECTED_RECORDS])
    replay_rejects(store, read_table(spark, data_dir, MART_CUSTOMERS))
    return store.read(RECOVERED_ORDERS).select(
        *MART_ORDERS.columns, "email", "rejected_at"
    )
