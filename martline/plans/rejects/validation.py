"""Jobs that validate orders against the business rules."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.concurrency import run_concurrently
from martline.operators.changes import is_delete
from martline.operators.keyed import union_by_name
from martline.operators.rules import Rule
from martline.orders.documents import (
    AMOUNT_FIELDS,
    is_first_row_of_document,
    parse_orders,
    read_orders,
)
from martline.orders.strict import (
    ACCEPTED_ITEMS,
    ACCEPTED_ORDERS,
    UNACCEPTED_RECORDS,
    validate_strictly,
)
from martline.orders.validation import (
    DEAD_LETTERS,
    DOCUMENT_RULES,
    ITEM_RULES,
    document_rejects,
    item_rejects,
)
from martline.sources.inputs import open_store, read_table, repartition_small_scan
from martline.sources.store import Store
from martline.sources.tables import ORDER_CHANGES, ORDERS_RAW
from martline.streaming.position import ConsumerProgress


def _store_new_rejects(
    store: Store,
    data_dir: str,
    job_name: str,
    find_rejects: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Validate the changes that ``job_name`` has not yet processed, then store and return the rejects."""
    progress = ConsumerProgress(store, job_name, "change_id")
    with store.transaction() as transaction:
        changes = progress.pending(read_table(store.spark, data_dir, ORDER_CHANGES))
        write_result, _ = run_concurrently(
            store.spark,
            lambda: transaction.append(
                DEAD_LETTERS,
                find_rejects(repartition_small_scan(changes.filter(~is_delete()))),
            ),
            lambda: progress.add(transaction, changes),
        )
    return write_result.rows.withColumnRenamed("source_id", "change_id")


def reject_order_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Dead-letter the incoming documents that lack a required field or have an unknown status, and return them."""

    def find_rejects(changes: DataFrame) -> DataFrame:
        return document_rejects(parse_orders(changes), "change_id")

    rejects = _store_new_rejects(
        open_store(spark, store_dir), data_dir, "reject_documents", find_rejects
    )
    return rejects.select("change_id", "source_table", "error_message", "raw_row")


def reject_order_items(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Dead-letter the incoming items whose quantity is not positive or whose price is negative, and return them."""
    find_rejects = partial(item_rejects, source_id="change_id")
    rejects = _store_new_rejects(
        open_store(spark, store_dir), data_dir, "reject_items", find_rejects
    )
    return rejects.select(
        "change_id", "item_pos", "source_table", "error_message", "raw_row"
    )


def orders_strict_validation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Route all raw documents and items to accepted or dead-letter tables and return each record's outcome."""
    store = open_store(spark, store_dir)
    validate_strictly(store, read_orders(spark, data_dir, ORDERS_RAW))
    accepted = union_by_name(
        [store.read(ACCEPTED_ITEMS), store.read(ACCEPTED_ORDERS)]
    ).withColumn("outcome", F.lit("Accepted"))
    rejected = store.read(UNACCEPTED_RECORDS).withColumnsRenamed(
        {"source_id": "row_id", "error_message": "outcome"}
    )
    return union_by_name([accepted, rejected]).select(
        "row_id", "item_pos", "order_id", "outcome"
    )


def validation_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that pass, fail or are silently dropped because of a null, per load date and rule."""

    def count_outcomes(
        rule: Rule, is_applicable: Column, record: Column | None = None
    ) -> Column:
        outcome = F.when(is_applicable, rule.outcome(record))
        return F.struct(
            F.lit(rule.field),
            F.count_if(is_applicable),
            F.count(outcome),
            F.count_if(outcome),
        )

    rule_counts = [
        *(count_outcomes(rule, is_first_row_of_document()) for rule in DOCUMENT_RULES),
        *(
            count_outcomes(rule, F.isnotnull("item_pos"), F.col("item"))
            for rule in ITEM_RULES
        ),
    ]
    return (
        read_orders(spark, data_dir, ORDERS_RAW, item_fields=AMOUNT_FIELDS)
        .selectExpr(
            "*",
            "to_date(load_time) AS load_date",
            "posexplode_outer(items) AS (item_pos, item)",
        )
        .groupBy("load_date")
        .agg(F.array(*rule_counts).alias("scores"))
        .selectExpr("load_date", "inline(scores) AS (rule, records, decided, passed)")
        .selectExpr(
            "load_date",
            "rule",
            "passed",
            "decided - passed AS failed",
            "records - decided AS undecided",
        )
    )
