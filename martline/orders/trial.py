"""Test validation rule changes on copies of a mart before applying them to the live table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.concurrency import run_concurrently
from martline.operators.changes import METADATA, is_actionable_change
from martline.operators.keyed import union_by_name
from martline.operators.merge import apply_edits
from martline.operators.rules import Rule
from martline.orders.documents import ORDER_COLUMNS
from martline.orders.marts import Mart, as_one_batch
from martline.sources.scratch import key_range_metrics, materialize
from martline.sources.store import Store


def compare_rule_sets(
    store: Store,
    mart: Mart,
    live: DataFrame,
    changes: DataFrame,
    old_rules: Sequence[Rule],
    new_rules: Sequence[Rule],
) -> DataFrame:
    """Merge parsed changes into one copy of ``live`` per rule set, and return the rows whose counts differ.

    The copies are stored as ``<mart>_trial_old`` and ``<mart>_trial_new``. Marts and consumer offsets are unchanged.
    """
    columns = ["change_id", *METADATA, *ORDER_COLUMNS, *["items"] * mart.per_item]
    batch = materialize(
        changes.filter(is_actionable_change()).select(*columns),
        **key_range_metrics(mart.leading_key),
    )
    affected = batch.key_filter(mart.leading_key).narrow(live).select(*live.columns)

    def build_copy(label: str, rules: Sequence[Rule]) -> DataFrame:
        merged = apply_edits(
            live,
            as_one_batch(replace(mart, rules=rules), affected, batch.rows),
            mart.table.keys,
        )
        result = transaction.replace(
            mart.table._replace(name=f"{mart.table.name}_trial_{label}"), merged
        )
        return result.rows.withColumn(f"{label}_rows", F.lit(True))

    with store.transaction() as transaction:
        copies = run_concurrently(
            store.spark,
            partial(build_copy, "old", old_rules),
            partial(build_copy, "new", new_rules),
        )
    counts = (F.count(name).alias(name) for name in ("old_rows", "new_rows"))
    return (
        union_by_name(copies)
        .groupBy(*live.columns)
        .agg(*counts)
        .filter("old_rows != new_rows")
    )
