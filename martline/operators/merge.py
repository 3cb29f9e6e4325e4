"""MERGE for plain Parquet in two steps: compute row-level *edits* from the changes, then apply them to the table.

Computing edits reads only the target's key columns and produces no more edits than there are changes, so a load
writes only what its batch changed instead of rewriting the table. All merges follow these rules:

==============  ===========================  =================
change          when matched                 when not matched
==============  ===========================  =================
INSERT/false    no-op                        insert a row
INSERT/true     update all matching rows     insert a row
DELETE/false    delete all matching rows     no-op
DELETE/true     no-op                        no-op
==============  ===========================  =================

Keys need not be unique, and a key containing a null never matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.functions.logic import all_not_null, is_true
from martline.operators.changes import (
    ACTION,
    modifies_existing_row,
    is_actionable_change,
    is_insert,
    is_new_half,
    is_removal,
)
from martline.operators.keyed import (
    latest_per_key,
    lookup_join,
    prevent_broadcast,
    union_by_name,
)

# An edit has the table's columns, an edit type and, for a merged update or delete, the number of matched target rows.
EDIT = "_edit"
MATCHED_ROWS = "_matched_rows"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Stored rows and edits are versioned. An edit only affects rows from earlier versions.
VERSION = "_version"


def is_edit(edit_type: str) -> Column:
    """Match edits of the given type."""
    return F.col(EDIT) == edit_type


def as_edits(df: DataFrame, edit_type: Column | str) -> DataFrame:
    """Convert rows to insert or delete-by-key edits without reading the target."""
    return df.withColumns(
        {EDIT: F.lit(edit_type), MATCHED_ROWS: F.lit(None).cast("bigint")}
    )


def as_replace_edits(df: DataFrame) -> DataFrame:
    """Build delete and insert edits that replace all rows with matching keys by the rows of ``df``."""
    return as_edits(df, F.explode(F.lit([DELETE, INSERT])))


def _key_counts(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    return prevent_broadcast(
        target.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias(MATCHED_ROWS))
    )


def batch_edits(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence: Sequence[str],
    on_conflict: Literal["latest", "error"] = "latest",
) -> DataFrame:
    """Compute edits by matching all changes against the original target, like a single MERGE statement.

    Every unmatched INSERT adds a row, including duplicates. If several changes update or delete the same key, the
    latest by ``sequence`` is used, or the job fails if ``on_conflict`` is "error". ``sequence`` must have no ties.
    """
    is_unmatched = F.isnull(MATCHED_ROWS)
    # Deduplicate matched changes per key. Each unmatched insert gets its own group so that none are dropped.
    candidates = (
        lookup_join(
            changes.filter(is_actionable_change()), _key_counts(target, keys), keys
        )
        .filter(F.when(is_unmatched, is_insert()).otherwise(modifies_existing_row()))
        .select(
            *target.columns,
            *sequence,
            ACTION,
            MATCHED_ROWS,
            F.when(is_unmatched, F.struct(*sequence)).alias("_apart"),
        )
    )
    latest_changes = latest_per_key(
        candidates, [*keys, "_apart"], sequence, _rivals=F.count("*")
    )
    edit_type = F.when(is_unmatched, INSERT).when(is_insert(), UPDATE).otherwise(DELETE)
    if on_conflict == "error":
        message = F.concat(F.lit("Several changes alter "), F.to_json(F.struct(*keys)))
        edit_type = F.when(F.col("_rivals") > 1, F.raise_error(message)).otherwise(
            edit_type
        )
    return latest_changes.select(*target.columns, edit_type.alias(EDIT), MATCHED_ROWS)


def sequential_edits(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], sequence: Sequence[str]
) -> DataFrame:
    """Compute edits equivalent to applying changes one by one in ``sequence`` order, regardless of batch boundaries.

    No iteration is needed: a key's last delete supersedes all earlier changes. Among the INSERTs that follow, the
    last update is used or, if there is none and the key is absent, the first insert.
    """
    sort_key = F.struct(*sequence)
    values = F.struct(*(name for name in target.columns if name not in keys))
    keyed_changes = changes.filter(all_not_null(keys) & is_actionable_change())
    last_deletes = (
        keyed_changes.filter(is_removal())
        .groupBy(*keys)
        .agg(F.max(sort_key).alias("_removal"))
    )
    key_states = (
        lookup_join(keyed_changes, prevent_broadcast(last_deletes), keys)
        .filter(F.isnull("_removal") | (sort_key >= F.col("_removal")))
        .groupBy(*keys)
        .agg(
            F.bool_or(is_removal()).alias("_removed"),
            F.max_by(values, F.when(is_new_half(), sort_key)).alias("_last_update"),
            F.min_by(values, F.when(is_insert(), sort_key)).alias("_first_insert"),
        )
        .join(_key_counts(target, keys), list(keys), "left")
    )
    is_matched = F.isnotnull(MATCHED_ROWS)
    is_deleted = F.col("_removed")
    is_retained = is_matched & ~is_deleted
    edit_types = F.array(
        F.when(is_matched & is_deleted, DELETE),
        F.when(is_retained & F.isnotnull("_last_update"), UPDATE),
        F.when(~is_retained & F.isnotnull("_first_insert"), INSERT),
    )
    keyed_edits = (
        key_states.withColumns(
            {
                "_values": F.coalesce("_last_update", "_first_insert"),
                EDIT: F.explode(edit_types),
            }
        )
        .filter(F.isnotnull(EDIT))
        .select(*keys, "_values.*", EDIT, MATCHED_ROWS)
    )
    null_key_inserts = changes.filter(~all_not_null(keys) & is_insert()).select(
        *target.columns
    )
    return as_edits(null_key_inserts, INSERT).unionByName(keyed_edits)


def insert_only_edits(
    target: DataFrame, source: DataFrame, keys: Sequence[str], batch_col: str
) -> DataFrame:
    """Compute the edits for merging any number of insert-only batches in ``batch_col`` order, in a single pass.

    A key missing from the target gets all its rows from the first batch containing it; later batches are ignored. If
    the target also has ``batch_col``, batches may arrive in parts and out of order: rows from the batch that added a
    key are appended, and rows from an earlier batch replace it. A null target ``batch_col`` precedes all batches.
    """
    target_batch = (
        F.col(batch_col)
        if batch_col in target.columns
        else F.lit(None).cast(source.schema[batch_col].dataType)
    )
    target_keys = target.select(
        *keys, F.struct(target_batch.alias("since")).alias("_held")
    )
    # Only join back keys that are in the target or in multiple batches. These are rare in a feed of new rows.
    conflicting_keys = (
        union_by_name([source.select(*keys, batch_col), target_keys])
        .filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.min(batch_col).alias("_first"),
            F.max(batch_col).alias("_last"),
            F.count("_held").alias(MATCHED_ROWS),
            F.when(
                F.count("_held") == F.count("_held.since"), F.min("_held.since")
            ).alias("_since"),
        )
        .filter(f"{MATCHED_ROWS} > 0 OR _first < _last")
    )
    is_earliest_batch = (F.col(batch_col) == F.col("_first")) & F.expr(
        f"{MATCHED_ROWS} = 0 OR _first <= _since"
    )
    inserts = lookup_join(source, conflicting_keys, keys).filter(
        F.isnull("_first") | is_earliest_batch
    )
    deletes = conflicting_keys.filter("_first < _since").select(
        *keys, F.lit(DELETE).alias(EDIT), MATCHED_ROWS
    )
    return union_by_name([as_edits(inserts.select(*target.columns), INSERT), deletes])


def upsert_edits(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute SCD Type 1 upsert edits: update matched keys and insert the rest. ``source`` has one row per key."""
    edit_type = F.when(F.isnull(MATCHED_ROWS), INSERT).otherwise(UPDATE)
    joined = source.join(_key_counts(target, keys), list(keys), "left")
    return joined.select(*target.columns, edit_type.alias(EDIT), MATCHED_ROWS)


def overlay_edits(
    df: DataFrame,
    edits: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    updates_apart: bool = False,
    many_edits: bool = False,
) -> DataFrame:
    """Drop rows deleted by a later version, and overwrite ``update_cols`` in rows updated by one.

    With ``updates_apart``, updated rows come from a second, key-only scan. All other rows keep their stored columns,
    which allows predicate pushdown on any of them. With ``many_edits``, the edits are never broadcast.
    """
    version = F.col(VERSION)
    aggs = [F.max(F.when(is_edit(DELETE), version)).alias("_deleted_in")]
    if update_cols:
        aggs.append(
            F.max(F.when(is_edit(UPDATE), F.struct(VERSION, *update_cols))).alias(
                "_update"
            )
        )
    latest_edits = edits.filter(~is_edit(INSERT)).groupBy(*keys).agg(*aggs)
    joined = lookup_join(
        df, prevent_broadcast(latest_edits) if many_edits else latest_edits, keys
    )
    live_rows = joined.filter(
        F.isnull("_deleted_in") | (F.col("_deleted_in") <= version)
    )
    if update_cols:
        update = F.col("_update")
        is_updated = update[VERSION] > version
        if updates_apart:
            updated_rows = live_rows.filter(is_updated).withColumns(
                {name: update[name] for name in update_cols}
            )
            live_rows = live_rows.filter(~is_true(is_updated)).union(updated_rows)
        else:
            values = F.when(is_updated, update).otherwise(
                F.struct(VERSION, *update_cols)
            )
            live_rows = live_rows.withColumns(
                {name: values[name] for name in update_cols}
            )
    return live_rows.drop("_deleted_in", "_update")


def apply_edits(target: DataFrame, edits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply one set of edits and return the full table. Intended for tables managed outside a ``Store``."""
    value_cols = [name for name in target.columns if name not in keys]
    live_rows = overlay_edits(
        target.withColumn(VERSION, F.lit(0)),
        edits.withColumn(VERSION, F.lit(1)),
        keys,
        value_cols,
    )
    return live_rows.drop(VERSION).unionByName(
        edits.filter(is_edit(INSERT)).select(*target.columns)
    )
