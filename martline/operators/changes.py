"""Derive, collapse, pair and replay change data capture (CDC) feeds.

Each change has a ``metadata_action`` and a ``metadata_isupdate`` flag. INSERT/false is an insert, DELETE/false is a
delete, and an update is a DELETE/true pre-image (old values) followed by an INSERT/true post-image (new values).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.functions.logic import all_of
from martline.operators.keyed import latest_per_key, lookup_join, union_by_name
from martline.operators.ordered import lag_monotonic, with_running_aggregates
from martline.operators.slices import Ordering

ACTION, IS_UPDATE = METADATA = ("metadata_action", "metadata_isupdate")


def is_insert() -> Column:
    """Match inserts and update post-images."""
    return F.expr("metadata_action = 'INSERT'")


def is_delete() -> Column:
    """Match deletes and update pre-images."""
    return F.expr("metadata_action = 'DELETE'")


def is_removal() -> Column:
    """Match deletes that are not part of an update (DELETE/false)."""
    return F.expr("metadata_action = 'DELETE' AND NOT metadata_isupdate")


def is_old_half() -> Column:
    """Match update pre-images (DELETE/true)."""
    return F.expr("metadata_action = 'DELETE' AND metadata_isupdate")


def is_new_half() -> Column:
    """Match update post-images (INSERT/true)."""
    return F.expr("metadata_action = 'INSERT' AND metadata_isupdate")


def modifies_existing_row() -> Column:
    """Match changes that delete or update an existing row."""
    return is_removal() | is_new_half()


def is_actionable_change() -> Column:
    """Match changes that can affect a merge, which excludes update pre-images."""
    return is_insert() | is_removal()


def as_insert_changes(df: DataFrame) -> DataFrame:
    """Return the change feed produced by appending ``df`` to a table."""
    return df.withColumns({ACTION: F.lit("INSERT"), IS_UPDATE: F.lit(False)})


def _diff_to_change_feed(
    images: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Convert rows with nullable ``old`` and ``new`` structs into a change feed."""
    old, new = F.col("old"), F.col("new")
    in_both = old.isNotNull() & new.isNotNull()
    unchanged = in_both & all_of(
        F.equal_null(f"old.{name}", f"new.{name}") for name in compare_cols
    )
    return (
        images.filter(~unchanged)
        .select(
            *keys, in_both.alias(IS_UPDATE), old.alias("DELETE"), new.alias("INSERT")
        )
        .unpivot([*keys, IS_UPDATE], ["DELETE", "INSERT"], ACTION, "side")
        .filter("side IS NOT NULL")
        .select(*keys, *METADATA, "side.*")
    )


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the change feed from ``old`` to ``new``. Both need unique keys; value comparison is null-safe."""
    value_cols = [name for name in new.columns if name not in keys]
    old_images, new_images = (
        df.select(*keys, F.struct(*value_cols).alias(name))
        for name, df in (("old", old), ("new", new))
    )
    return _diff_to_change_feed(
        old_images.join(new_images, list(keys), "full"), keys, value_cols
    )


def diff_consecutive_versions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    version_col: str,
    next_version: Column,
) -> DataFrame:
    """Compute ``table_changes`` between all consecutive versions of a table in a single shuffle.

    The first version is compared with an empty table. Within a version, only the latest row per key by ``order_by``
    is used. ``next_version`` is null for the last version.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, *order_by, version_col)
    ]

    def latest_image(side: str) -> Column:
        return F.max_by(
            F.struct(*value_cols), F.when(F.col("_side") == side, F.struct(*order_by))
        ).alias(side)

    # Each row is the post-image for its own version and the pre-image for the next.
    images = (
        df.withColumns({"new": F.col(version_col), "old": next_version})
        .unpivot([*keys, *order_by, *value_cols], ["new", "old"], "_side", version_col)
        .filter(F.isnotnull(version_col))
        .groupBy(version_col, *keys)
        .agg(latest_image("old"), latest_image("new"))
    )
    return _diff_to_change_feed(images, [version_col, *keys], value_cols)


def collapse_changes(
    changes: DataFrame, keys: Sequence[str], sequence: str, value_cols: Sequence[str]
) -> DataFrame:
    """Reduce a feed to net changes by comparing each key's state before its first change and after its last."""
    image = F.struct(sequence, *value_cols)
    images = (
        changes.filter(is_insert() | is_delete())
        .groupBy(*keys)
        .agg(
            F.min_by(F.when(is_delete(), image), sequence).alias("old"),
            F.max_by(F.when(is_insert(), image), sequence).alias("new"),
        )
    )
    return _diff_to_change_feed(images, keys, value_cols)


def replay_changes(
    base: DataFrame, changes: DataFrame, keys: Sequence[str], sequence: str
) -> DataFrame:
    """Apply ``changes`` to ``base``. The ``sequence`` column identifies each row's last change, or is null if none."""
    valid_changes = changes.filter(is_insert() | is_delete())
    unchanged = lookup_join(
        base, valid_changes.select(*keys).distinct(), keys, "left_anti"
    )
    latest_changes = latest_per_key(
        valid_changes.select(*base.columns, sequence, ACTION), keys, [sequence]
    )
    return union_by_name([unchanged, latest_changes.filter(is_insert()).drop(ACTION)])


def rewind_changes(
    table: DataFrame, changes: DataFrame, keys: Sequence[str], sequence: str
) -> DataFrame:
    """Roll back ``changes`` already applied to ``table``, restoring each key to its state before its first change."""
    original_row = F.min_by(
        F.when(is_delete(), F.struct(*table.columns)), sequence
    ).alias("found")
    changed = changes.filter(is_insert() | is_delete()).groupBy(*keys).agg(original_row)
    unchanged = lookup_join(table, changed.select(*keys), keys, "left_anti")
    return unchanged.union(changed.filter("found IS NOT NULL").select("found.*"))


def pair_updates(
    changes: DataFrame, ordering: Ordering, value_cols: Sequence[str]
) -> DataFrame:
    """Return each update's post-image, with the ``value_cols`` of its pre-image in an ``old`` struct.

    The pre-image must immediately precede the post-image among that row's changes. Unpaired images are dropped.
    """
    pre_image = F.struct(
        *ordering.order, F.when(is_old_half(), F.struct(*value_cols)).alias("old")
    )
    with_previous = with_running_aggregates(
        changes, ordering, previous=lag_monotonic(pre_image)
    )
    return (
        with_previous.select("*", "previous.old")
        .drop("previous")
        .filter(is_new_half() & F.isnotnull("old"))
    )
