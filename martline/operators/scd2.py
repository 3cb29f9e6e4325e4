"""SCD Type 2 history: one row per version of an entity, valid from ``valid_from`` until ``valid_to``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.functions.logic import all_not_null, any_of, is_true
from martline.operators.intervals import join_covering, sweep_starts
from martline.operators.keyed import (
    latest_per_key,
    lookup_join,
    prevent_broadcast,
    union_by_name,
)
from martline.operators.merge import DELETE, INSERT, as_edits
from martline.operators.ordered import collapse_runs
from martline.operators.slices import sampled_ordering
from martline.sources.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """An SCD2 dimension definition. Only changes to ``tracked`` attributes create a new version.

    A *snapshot* of the dimension is a row with the key, the attributes and its business time as ``valid_from``.
    """

    key: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def snapshot_columns(self) -> list[str]:
        """The columns of a snapshot."""
        return [self.key, *self.attributes, "valid_from"]

    @property
    def columns(self) -> list[str]:
        """The columns of the history table."""
        return [*self.snapshot_columns, "valid_to", "is_current"]


def _null_timestamp() -> Column:
    return F.lit(None).cast("timestamp_ntz")


def as_current_versions(snapshots: DataFrame) -> DataFrame:
    """Convert each snapshot to an open-ended current version."""
    return snapshots.withColumns(
        {"valid_to": _null_timestamp(), "is_current": F.lit(True)}
    )


def latest_snapshots(
    snapshots: DataFrame, dimension: Dimension, ties: Sequence[str]
) -> DataFrame:
    """Return the latest snapshot and snapshot count per key, by business time (null is oldest), then ``ties``."""
    keyed = snapshots.filter(F.isnotnull(dimension.key)).select(
        *dimension.snapshot_columns, *ties
    )
    return latest_per_key(
        keyed, [dimension.key], ["valid_from", *ties], snapshots=F.count("*")
    )


def _detect_version_changes(
    history: DataFrame, latest: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row per version ``expired`` by a ``snapshot``, plus one with null ``expired`` per new version.

    Both are found in a single pass over the history. Each snapshot is grouped with its unchanged current versions
    and opens a new version if there are none. Expired versions are grouped separately, salted by partition ID.
    """
    is_changed = is_true(
        any_of(F.col(name) != F.col(f"snapshot.{name}") for name in dimension.tracked)
    )
    compared = lookup_join(
        history.filter("is_current"),
        prevent_broadcast(latest),
        [dimension.key],
        "inner",
    ).select(
        "snapshot",
        F.when(is_changed, F.struct(*dimension.columns)).alias("expired"),
        F.when(is_changed, F.spark_partition_id()).alias("salt"),
    )
    return (
        union_by_name([compared, latest.select("snapshot")])
        .groupBy("snapshot", "expired", "salt")
        .agg(F.count("*").alias("copies"))
        .filter("expired IS NOT NULL OR copies = 1")
        .select(
            "snapshot",
            "expired",
            F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
        )
    )


def snapshot_edits(
    history: DataFrame, snapshots: DataFrame, dimension: Dimension, ties: Sequence[str]
) -> DataFrame:
    """Compute the edits that merge one batch of snapshots into the history.

    An entity's latest snapshot expires the current versions that it differs from, and opens a version if none
    remains. A null on either side does not count as a change. Snapshots with a null key always open a version.

    Expiring a version deletes the current row and inserts the closed one. Apply the edits by matching on the key,
    ``is_current`` and the tracked attributes, since current versions that share these always expire together.
    """
    return version_edits(
        history, latest_snapshots(snapshots, dimension, ties), dimension, snapshots
    )


def version_edits(
    history: DataFrame, latest: DataFrame, dimension: Dimension, snapshots: DataFrame
) -> DataFrame:
    """Like ``snapshot_edits``, with precomputed ``latest_snapshots``. Only null-key rows of ``snapshots`` are used."""
    snapshot_struct = F.struct(*dimension.snapshot_columns).alias("snapshot")
    latest = latest.select(dimension.key, snapshot_struct)
    null_key_snapshots = snapshots.filter(F.isnull(dimension.key)).select(
        snapshot_struct
    )

    snapshot = F.col("snapshot")
    expired = F.col("expired")
    opened = snapshot.withField("valid_to", _null_timestamp()).withField(
        "is_current", F.lit(True)
    )
    closed = expired.withField("valid_to", snapshot["valid_from"]).withField(
        "is_current", F.lit(False)
    )
    versions = (
        union_by_name(
            [_detect_version_changes(history, latest, dimension), null_key_snapshots]
        )
        .select(
            F.when(expired.isNull(), opened).alias("opened"),
            "expired",
            closed.alias("closed"),
        )
        .unpivot([], ["opened", "expired", "closed"], "_step", "version")
        .filter("version IS NOT NULL")
        .select("version.*", "_step")
    )
    return as_edits(
        versions, F.when(F.col("_step") == "expired", DELETE).otherwise(INSERT)
    ).drop("_step")


def preview_snapshots(
    history: DataFrame, latest: DataFrame, dimension: Dimension
) -> DataFrame:
    """Dry-run one snapshot per entity, adding a ``verdict`` (the change applied or missed) and an ``is_late`` flag.

    Current versions are aggregated to the min and max of each attribute, so an entity may have any number of them.
    """

    def value_range(name: str) -> Column:
        bounds = (
            F.min(name).alias("low"),
            F.max(name).alias("high"),
            F.bool_or(F.isnull(name)).alias("has_null"),
        )
        return F.struct(*bounds).alias(name)

    def has_changed(name: str) -> Column:
        return (F.col(name) != F.col(f"current.{name}.low")) | (
            F.col(name) != F.col(f"current.{name}.high")
        )

    def has_null_mismatch(name: str) -> Column:
        return F.nvl2(
            name, f"current.{name}.has_null", F.isnotnull(f"current.{name}.low")
        )

    ranges = F.struct(
        *map(value_range, dimension.attributes), F.max("valid_from").alias("newest")
    )
    current = (
        history.filter("is_current").groupBy(dimension.key).agg(ranges.alias("current"))
    )
    untracked = [name for name in dimension.attributes if name not in dimension.tracked]
    change_type = (
        F.when(F.isnull("current"), "new")
        .when(any_of(map(has_changed, dimension.tracked)), "changed")
        .when(any_of(map(has_null_mismatch, dimension.tracked)), "hidden_by_null")
    )
    for name in untracked:
        change_type = change_type.when(
            has_changed(name) | has_null_mismatch(name), "untracked_change"
        )
    return latest.join(current, dimension.key, "left").select(
        *latest.columns,
        change_type.otherwise("unchanged").alias("verdict"),
        is_true(F.col("valid_from") < F.col("current.newest")).alias("is_late"),
    )


def _drop_unchanged_snapshots(
    snapshots: DataFrame, keys: Sequence[str], dimension: Dimension
) -> DataFrame:
    """Keep snapshots that differ from the previous one and add the ``next`` change time. Needs unique times per key."""
    materialized = materialize(snapshots)
    ordering = sampled_ordering(
        materialized.rows, keys, ["valid_from"], materialized.count
    )
    return collapse_runs(
        materialized.rows, ordering, dimension.tracked, carry=["valid_from"]
    )


def build_history(
    snapshots: DataFrame, dimension: Dimension, ties: Sequence[Column | str]
) -> DataFrame:
    """Build a contiguous version history per entity from a full snapshot log, in business-time order.

    Snapshots with the same timestamp are deduplicated, keeping the greatest by ``ties``. Comparisons here are
    null-safe. Snapshots with a null key or timestamp cannot be sequenced and are dropped.
    """
    dedup_keys = [dimension.key, "valid_from"]
    deduplicated = (
        snapshots.filter(all_not_null(dedup_keys))
        .groupBy(*dedup_keys)
        .agg(
            F.max_by(F.struct(*dimension.attributes), F.struct(*ties)).alias(
                "attributes"
            )
        )
        .select(*dedup_keys, "attributes.*")
    )
    starts = _drop_unchanged_snapshots(deduplicated, [dimension.key], dimension)
    return starts.selectExpr(
        *dimension.snapshot_columns,
        "next.valid_from AS valid_to",
        "next IS NULL AS is_current",
    )


def splice_snapshots(
    history: DataFrame, snapshots: DataFrame, dimension: Dimension, ties: Sequence[str]
) -> DataFrame:
    """Split closed versions at each snapshot strictly inside their interval that changes the values in effect.

    For snapshots with the same timestamp, the greatest by ``ties`` is used. Duplicate history rows are processed
    once and split identically.
    """
    snapshot_struct = F.struct(*dimension.snapshot_columns)
    row_struct = F.struct(*dimension.columns)
    closed = history.filter("valid_to IS NOT NULL").distinct()
    points = snapshots.select(
        dimension.key,
        F.col("valid_from").alias("_at"),
        snapshot_struct.alias("_snapshot"),
        *ties,
    )
    # A segment starts either at the version's own valid_from or at a snapshot within its interval.
    starts = (
        join_covering(points, closed, [dimension.key], "_at")
        .filter("_at > valid_from")
        .select(
            row_struct.alias("_row"),
            F.explode(F.array(snapshot_struct, "_snapshot")).alias("start"),
            *ties,
        )
        .groupBy("_row", "start.valid_from")
        .agg(F.max_by("start", F.struct(*ties)).alias("start"))
        .select("_row", "start.*")
    )
    segments = (
        _drop_unchanged_snapshots(starts, ["_row"], dimension)
        .selectExpr(
            "*",
            "coalesce(next.valid_from, _row.valid_to) AS valid_to",
            "_row.is_current",
        )
        .select("_row", row_struct.alias("_piece"))
    )
    spliced = lookup_join(history.select(row_struct.alias("_row")), segments, ["_row"])
    return spliced.select(F.coalesce("_piece", "_row").alias("version")).select(
        "version.*"
    )


def audit_history(history: DataFrame, key: str) -> DataFrame:
    """Count versions and integrity violations per entity: flag mismatches, invalid intervals, overlaps and gaps."""
    starts = sweep_starts(
        history.filter(F.isnotnull(key)),
        [key],
        current_versions=F.count_if("is_current"),
        flag_mismatches=F.count_if(F.col("is_current") != F.isnull("valid_to")),
    )
    shares_start = F.expr("intervals > 1")
    overlaps_earlier = F.expr("reach.never OR reach.time > start")
    overlaps_later = F.expr(
        "(ends.never AND next_start IS NOT NULL) OR ends.time > next_start"
    )
    overlaps = F.isnotnull("start") & (shares_start | overlaps_earlier | overlaps_later)

    def count_versions_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("intervals")).otherwise(0))

    metrics = starts.groupBy(key).agg(
        F.sum("intervals").alias("versions"),
        F.sum("current_versions").alias("current_versions"),
        F.sum("flag_mismatches").alias("flag_mismatches"),
        count_versions_if(F.isnull("start")).alias("bad_intervals"),
        count_versions_if(overlaps).alias("overlapping"),
        F.count_if(F.expr("NOT reach.never AND reach.time < start")).alias("gaps"),
    )
    has_no_violations = (
        F.greatest("flag_mismatches", "bad_intervals", "overlapping", "gaps") == 0
    )
    return metrics.withColumn(
        "is_sound", (F.col("current_versions") == 1) & has_no_violations
    )
