"""Joins and aggregations over validity intervals ``[valid_from, valid_to)``. A null ``valid_to`` is open-ended.

Joining timestamps to intervals on the key alone compares each timestamp with every interval for that key, which
is quadratic for keys with long histories. All operators in this module avoid that join.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.functions.clock import epoch_micros
from martline.functions.logic import all_not_null, any_of
from martline.operators.keyed import alias_columns, lookup_join, union_by_name
from martline.operators.ordered import (
    RunningAggregate,
    lead_monotonic,
    max_before,
    sum_before,
    with_running_aggregates,
)
from martline.operators.slices import Ordering, sampled_ordering

# Each grid cell spans 2 ** grid microseconds. The coarsest grid has one cell on either side of the Unix epoch.
_GRID_STEP = 3
_COARSEST_GRID = 63


def has_duration() -> Column:
    """Match rows with a non-empty interval. Never evaluates to null."""
    return F.expr(
        "valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def covers(time: Column) -> Column:
    """Match rows whose interval contains ``time``."""
    return (F.col("valid_from") <= time) & (
        (F.col("valid_to") > time) | F.isnull("valid_to")
    )


def join_covering(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Inner join each point to the intervals with the same key that contain its ``time_col``. Nulls never match.

    This is a binned range join. Each interval is assigned to the finest time grid whose cells are longer than the
    interval, so it spans at most two cells. Each point probes one cell per grid used by its key, and only finds
    intervals of roughly that cell's length. There are few such candidates unless the intervals overlap.
    """
    best_fit_grid = (
        F.floor(F.log2(F.col("_end") - F.col("_start")) / _GRID_STEP) + 1
    ) * _GRID_STEP
    binned = (
        intervals.filter(all_not_null(keys) & has_duration())
        .withColumns(
            {
                "_start": epoch_micros(F.col("valid_from")),
                "_end": epoch_micros(F.col("valid_to")),
            }
        )
        .withColumn("_grid", F.least(best_fit_grid, F.lit(_COARSEST_GRID)).cast("int"))
    )
    cells = binned.withColumn(
        "_cell",
        F.expr("explode(sequence(_start >> _grid, coalesce(_end >> _grid, 0)))"),
    )
    grids_in_use = binned.groupBy(*keys).agg(
        F.expr("bit_or(1L << _grid) AS _grids"),
        F.expr("if(every(_end IS NOT NULL), max(_end), NULL) AS _last_end"),
    )
    all_grids = F.sequence(F.lit(_GRID_STEP), F.lit(_COARSEST_GRID), F.lit(_GRID_STEP))
    probes = (
        lookup_join(
            points.filter(all_not_null([*keys, time_col])), grids_in_use, keys, "inner"
        )
        .withColumn("_time", epoch_micros(F.col(time_col)))
        .filter("_last_end IS NULL OR _time < _last_end")
        .withColumn("_grid", F.explode(all_grids))
        .filter("getbit(_grids, _grid) = 1")
        .withColumn("_cell", F.expr("_time >> _grid"))
    )
    matches = probes.join(cells, [*keys, "_grid", "_cell"]).filter(
        covers(F.col(time_col))
    )
    return matches.drop(
        "_start", "_end", "_time", "_last_end", "_grids", "_grid", "_cell"
    )


def as_of_join(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left join points to intervals using ``join_covering``. Each distinct key and time is looked up only once."""
    matches = join_covering(
        points.select(*keys, time_col).distinct(), intervals, keys, time_col
    )
    return lookup_join(points, matches, [*keys, time_col])


def _boundary_deltas(
    intervals: DataFrame, keys: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Emit a delta row per boundary ``instant``, adding ``amounts`` at the start and subtracting them at the end."""
    signed = {
        name: F.when(F.col("_starts"), amount).otherwise(-amount)
        for name, amount in amounts.items()
    }
    return (
        intervals.filter(has_duration())
        .selectExpr(
            "*", "stack(2, valid_from, true, valid_to, false) AS (instant, _starts)"
        )
        .filter("instant IS NOT NULL")
        .select(*keys, "instant", *alias_columns(signed))
    )


def _sum_deltas(
    boundaries: DataFrame, keys: Sequence[str], amounts: Collection[str]
) -> DataFrame:
    """Sum deltas per key and instant, so duplicate intervals are aggregated before sorting."""
    return boundaries.groupBy(*keys, "instant").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in amounts)
    )


def _accumulate_deltas(
    deltas: DataFrame,
    ordering: Ordering,
    amounts: Collection[str],
    **extra_aggs: RunningAggregate,
) -> DataFrame:
    """Replace each delta with the running total up to and including its row."""
    accumulated = with_running_aggregates(
        deltas,
        ordering,
        **{f"_{name}_before": sum_before(name) for name in amounts},
        **extra_aggs,
    )
    return accumulated.withColumns(
        {name: F.col(f"_{name}_before") + F.col(name) for name in amounts}
    )


def totals_timeline(
    intervals: DataFrame, keys: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Return each key's maximal periods in which the sums of ``amounts`` over active intervals are constant."""
    boundaries = _boundary_deltas(intervals, keys, amounts)
    deltas = _sum_deltas(boundaries, keys, amounts).filter(
        any_of(F.col(name) != 0 for name in amounts)
    )
    running_totals = _accumulate_deltas(
        deltas,
        sampled_ordering(boundaries, keys, ["instant"]),
        amounts,
        valid_to=lead_monotonic("instant"),
    )
    return running_totals.select(
        *keys, F.col("instant").alias("valid_from"), "valid_to", *amounts
    )


def with_totals_at(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add to each point the sums of ``amounts`` over its key's intervals active at ``time_col``, defaulting to 0.

    The points are included in a running sum over the interval boundaries, which avoids a range join.
    """
    probes = points.filter(all_not_null([*keys, time_col])).withColumns(
        {"instant": F.col(time_col), "_asked": F.lit(1)}
    )
    boundaries = _boundary_deltas(intervals.filter(all_not_null(keys)), keys, amounts)
    events = union_by_name([boundaries, probes.select(*keys, "instant", "_asked")])
    deltas = _sum_deltas(events, keys, [*amounts, "_asked"])
    running_totals = _accumulate_deltas(
        deltas, sampled_ordering(events, keys, ["instant"]), amounts
    )
    point_totals = running_totals.filter("_asked > 0").select(
        *keys, F.col("instant").alias(time_col), *amounts
    )
    return lookup_join(points, point_totals, [*keys, time_col]).fillna(0, list(amounts))


def daily_totals(
    intervals: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Sum ``amounts`` per key and ``day`` over the intervals active at the start of that day.

    Daily net changes are expanded into days instead of the intervals, so a window has at most one row per day.
    """

    def ceil_to_date(time_col: str) -> Column:
        return F.date_add(
            (F.col(time_col) - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), 1
        )

    date_intervals = intervals.filter(has_duration()).withColumns(
        {
            "valid_from": F.greatest(ceil_to_date("valid_from"), F.lit(first_day)),
            "valid_to": F.least(
                ceil_to_date("valid_to"), F.lit(last_day + timedelta(days=1))
            ),
        }
    )
    window = Window.partitionBy(*keys).orderBy("instant")
    running_totals = {name: F.sum(name).over(window) for name in amounts}
    return (
        _sum_deltas(_boundary_deltas(date_intervals, keys, amounts), keys, amounts)
        .withColumns(
            {
                **running_totals,
                "_last_day": F.date_sub(F.lead("instant").over(window), 1),
            }
        )
        .select(
            F.explode(F.sequence("instant", "_last_day")).alias("day"), *keys, *amounts
        )
    )


def sweep_starts(
    intervals: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Aggregate intervals per key and ``start`` so overlaps and gaps can be detected without a self-join.

    ``intervals`` counts the rows with that start, ``ends`` is their latest end, ``reach`` is the latest end among
    earlier starts, and ``next_start`` is the following start. Each end is a struct of ``never`` and ``time``.
    Empty intervals are grouped under a null start. ``extra_aggs`` are additional aggregates over each group.
    """
    with_start = intervals.withColumn(
        "start", F.when(has_duration(), F.col("valid_from"))
    )
    latest_end = F.struct(
        F.bool_or(F.isnull("valid_to")).alias("never"), F.max("valid_to").alias("time")
    )
    starts = with_start.groupBy(*keys, "start").agg(
        F.count("*").alias("intervals"),
        F.when(F.isnotnull("start"), latest_end).alias("ends"),
        *alias_columns(extra_aggs),
    )
    ordering = sampled_ordering(with_start, keys, ["start"])
    return with_running_aggregates(
        starts, ordering, reach=max_before("ends"), next_start=lead_monotonic("start")
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals per key. The ``intervals`` column counts the rows merged into each.

    A running count of active intervals identifies where coverage starts and stops. Open-ended intervals get an
    end boundary with a null time that sorts after all others.
    """
    boundaries = (
        intervals.filter(has_duration())
        .selectExpr(
            *keys,
            "stack(2, valid_from, 1, 1, valid_to, -1, 0) AS (time, opened, starts)",
        )
        .withColumn("never", F.isnull("time"))
    )
    ordering = sampled_ordering(boundaries, keys, ["never", "time"])
    deltas = boundaries.groupBy(*keys, *ordering.order).agg(
        F.sum("opened").alias("opened"), F.sum("starts").alias("starts")
    )
    transitions = (
        with_running_aggregates(
            deltas,
            ordering,
            open_before=sum_before("opened"),
            started=sum_before("starts"),
        )
        .withColumn("covered", F.expr("open_before + opened > 0"))
        .filter("covered != (open_before > 0)")
    )
    return (
        with_running_aggregates(
            transitions,
            ordering,
            stop=lead_monotonic(F.struct(*ordering.order, "started")),
        )
        .filter("covered")
        .selectExpr(
            *keys,
            "time AS valid_from",
            "stop.time AS valid_to",
            "stop.started - started AS intervals",
        )
    )
