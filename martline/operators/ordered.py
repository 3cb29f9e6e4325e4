"""Skew-tolerant window operations (running totals, ranks, runs of equal values) that split large groups across tasks.

Rows are shuffled once, and each slice of a hot group is a separate window partition. State shared between slices
is computed from one or two rows per slice. The number of these rows is bounded, so they can be broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martline.functions.logic import all_of
from martline.operators.keyed import lookup_join
from martline.operators.slices import SLICE, Ordering, sample_slice_boundaries


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    """Build a window over all preceding rows, or all following rows if ``backwards`` is set.

    Following rows are covered by reversing the sort order, because a shrinking frame takes quadratic time.
    """
    direction = F.desc if backwards else F.asc
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An ``aggregate`` of ``value`` over the rows strictly before, or strictly ``after``, each row of a group.

    ``combine`` merges two partial results. ``neighbour`` is lag or lead, used when equivalent to the aggregate.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    after: bool = False
    neighbour: Callable[[Column | str], Column] | None = None

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the aggregate as a window expression."""
        if self.neighbour:
            return self.neighbour(self.value).over(
                Window.partitionBy(*partition_by).orderBy(*order_by)
            )
        return self.aggregate(self.value).over(
            _preceding_rows_window(partition_by, order_by, self.after)
        )


def _null_safe_add(one: Column, other: Column) -> Column:
    return F.coalesce(one, F.lit(0)) + F.coalesce(other, F.lit(0))


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, defaulting to 0."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the following rows, defaulting to 0."""
    return RunningAggregate(value, F.sum, _null_safe_add, after=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum non-null value over the preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Take the minimum non-null value over the following rows."""
    return RunningAggregate(value, F.min, F.least, after=True)


def lag_monotonic(value: Column | str) -> RunningAggregate:
    """Take the previous row's value. It must increase in sort order, e.g. a struct starting with the sort columns."""
    return replace(max_before(value), neighbour=F.lag)


def lead_monotonic(value: Column | str) -> RunningAggregate:
    """Take the next row's value. It must increase in sort order."""
    return replace(min_after(value), neighbour=F.lead)


def with_running_aggregates(
    rows: DataFrame, ordering: Ordering, **aggs: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate."""
    partition_by, cross_slice_values = ordering.keys, dict.fromkeys(aggs, F.lit(None))
    if ordering.cuts:
        partition_by, cross_slice_values = [*ordering.keys, SLICE], {
            name: F.col(f"_elsewhere.{name}") for name in aggs
        }
        sliced = ordering.cuts.with_slice(rows, only_if=ordering.is_hot)
        rows = lookup_join(
            sliced,
            F.broadcast(
                _aggregate_across_slices(sliced.filter(ordering.is_hot), ordering, aggs)
            ),
            partition_by,
        )
    results = {
        name: agg.combine(
            agg.over(partition_by, ordering.order), cross_slice_values[name]
        )
        for name, agg in aggs.items()
    }
    return rows.withColumns(results).drop(SLICE, "_elsewhere")


def _aggregate_across_slices(
    hot_rows: DataFrame, ordering: Ordering, aggs: dict[str, RunningAggregate]
) -> DataFrame:
    """Return one row per slice, with each aggregate computed over the group's preceding or following slices."""
    partial_aggs = (agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    cross_slice_aggs = (
        replace(agg, value=name).over(ordering.keys, [SLICE]).alias(name)
        for name, agg in aggs.items()
    )
    slice_totals = hot_rows.groupBy(*ordering.keys, SLICE).agg(*partial_aggs)
    return slice_totals.select(
        *ordering.keys, SLICE, F.struct(*cross_slice_aggs).alias("_elsewhere")
    )


def with_global_rank(
    rows: DataFrame, sort_key: Column, row_count: int | None = None
) -> DataFrame:
    """Add ``position``, the 1-based global rank by the ``sort_key`` struct. Ties share a rank, as in SQL ``RANK``.

    Rows equal to a slice boundary get their own odd-numbered slice. Every frequent value is a boundary, and since
    its rows all tie, they can be salted across tasks.
    """
    boundaries = sample_slice_boundaries(
        rows, rows.count() if row_count is None else row_count, sort_key
    )
    slice_id = F.col(SLICE)
    is_boundary = F.get(boundaries.array, slice_id - 1).eqNullSafe(boundaries.place)
    sliced = boundaries.with_slice(rows).withColumn(
        SLICE, 2 * slice_id - is_boundary.cast("int")
    )

    sizes = dict(sliced.groupBy(SLICE).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(2 * len(boundaries.points))),
            initial=0,
        )
    )
    slice_offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), slice_id
    )

    salted = sliced.withColumn(
        "_salt", F.when(slice_id % 2 == 1, F.spark_partition_id())
    )
    window = Window.partitionBy(SLICE, "_salt").orderBy(
        *(sort_key[name] for name in boundaries.place_type.names)
    )
    return salted.select(
        *rows.columns, (slice_offset + F.rank().over(window)).alias("position")
    )


def sorted_across_files(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows globally, nulls last, so the output files are in sort order when read by file name.

    Ties are broken by source partition ID, so a frequent value can span multiple files.
    """
    with_partition_id = rows.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.orderBy(*map(F.asc_nulls_last, order_by), "_origin").drop(
        "_origin"
    )


def collapse_runs(
    rows: DataFrame, ordering: Ordering, value_cols: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Deduplicate consecutive rows with equal ``value_cols`` (null-safe) in each group, keeping the first of each run.

    The ``next`` struct holds the ``carry`` columns from the first row of the following run, and is null for a
    group's last run.
    """
    carry_struct = F.struct(*carry)
    partition_by = ordering.keys
    if ordering.cuts:
        rows = ordering.cuts.with_slice(rows, only_if=ordering.is_hot)
        partition_by = [*ordering.keys, SLICE]
    window = Window.partitionBy(*partition_by).orderBy(*ordering.order)
    run_starts = (
        rows.withColumns(
            {
                "_first": F.row_number().over(window) == 1,
                "_same": _equals_previous_row(value_cols, window),
            }
        )
        .filter("_first OR NOT _same")
        .withColumn("next", F.lead(carry_struct).over(window))
    )
    if ordering.cuts:
        boundary_runs = _runs_at_slice_boundaries(
            run_starts.filter(ordering.is_hot), ordering, value_cols, carry_struct
        )
        run_starts = (
            lookup_join(
                run_starts,
                F.broadcast(boundary_runs),
                [*ordering.keys, *ordering.order],
            )
            .filter("_continues IS NOT TRUE")
            .withColumn("next", F.coalesce("next", "_next"))
        )
    return run_starts.drop(SLICE, "_first", "_same", "_continues", "_next")


def _equals_previous_row(value_cols: Sequence[str], window: WindowSpec) -> Column:
    return all_of(F.equal_null(name, F.lag(name).over(window)) for name in value_cols)


def _runs_at_slice_boundaries(
    hot_run_starts: DataFrame,
    ordering: Ordering,
    value_cols: Sequence[str],
    carry_struct: Column,
) -> DataFrame:
    """For each slice's first and last run, flag whether it ``_continues`` the previous run and find the next run."""
    window = Window.partitionBy(*ordering.keys).orderBy(*ordering.order)
    is_continuation = (
        F.col("_first")
        & (F.row_number().over(window) > 1)
        & _equals_previous_row(value_cols, window)
    )
    # A continuation row does not start a new run, so use its ``next`` value instead.
    run_start = F.when(F.col("_continues"), F.col("next")).otherwise(carry_struct)
    next_run_start = F.last(run_start, ignorenulls=True).over(
        _preceding_rows_window(ordering.keys, ordering.order, backwards=True)
    )
    return (
        hot_run_starts.filter("_first OR next IS NULL")
        .withColumn("_continues", is_continuation)
        .select(
            *ordering.keys, *ordering.order, "_continues", next_run_start.alias("_next")
        )
    )
