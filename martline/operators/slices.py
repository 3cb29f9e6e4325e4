"""Range-partition large groups into consecutive *slices*, so that multiple tasks can process a skewed key.

A plain window sorts each group in a single task. The operators in ``martline.operators.ordered`` use one window
partition per slice instead. Slice boundaries affect only load balancing, never the result.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SLICE = "_slice"

# The target slice size is a quarter of a shuffle partition, subject to these limits.
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 25_000
MAX_SLICES = 16_384

SAMPLES_PER_SLICE = 16

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted boundary ``points`` for the sort key struct ``place``. There are at most about ``MAX_SLICES``."""

    place: Column
    place_type: StructType
    points: Sequence[dict]

    @cached_property
    def array(self) -> Column:
        """The boundaries as a single constant in the query plan, regardless of their number."""
        return F.from_json(
            F.lit(json.dumps(self.points)),
            ArrayType(self.place_type),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )

    def with_slice(self, rows: DataFrame, only_if: Column | bool = True) -> DataFrame:
        """Add ``SLICE``: the number of boundaries at or before the row's sort key, or null unless ``only_if`` is true.

        The binary search is unrolled into one projection per step, which supports codegen, unlike an array loop.
        """
        slice_index = F.col(SLICE)
        rows = rows.withColumns(
            {"_place": self.place, SLICE: F.when(F.lit(only_if), 0)}
        )
        for step in (2**bit for bit in reversed(range(len(self.points).bit_length()))):
            should_advance = F.get(self.array, slice_index + (step - 1)) <= F.col(
                "_place"
            )
            rows = rows.withColumn(
                SLICE,
                F.call_function("if", should_advance, slice_index + step, slice_index),
            )
        return rows.drop("_place")


@dataclass(frozen=True)
class Ordering:
    """A grouping by ``keys``, sorted by ``order`` (ascending, nulls first), which must be unique within each group.

    If any groups are too large for one task, ``is_hot`` flags their rows and ``cuts`` holds their slice boundaries.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None = None
    cuts: SliceBoundaries | None = None


def _compute_slice_count(rows: DataFrame, row_count: int) -> int:
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        SLICES_PER_PARTITION * partitions, row_count // MIN_SLICE_ROWS, MAX_SLICES
    )


def sample_slice_boundaries(
    rows: DataFrame, row_count: int, place: Column
) -> SliceBoundaries:
    """Estimate boundaries on the sort key struct ``place`` that split the rows into at least two even slices.

    Runs eagerly. It sorts a sample of bounded size and collects only the boundaries to the driver.
    """
    sample_size = SAMPLES_PER_SLICE * max(2, _compute_slice_count(rows, row_count))
    sample = rows.sample(min(1.0, sample_size / max(1, row_count)), seed=0).select(
        place.alias("place")
    )
    sorted_sample = F.sort_array(F.collect_list("place"))
    points = F.filter(
        sorted_sample,
        lambda _, index: index % SAMPLES_PER_SLICE == SAMPLES_PER_SLICE - 1,
    )
    (points_json,) = sample.select(
        F.to_json(points, _MICROSECOND_TIMESTAMP_OPTIONS)
    ).first()
    sort_key_type = sample.schema["place"].dataType.toNullable()
    return SliceBoundaries(
        place.cast(sort_key_type), sort_key_type, json.loads(points_json)
    )


def sampled_ordering(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> Ordering:
    """Sample ``rows`` and build an ordering that splits only the groups estimated to be larger than one slice."""
    row_count = rows.count() if row_count is None else row_count
    if _compute_slice_count(rows, row_count) < SLICES_PER_PARTITION:
        return Ordering(keys, order)
    group_hash = F.xxhash64(*keys)
    bounds = sample_slice_boundaries(
        rows, row_count, F.struct(group_hash.alias("_group"), *order)
    )
    hot_groups = {
        value
        for value, count in Counter(point["_group"] for point in bounds.points).items()
        if count > 1
    }
    if not hot_groups:
        return Ordering(keys, order)
    hot_bounds = replace(
        bounds,
        points=[point for point in bounds.points if point["_group"] in hot_groups],
    )
    return Ordering(keys, order, group_hash.isin(sorted(hot_groups)), hot_bounds)
