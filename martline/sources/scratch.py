"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martline.functions.logic import any_of
from martline.operators.keyed import MAX_BROADCAST_ROWS, alias_columns
from martline.sources.sizing import get_sized_session

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Each row group is read by one task. Parquet's 128 MB default would give that task over a million documents to parse.
ROW_GROUP_BYTES = 8 << 20

# A mart row group holds about a million rows, so data skipping gains nothing within a narrower key range.
MIN_KEYS_FOR_DATA_SKIPPING = 1_000_000
_MAX_RANGES = 64
_MAX_BROADCAST_BYTES = 64 << 20


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder below ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="martline-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/martline/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory path and delete the directory on exit."""
    temp_dir = scratch_folder(spark, purpose)
    sc = spark.sparkContext
    try:
        yield temp_dir
    finally:
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@dataclass(frozen=True)
class KeyFilter:
    """A scan filter on a batch's keys: their ``ranges`` and, if small enough to broadcast, their distinct ``values``.

    A store reads the matching rows using the batch's session, ``spark``.
    """

    column: str
    ranges: Sequence[tuple[Any, Any]]
    values: DataFrame | None
    spark: SparkSession | None = None

    def narrow(self, df: DataFrame) -> DataFrame:
        """Drop rows that cannot match the batch, without a shuffle. Range predicates let Parquet skip row groups."""
        pruned_df = df.filter(
            any_of(F.col(self.column).between(*bounds) for bounds in self.ranges)
        )
        return (
            pruned_df
            if self.values is None
            else pruned_df.join(F.broadcast(self.values), self.column, "left_semi")
        )


@dataclass(frozen=True)
class WriteResult:
    """A Parquet dataset written to ``path``, with the metrics observed during the write."""

    spark: SparkSession
    path: str
    schema: StructType
    count: int
    totals: Mapping[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        """The written data, read back as a DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def in_bounded_tasks(self) -> WriteResult:
        """Return a copy whose session scales parallelism with the row count to keep task size bounded."""
        return replace(self, spark=get_sized_session(self.spark, self.count))

    def key_filter(self, column: str) -> KeyFilter:
        """Build a key filter for ``column``. Its ``key_range_metrics`` must have been collected during the write.

        Widely spaced integer keys, such as the IDs of an old and a new order, are split into several narrow ranges.
        """
        (min_key, max_key, size_bytes), keys_df = self.totals[
            f"{column}_range"
        ], self.rows.select(column)
        ranges = [(min_key, max_key)]
        if isinstance(min_key, int) and max_key - min_key > MIN_KEYS_FOR_DATA_SKIPPING:
            bucket = F.expr(f"{column} div {-((min_key - max_key) // _MAX_RANGES)}")
            bucket_bounds = (
                keys_df.dropna()
                .groupBy(bucket)
                .agg(F.min(column), F.max(column))
                .collect()
            )
            ranges = _merge_nearby_ranges(sorted(row[1:] for row in bucket_bounds))
        can_broadcast = (
            self.count <= MAX_BROADCAST_ROWS
            and (size_bytes or 0) <= _MAX_BROADCAST_BYTES
        )
        return KeyFilter(
            column,
            ranges,
            keys_df.coalesce(1).distinct() if can_broadcast else None,
            self.spark,
        )


def _merge_nearby_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = [ranges[0]]
    for low, high in ranges[1:]:
        if low - merged[-1][1] <= MIN_KEYS_FOR_DATA_SKIPPING:
            low, _ = merged.pop()
        merged.append((low, high))
    return merged


def key_range_metrics(*columns: str) -> dict[str, Column]:
    """Return the min, max and byte-size metrics required by ``WriteResult.key_filter``."""
    expr_template = "struct(min({0}), max({0}), sum(octet_length(string({0}))))"
    return {f"{name}_range": F.expr(expr_template.format(name)) for name in columns}


def write_with_metrics(
    spark: SparkSession, rows: DataFrame, path: str, **totals: Column
) -> WriteResult:
    """Write ``rows`` to a new directory, computing ``totals`` in the same pass. ``spark`` is used to read them back."""
    observation = Observation()
    observed_df = rows.observe(
        observation, F.expr("count(*) AS _count"), *alias_columns(totals)
    )
    observed_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    metrics = observation.get
    return WriteResult(spark, path, rows.schema, metrics.pop("_count"), metrics)


def materialize(rows: DataFrame, **totals: Column) -> WriteResult:
    """Write ``rows`` to scratch space to avoid recomputation and truncate lineage."""
    spark = rows.sparkSession
    return write_with_metrics(spark, rows, scratch_folder(spark, "step"), **totals)
