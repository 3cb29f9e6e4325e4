"""Run numpy and Arrow code in Spark tasks on batch slices of bounded byte size."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martline.llm.ragged import lengths_to_offsets
from martline.sources.files import Files
from martline.sources.scratch import scratch_folder

Columns = Sequence[np.ndarray | pa.Array]

# Intermediate arrays use roughly 20 times the memory of the input slice.
SLICE_BYTES = 8 << 20

_PACKAGE = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def sanitize_text(column: str) -> Column:
    """Prepare a text column for the operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def fingerprint(content: Column | str) -> Column:
    """Return the first 128 bits of the SHA-256 hash, for use as a join key in place of the full text."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def temp_column_name(prefix: str) -> str:
    """Generate a random column name to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid4().int % 10**12}"


def write_shared_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Write a uniquely named file to the shared scratch folder and return its path."""
    files = Files(spark, scratch_folder(spark, "file"))
    name = f"martline-{uuid4().hex}{suffix}"
    files.publish(name, content)
    return f"{files.root}/{name}"


def _ship_package(spark: SparkSession) -> None:
    """Ship a source checkout of this library to the executors. A ``--py-files`` copy is already available to them."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(write_shared_file(spark, buffer.getvalue(), ".zip"))
    _contexts_with_package.add(spark.sparkContext)


def row_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row ranges whose total size is at most ``limit``. An oversized row gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def _slice_by_bytes(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    sizes = (
        pc.multiply(column.value_lengths(), 8)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    return row_ranges(sizes.fill_null(0).to_numpy(), max_bytes)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=schema.names).cast(schema)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute`` to slices of the ``source`` column.

    All other columns stay in the JVM.
    """
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    temp_col = temp_column_name("computed")

    def compute_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in _slice_by_bytes(array, slice_bytes):
                yield _to_record_batch(
                    compute(array[row_slice]), arrow_schema
                ).to_struct_array()
            # Workers are reused across tasks, and numpy cannot use memory retained by Arrow's pool.
            pa.default_memory_pool().release_unused()

    # Spark would re-evaluate a deterministic UDF for every filter on its output.
    compute_udf = F.arrow_udf(compute_slices, spark_schema).asNondeterministic()
    output_columns = {field: F.col(temp_col)[field] for field in spark_schema.names}
    return (
        df.withColumn(temp_col, compute_udf(source))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's record batches and build a DataFrame from the columns it yields."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in compute(batches))

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    sized_by: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to record batch slices, bounded by the byte size of the ``sized_by`` column."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in _slice_by_bytes(batch[sized_by], slice_bytes):
                yield from compute(batch[row_slice])

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    sized_by: str,
    slice_bytes: int,
) -> DataFrame:
    """Like ``map_slices``, but never splits a group. ``compute`` also receives the group offsets within each slice.

    The caller must bound the group size. Unlike ``applyInArrow``, this batches small groups into a single call.
    """

    def find_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        return np.concatenate(
            [[0], np.flatnonzero(np.any(key_changes, axis=0)) + 1, [len(batch)]]
        )

    def process_groups(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        group_sizes = np.diff(
            lengths_to_offsets(pc.binary_length(batch[sized_by]).to_numpy())[offsets]
        )
        for group_slice in row_ranges(group_sizes, slice_bytes):
            bounds = offsets[group_slice.start : group_slice.stop + 1]
            yield from compute(batch[bounds[0] : bounds[-1]], bounds - bounds[0])

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = []
        for batch in filter(len, batches):
            combined_batch = pa.concat_batches([*pending_group, batch])
            offsets = find_group_offsets(combined_batch)
            yield from process_groups(combined_batch, offsets[:-1])
            pending_group = [combined_batch[offsets[-2] :]]
        for last_group in pending_group:
            yield from process_groups(last_group, find_group_offsets(last_group))

    # Fix the partition count: AQE would coalesce partitions by size, but these rows are unusually expensive to process.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_partitions(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys),
        process_partition,
        schema,
    )
