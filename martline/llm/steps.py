"""Checkpoint job steps to the shared scratch folder.

If an executor is lost, only its share of the running step has to be recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from martline.llm.batches import SLICE_BYTES
from martline.sources.scratch import (
    WriteResult,
    scratch_folder,
    temporary_folder,
    write_with_metrics,
)

Step = Callable[..., WriteResult]

_STEP_SETTINGS = {
    # Once a step is written, nothing reads its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Slightly below SLICE_BYTES. The JVM and the Python worker each hold a few batches off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": f"{SLICE_BYTES - SLICE_BYTES // 32}b",
}


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings.

    Only settings changed by this call are restored, so concurrent steps leave the session in its original state.
    """
    originals = {
        key: previous
        for key, value in settings.items()
        if (previous := spark.conf.get(key)) != value
    }
    try:
        for key in originals:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, previous in originals.items():
            spark.conf.set(key, previous)


def write_step(rows: DataFrame, path: str, **metrics: Column) -> WriteResult:
    """Materialise ``rows`` to a new folder, collecting the aggregate ``metrics`` during the write."""
    with _override_conf(rows.sparkSession, _STEP_SETTINGS):
        return write_with_metrics(rows.sparkSession, rows, path, **metrics)


def write_persistent_step(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Write a step whose files are retained because the DataFrame returned by an operator reads them."""
    return write_step(rows, scratch_folder(rows.sparkSession, "step"), **metrics)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Step]:
    """Yield a function like ``write_persistent_step`` that writes to a temporary folder, which is deleted on exit."""
    with temporary_folder(spark, "steps") as folder:
        yield lambda rows, **metrics: write_step(
            rows, f"{folder}/{uuid4().hex}", **metrics
        )
