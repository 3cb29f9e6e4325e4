"""Read a job's input tables from a data directory or from a store populated by upstream jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martline.operators.changes import rewind_changes
from martline.sources.files import Files
from martline.sources.runlog import read_runs
from martline.sources.scratch import scratch_folder
from martline.sources.store import Store
from martline.sources.tables import ORDER_CHANGES, ORDERS_RAW, TASK_RUNS, Table

# By default, a file stream ignores files more than a week older than the newest one, such as restored files.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}

# Cap the fan-out so that a small batch on a large cluster does not produce thousands of tasks and files.
_TASKS_PER_SPLIT = 8


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a full table. If ``data_dir`` is a store, ``task_runs`` is read from its run log."""
    store = Store(spark, data_dir)
    if not store.latest().version:
        return spark.read.schema(table.schema).parquet(table.path(data_dir))
    return (
        read_runs(store).select(*table.columns)
        if table == TASK_RUNS
        else store.read(table)
    )


def raw_orders_before_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``row_id`` and ``raw_data`` as of the start of the change feed, reverting changes a store has applied."""
    raw_df = read_table(spark, data_dir, ORDERS_RAW).select("row_id", "raw_data")
    if not Store(spark, data_dir).latest().version:
        return raw_df
    return rewind_changes(
        raw_df, read_table(spark, data_dir, ORDER_CHANGES), ["row_id"], "change_id"
    )


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Stream a table from a data directory, reading existing files and then new ones as they arrive."""
    path = table.path(data_dir)
    if Files(spark, path).is_single_file():
        # The streaming file source only accepts a single file through a glob pattern.
        path = path.removesuffix(".parquet") + "{.parquet}"
    return (
        spark.readStream.schema(table.schema).options(**ALL_FILES_OPTIONS).parquet(path)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits to parallelize expensive parsing. Large scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    return (
        df.repartition(min(num_cores, num_splits * _TASKS_PER_SPLIT))
        if 0 < num_splits < num_cores / 2
        else df
    )


def open_store(
    spark: SparkSession,
    root: str | None,
    data_dir: str = "",
    seed_tables: Sequence[Table] = (),
) -> Store:
    """Open the store at ``root``, or a new scratch store, and initialize missing ``seed_tables`` from ``data_dir``."""
    store = Store(spark, root or scratch_folder(spark, "store"))
    if missing_tables := [
        table for table in seed_tables if table.name not in store.latest().tables
    ]:
        source_store = Store(spark, data_dir)
        with store.transaction() as transaction:
            for table in missing_tables:
                if source_store.latest().version:
                    transaction.replace(table, source_store.read(table))
                else:
                    transaction.adopt(table, table.path(data_dir))
    return store
