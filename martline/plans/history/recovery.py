"""Fault injection for the scheduled account load, showing that it recovers automatically from failed runs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.accounts.loads import LOAD_COMPLETE, AccountsLoad, history_journals
from martline.sources.inputs import open_store, read_table, stream_table
from martline.sources.runlog import SUCCEEDED
from martline.sources.scratch import WriteResult
from martline.sources.store import Store, Transaction
from martline.sources.tables import ACCOUNT_VERSIONS, ACCOUNTS_RAW
from martline.streaming.outcomes import runs_with_sizes


class FaultyAccountsLoad(AccountsLoad):
    """A daily load whose ``failing_runs`` (1-based) fail after all writes but before the commit."""

    def __init__(self, store: Store, failing_runs: Collection[int]) -> None:
        super().__init__(store, daily=True)
        self.failing_runs = failing_runs
        self.runs = count(1)

    def apply(self, transaction: Transaction, staged: WriteResult) -> None:
        """Apply the staged batch, then raise an ``OSError`` if this run is in ``failing_runs``."""
        super().apply(transaction, staged)
        if next(self.runs) in self.failing_runs:
            raise OSError("A passing fault, raised by the retry drill")


def accounts_load_retry(
    spark: SparkSession,
    data_dir: str,
    failing_runs: str = "1,2,5",
    seconds: float = 0.1,
    store_dir: str | None = None,
) -> DataFrame:
    """Start the daily load once with injected failures, and return the state, backlog and history size per run.

    ``seconds`` is the trigger interval, which is one minute in normal use.
    """
    store = open_store(spark, store_dir, data_dir, [ACCOUNT_VERSIONS])
    load = FaultyAccountsLoad(
        store, {int(number) for number in failing_runs.split(",") if number}
    )
    stream = stream_table(spark, data_dir, ACCOUNTS_RAW)
    load.keep_draining(
        stream, timedelta(seconds=seconds), attempts=len(load.failing_runs) + 1
    )

    run_window = Window.partitionBy("name").orderBy("run_id")
    rows_loaded = F.zeroifnull(
        F.sum(F.when(F.col("state") == SUCCEEDED, F.col("rows_staged"))).over(
            run_window
        )
    )
    return runs_with_sizes(load, LOAD_COMPLETE, **history_journals(store)).select(
        F.row_number().over(run_window).cast("bigint").alias("run_no"),
        "batch_date",
        "state",
        (read_table(spark, data_dir, ACCOUNTS_RAW).count() - rows_loaded).alias(
            "pending_rows"
        ),
        "total_versions",
        "current_versions",
        "message",
    )
