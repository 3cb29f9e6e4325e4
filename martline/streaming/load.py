"""Base classes for loads. A batch's writes are committed atomically with the read position."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date, timedelta
from threading import Event

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martline.concurrency import run_concurrently
from martline.sources.inputs import repartition_small_scan
from martline.sources.runlog import logged_run
from martline.sources.scratch import WriteResult, key_range_metrics, temporary_folder
from martline.sources.store import Store, Transaction, retry_on_write_conflict
from martline.sources.tables import Table
from martline.sources.upkeep import compact_large_edits
from martline.streaming.position import ConsumerProgress, StreamPosition

EVERY_MINUTE = timedelta(minutes=1)

# Status prefix for a failed call, followed by the error message.
FAILED_PREFIX = "FAILED: "

# Below this size, parsing a daily batch is faster than repartitioning it.
_MIN_ROWS_TO_REPARTITION = 10_000

_log = logging.getLogger(__name__)


class UnconvertibleValueError(ValueError):
    """Raised when a strict load cannot cast a value to its column's type."""


class LostCheckpointError(RuntimeError):
    """Raised when a stream's checkpoint is missing or stale. Not retryable."""


class StreamLoad(ABC):
    """A job that applies each row of one feed to a store exactly once. ``name`` identifies its position and runs."""

    name: str

    def __init__(self, store: Store) -> None:
        self.store = store

    @abstractmethod
    def write(self, transaction: Transaction, batch: DataFrame) -> int:
        """Write the output of one batch, and return a row count for the run log."""

    def position(self, transaction: Transaction | None = None) -> StreamPosition:
        """Return the committed read position, or the one that ``transaction`` would commit."""
        return StreamPosition(
            *(transaction or self.store.latest()).positions.get(self.name, ())
        )

    def follow(
        self, stream: DataFrame, every: timedelta = EVERY_MINUTE
    ) -> StreamingQuery:
        """Start loading from the checkpoint with a processing-time trigger. No batch runs without new data."""
        return self._start(
            stream, processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )

    def drain(self, stream: DataFrame) -> None:
        """Load all currently available data, resuming from the checkpoint, then return."""
        self._start(stream, availableNow=True).awaitTermination()

    def keep_following(
        self,
        stream: DataFrame,
        every: timedelta = EVERY_MINUTE,
        stop: Event | None = None,
    ) -> None:
        """``follow`` a stream until ``stop`` is set, retrying a failed batch after one interval.

        While the query runs, the calling thread compacts the edits of the store's tables whenever they grow large.
        """
        stop = stop or Event()

        def run_until_stopped() -> None:
            query = self.follow(stream, every)
            try:
                while not (stop.is_set() or query.awaitTermination(1)):
                    compact_large_edits(self.store)
            finally:
                query.stop()

        self._until_it_succeeds(run_until_stopped, every, stop)

    def keep_draining(
        self, stream: DataFrame, every: timedelta = EVERY_MINUTE, attempts: int = 60
    ) -> None:
        """``drain`` a stream, retrying a failed batch after one interval until ``attempts`` is exhausted."""
        self._until_it_succeeds(lambda: self.drain(stream), every, Event(), attempts)

    def take(self, micro_batch: DataFrame, batch_id: int) -> None:
        """Load one micro-batch idempotently, skipping a committed batch that Spark replays after a restart."""
        retry_on_write_conflict(lambda: self._take_if_new(micro_batch, batch_id))

    def take_appended(self, table: Table) -> None:
        """Load the rows appended to a table in the same store since the last call, one micro-batch per commit."""
        for version, rows in self.store.appends(
            table, since=self.position().batch_id + 1
        ):
            self.take(rows, version)

    def _until_it_succeeds(
        self,
        operation: Callable[[], None],
        every: timedelta,
        stop: Event,
        attempts: float = float("inf"),
    ) -> None:
        while not stop.is_set():
            try:
                return operation()
            except Exception as error:
                if (
                    isinstance(error, LostCheckpointError)
                    or (attempts := attempts - 1) < 1
                ):
                    raise
                _log.warning(
                    "%s into %s failed, and runs again in %s: %s",
                    self.name,
                    self.store.root,
                    every,
                    error,
                )
                stop.wait(every.total_seconds())

    def _start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        checkpoint = f"_checkpoints/{self.name}"
        last_batch_id = self.position().batch_id
        if last_batch_id >= 0 and not self.store.files.exists(
            f"{checkpoint}/offsets/{last_batch_id}"
        ):
            raise LostCheckpointError(
                f"The checkpoint of {self.name} is lost, or older than {self.store.root}"
            )
        return (
            stream.writeStream.queryName(f"{self.name} into {self.store.root}")
            .option("checkpointLocation", f"{self.store.root}/{checkpoint}")
            .foreachBatch(self.take)
            .trigger(**trigger)
            .start()
        )

    def _take_if_new(self, micro_batch: DataFrame, batch_id: int) -> None:
        base_version = self.store.latest().version
        if batch_id > self.position().batch_id:
            self._load(micro_batch, base_version, batch_id)

    def _load(self, rows: DataFrame, base_version: int, batch_id: int | None) -> None:
        self._commit(rows, base_version, batch_id)

    def _commit(
        self,
        batch: DataFrame,
        base_version: int,
        completed_batch_id: int | None,
        day: date | None = None,
    ) -> None:
        """Load one batch in a logged transaction, which fails if the store has advanced past ``base_version``."""
        with logged_run(self.store, self.name, day) as run, self.store.transaction(
            base_version
        ) as transaction:
            run.rows_staged, run.version = (
                self.write(transaction, batch),
                transaction.commit.version,
            )
            if completed_batch_id is not None:
                transaction.positions[self.name] = self.position(transaction)._replace(
                    batch_id=completed_batch_id
                )


class StagedLoad(StreamLoad):
    """A load that parses each batch once into a ``staging`` table, and writes all its targets from there.

    It runs on a stream or on demand on a table. ``arrival`` names the timestamp and id columns assigned as rows enter
    the feed. Both modes share one table of consumed ids, so a row is loaded once however late it arrives. With
    ``daily``, a backlog is processed in one batch and one commit per calendar day, oldest first.
    """

    staging: Table
    arrival: tuple[str, str]
    # Staged columns used as lookup keys into the target tables.
    lookup_keys: tuple[str, ...]

    def __init__(self, store: Store, daily: bool = False) -> None:
        super().__init__(store)
        self.daily = daily
        self.consumed = ConsumerProgress(store, self.name, self.arrival[1])

    @abstractmethod
    def parse(self, batch: DataFrame) -> DataFrame:
        """Return the rows to stage for a batch. A non-null ``conversion_error`` fails the batch with that error."""

    @abstractmethod
    def apply(self, transaction: Transaction, staged: WriteResult) -> None:
        """Apply a non-empty staged batch to the target tables."""

    def totals(self) -> dict[str, Column]:
        """Return the metrics to collect while staging a batch."""
        time_column = self.arrival[0]
        return {
            "oldest": F.min(time_column),
            "newest": F.max(time_column),
            **key_range_metrics(*self.lookup_keys),
        }

    def pending(self, feed: DataFrame) -> DataFrame:
        """Return the rows that have not been loaded yet, without consuming them."""
        return self.consumed.pending(feed)

    def skip(self, rows: DataFrame) -> None:
        """Mark feed rows as consumed without applying them, for target tables that already reflect them."""
        with self.store.transaction() as transaction:
            self.consumed.add(transaction, rows)

    def catch_up(self, feed: DataFrame) -> None:
        """Load a table's pending rows now. A failed batch raises, is rolled back and stays pending."""
        retry_on_write_conflict(
            lambda: self._load(feed, self.store.latest().version, None)
        )

    def try_catch_up(self, feed: DataFrame, success_message: str) -> str:
        """Run ``catch_up`` and return ``success_message``, or ``FAILED_PREFIX`` followed by the error."""
        try:
            self.catch_up(feed)
        except Exception as error:
            _log.warning(
                "%s into %s was rolled back: %s", self.name, self.store.root, error
            )
            return f"{FAILED_PREFIX}{error}"
        return success_message

    def write(self, transaction: Transaction, batch: DataFrame) -> int:
        """Stage the batch, apply it, and mark its rows as consumed."""
        parsed, metrics = self.parse(batch), self.totals()
        if "conversion_error" in parsed.columns:
            metrics["error"] = F.min("conversion_error")
        staged, _ = run_concurrently(
            self.store.spark,
            lambda: transaction.stage(self.staging, parsed, **metrics),
            lambda: self.consumed.add(transaction, batch),
        )
        if error := staged.totals.get("error"):
            raise UnconvertibleValueError(error)
        if staged.count:
            self.apply(transaction, staged.in_bounded_tasks())
            position = self.position(transaction)
            transaction.positions[self.name] = position._replace(
                newest=max(position.newest, str(staged.totals["newest"]))
            )
        return staged.count

    def _load(self, rows: DataFrame, base_version: int, batch_id: int | None) -> None:
        """Load the pending rows. With ``daily``, partition a backlog in one pass so each batch scans only its day."""
        rows, spark = self.pending(rows), self.store.spark
        if not self.daily:
            return self._commit(repartition_small_scan(rows), base_version, batch_id)
        rows_with_day = rows.withColumn("day", F.to_date(self.arrival[0]))
        day_counts = sorted(rows_with_day.groupBy("day").count().collect())
        with temporary_folder(spark, "backlog") as folder:
            if len(day_counts) > 1:
                rows_with_day.write.partitionBy("day").parquet(folder)
            for index, (day, count) in enumerate(day_counts):
                batch = (
                    spark.read.schema(rows.schema).parquet(f"{folder}/day={day}")
                    if len(day_counts) > 1
                    else rows
                )
                completed_batch_id = batch_id if index + 1 == len(day_counts) else None
                self._commit(
                    (
                        batch
                        if count < _MIN_ROWS_TO_REPARTITION
                        else repartition_small_scan(batch)
                    ),
                    base_version + index,
                    completed_batch_id,
                    day,
                )
