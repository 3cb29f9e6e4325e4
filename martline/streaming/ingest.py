"""Ingest landing zone files into raw tables exactly once, with one row of JSON text per well-formed line."""

from __future__ import annotations

import logging
import re
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martline.concurrency import run_concurrently
from martline.functions.clock import utc_now
from martline.functions.text import is_blank, matches_fully
from martline.functions.variant import is_valid_json
from martline.operators.changes import METADATA, as_insert_changes
from martline.sources.landing import (
    ACCOUNT_FILES,
    ORDER_FILES,
    LandingZone,
    with_read_order,
    measure_blocks,
    with_line_numbers,
)
from martline.sources.runlog import logged_run
from martline.sources.scratch import WriteResult, temporary_folder, write_with_metrics
from martline.sources.store import Store, Transaction
from martline.sources.tables import ORDER_CHANGES, ORDERS_RAW, Table
from martline.streaming.load import StagedLoad, StreamLoad

# Ingest modes, recorded per file in loaded_by.
CATCH_UP, CONTINUOUS = "catch_up", "continuous"

QUARANTINE = Table(
    "quarantine", {"file_path": "string", "line_no": "bigint", "line": "string"}
)

_log = logging.getLogger(__name__)


class UnreadableFilesError(RuntimeError):
    """Raised when files match an ingest's pattern but have names that Spark ignores."""


@dataclass(frozen=True)
class IngestTarget:
    """The file path pattern and output tables of one ingest.

    A raw table that supports updates and deletes has a change feed, ``changes``, which also includes ingested rows.
    """

    name: str
    pattern: str
    changes: Table | None = field(default=None, compare=False)

    @property
    def feed(self) -> Table:
        """The table that the downstream load consumes."""
        return self.changes or self.raw

    @property
    def last_change_id(self) -> str:
        """The position key of the id counter shared by all writers of ``changes``."""
        return f"{self.name}_changes.last_id"

    @property
    def raw(self) -> Table:
        """The table of unmodified documents. ``row_id`` increases across batches, and in arrival order within each."""
        types = {**ORDERS_RAW.types, "line_no": "bigint", "landed_at": "timestamp_ntz"}
        return Table(f"{self.name}_raw", types, keys=("row_id",))

    @property
    def loaded_files(self) -> Table:
        """The table of loaded files, with their counts of loaded rows and skipped lines."""
        count_types = {"rows_loaded": "bigint", "lines_skipped": "bigint"}
        types = {
            "file_path": "string",
            "loaded_by": "string",
            **count_types,
            "load_time": "timestamp_ntz",
        }
        return Table(
            f"{self.name}_loaded_files", {**types, "landed_at": "timestamp_ntz"}
        )

    @property
    def quarantine(self) -> Table:
        """The table of malformed, non-blank lines."""
        return Table(f"{self.name}_quarantine", QUARANTINE.types)

    @property
    def blocks(self) -> Table:
        """The staging table of file splits read by the last batch."""
        return Table(
            f"{self.name}_blocks_staging",
            {"file_path": "string", "lines": "bigint", "documents": "bigint"},
        )


ORDERS_TARGET = IngestTarget("orders", ORDER_FILES, ORDER_CHANGES)
ACCOUNTS_TARGET = IngestTarget("accounts", ACCOUNT_FILES)


class Ingest(StreamLoad):
    """Loads the files of one target. Malformed lines are quarantined and never fail their file.

    ``then`` is a downstream load that receives every committed raw row, including rows from an earlier catch-up.

    Spark cannot read a path with a component that starts with an underscore. Such a file stays pending until renamed
    and is reported as a failed ``check_<target>_files`` run. ``drain`` also raises, after loading all other files.
    """

    def __init__(
        self,
        store: Store,
        target: IngestTarget,
        then: StagedLoad | None = None,
        loaded_by: str = CONTINUOUS,
    ) -> None:
        super().__init__(store)
        self.name = f"ingest_{target.name}"
        self.target = target
        self.then = then
        self.loaded_by = loaded_by
        self._landing: LandingZone | None = None
        self._unreadable: list[str] = []

    def lines(
        self, landing: LandingZone, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Return the stream to ``follow`` or ``drain``. Files that do not match the pattern are never opened."""
        self._landing = landing
        all_lines = landing.stream(self.store.spark, max_bytes_per_batch)
        return all_lines.filter(matches_fully("file_path", self.target.pattern))

    def pending(self, files: DataFrame) -> DataFrame:
        """Filter ``LandingZone.files`` to this target's non-empty files that have not been loaded yet."""
        selected = files.filter(
            matches_fully("file_path", self.target.pattern) & (F.col("size_bytes") > 0)
        )
        return selected.join(
            self.store.read(self.target.loaded_files), "file_path", "left_anti"
        )

    def write(self, transaction: Transaction, batch: DataFrame) -> int:
        """Parse each line once, appending valid documents to the raw table and quarantining malformed lines.

        Validated lines are materialized in shared scratch space before numbering, so batches can be of any size.
        """
        spark = self.store.spark
        flagged = with_read_order(batch).withColumn(
            "well_formed", is_valid_json("line")
        )
        with temporary_folder(spark, "lines") as folder:
            materialized = write_with_metrics(spark, flagged, folder).rows
            block_stats = measure_blocks(
                materialized, documents=F.count_if("well_formed")
            )
            blocks = transaction.stage(
                self.target.blocks, block_stats, lines=F.zeroifnull(F.sum("lines"))
            )
            lines = with_line_numbers(materialized, blocks)
            malformed = lines.filter(~F.col("well_formed") & ~is_blank("line"))
            raw_result, _, _ = run_concurrently(
                spark,
                lambda: self._append_raw(
                    transaction, lines.filter("well_formed"), blocks.totals["lines"]
                ),
                lambda: transaction.append(
                    self.target.quarantine, malformed.hint("rebalance")
                ),
                lambda: transaction.append(
                    self.target.loaded_files, self._file_counts(blocks.rows)
                ),
            )
        return raw_result.count

    def take(self, micro_batch: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch, then run the downstream load. A downstream failure retries only that step."""
        super().take(micro_batch, batch_id)
        self.pass_on()
        self._report_unreadable()

    def drain(self, stream: DataFrame) -> None:
        """Load all currently available files, and raise if any were unreadable."""
        super().drain(stream)
        if self._unreadable:
            raise self._unreadable_error()

    def pass_on(self) -> None:
        """Run the downstream load, if any, on its pending rows."""
        if self.then:
            self.then.take_appended(self.target.feed)

    def _start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Run the downstream load before starting the query, so catch-up rows do not wait for the next file."""
        self.pass_on()
        self._report_unreadable()
        return super()._start(stream, **trigger)

    def _append_raw(
        self, transaction: Transaction, documents: DataFrame, line_count: int
    ) -> WriteResult:
        """Append documents to the raw table. Its change feed, if any, shares the same data files."""

        def allocate_ids(counter: str) -> Column:
            last_id = transaction.positions.get(counter, 0)
            transaction.positions[counter] = last_id + line_count
            return F.col("batch_line_no") + last_id

        rows = documents.withColumnsRenamed(
            {"line": "raw_data", "file_path": "source_file"}
        )
        rows = rows.withColumns(
            {"row_id": allocate_ids(f"{self.name}.lines"), "load_time": utc_now()}
        )
        if not self.target.changes:
            return transaction.append(self.target.raw, rows)
        cdc_columns = {
            "change_id": allocate_ids(self.target.last_change_id),
            "changed_at": F.col("landed_at"),
        }
        result = transaction.append(
            self.target.raw,
            as_insert_changes(rows).withColumns(cdc_columns),
            *cdc_columns,
            *METADATA,
        )
        transaction.share(self.target.changes, result)
        return result

    def _report_unreadable(self) -> None:
        """Log a failed run if there are unreadable files and the list has changed since the last check."""
        files = (
            self._landing.unreadable_files(self.store.spark) if self._landing else []
        )
        previous = self._unreadable
        self._unreadable = [
            file.name
            for file in files
            if file.size and re.fullmatch(self.target.pattern, file.name)
        ]
        if self._unreadable not in ([], previous):
            _log.error("%s", self._unreadable_error())
            with suppress(UnreadableFilesError), logged_run(
                self.store, f"check_{self.target.name}_files"
            ):
                raise self._unreadable_error()

    def _unreadable_error(self) -> UnreadableFilesError:
        count = len(self._unreadable)
        examples = ", ".join(self._unreadable[:10])
        return UnreadableFilesError(
            f"{count} files load only once no name in their path starts with _: {examples}"
        )

    def _file_counts(self, blocks: DataFrame) -> DataFrame:
        return blocks.groupBy("file_path").agg(
            F.lit(self.loaded_by).alias("loaded_by"),
            F.sum("documents").alias("rows_loaded"),
            F.sum(F.col("lines") - F.col("documents")).alias("lines_skipped"),
            utc_now().alias("load_time"),
            F.min("landed_at").alias("landed_at"),
        )


def ingest_files(
    store: Store,
    landing: LandingZone,
    target: IngestTarget,
    loaded_by: str = CONTINUOUS,
    max_bytes_per_batch: int | None = None,
) -> None:
    """Load all pending files, then return.

    Catch-up and continuous ingest share one checkpoint, so either can take over from the other at any time.
    """
    ingest = Ingest(store, target, loaded_by=loaded_by)
    ingest.drain(ingest.lines(landing, max_bytes_per_batch))


def loaded_files(store: Store, target: IngestTarget) -> DataFrame:
    """Return each loaded file's ingest mode, current row count in the raw table and skipped line count."""
    row_counts = (
        store.read(target.raw).groupBy(F.col("source_file").alias("file_path")).count()
    )
    return (
        store.read(target.loaded_files)
        .groupBy("file_path")
        .agg(
            F.min_by("loaded_by", "load_time").alias("loaded_by"),
            F.sum("lines_skipped").alias("lines_skipped"),
        )
        .join(row_counts, "file_path", "left")
        .withColumns(
            {"target": F.lit(target.name), "rows_loaded": F.zeroifnull("count")}
        )
        .select("target", "file_path", "loaded_by", "rows_loaded", "lines_skipped")
    )
