"""Match file arrivals to their load events to monitor ingest latency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.concurrency import run_concurrently
from martline.functions.clock import timestamp_ntz_lit
from martline.functions.text import matches_fully
from martline.operators.keyed import latest_per_key, lookup_join
from martline.operators.merge import as_replace_edits
from martline.operators.ordered import min_after, with_running_aggregates
from martline.operators.slices import sampled_ordering
from martline.sources.landing import ACCOUNT_FILES, ORDER_FILES
from martline.sources.scratch import WriteResult
from martline.sources.store import Transaction
from martline.sources.tables import FILE_EVENTS, Table
from martline.streaming.load import StagedLoad

LOAD_DELAYS = Table(
    "load_delays",
    {
        "event_id": "bigint",
        "file_path": "string",
        "created_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
        "verdict": "string",
    },
    keys=("event_id",),
)

# Unloaded arrivals still within the ten-minute timeout. Each has the verdict that applies if it times out.
PENDING_ARRIVALS = Table("waiting_arrivals", LOAD_DELAYS.types)

_CLASSIFIED_ARRIVALS_STAGING = Table("rated_arrivals_staging", LOAD_DELAYS.types)

SEEN_FILE_EVENTS = Table("seen_file_events", FILE_EVENTS.types)

ON_TIME_BELOW = timedelta(seconds=60)
OVERDUE_AFTER = timedelta(minutes=10)


class LoadDelays(StagedLoad):
    """Stores an arrival's verdict once its file is loaded or the event-time watermark passes its ten-minute timeout.

    Until then, the arrival stays in ``PENDING_ARRIVALS``. Only a late-arriving event can change a stored verdict.
    """

    name = "watch_load_delays"
    arrival = ("event_time", "event_id")
    lookup_keys = ("file_path",)
    staging = Table("file_events_staging", FILE_EVENTS.types)

    def parse(self, batch: DataFrame) -> DataFrame:
        """Return the batch unfiltered, since events for any file advance the watermark."""
        return batch

    def apply(self, transaction: Transaction, staged: WriteResult) -> None:
        """Reclassify the arrivals of the batch's files, looking back as far as a load in the batch could match."""
        is_monitored = matches_fully("file_path", ORDER_FILES, ACCOUNT_FILES)
        events = (
            FILE_EVENTS.conform(staged.rows)
            .filter(is_monitored)
            .filter("event_type IN ('CREATED', 'LOADED')")
        )
        file_filter = staged.key_filter("file_path")
        history = self.store.read(SEEN_FILE_EVENTS, among=file_filter)
        recent = history.filter(
            F.col("event_time")
            >= timestamp_ntz_lit(staged.totals["oldest"] - OVERDUE_AFTER)
        )
        classified = classify_arrivals(events.unionByName(recent)).unionByName(
            self.store.read(PENDING_ARRIVALS)
        )
        arrivals = transaction.stage(
            _CLASSIFIED_ARRIVALS_STAGING,
            latest_per_key(classified, ["event_id"], ["loaded_at"]),
        ).rows

        watermark = timestamp_ntz_lit(
            max(self.position(transaction).newest, str(staged.totals["newest"]))
        )
        is_resolved = F.isnotnull("loaded_at") | (
            F.col("created_at") + OVERDUE_AFTER < watermark
        )
        stored = self.store.read(LOAD_DELAYS, among=file_filter)
        upserts = lookup_join(
            arrivals.filter(is_resolved), stored, LOAD_DELAYS.columns, "left_anti"
        )
        run_concurrently(
            self.store.spark,
            lambda: transaction.merge(LOAD_DELAYS, as_replace_edits(upserts)),
            lambda: transaction.replace(
                PENDING_ARRIVALS, arrivals.filter(~is_resolved)
            ),
            lambda: transaction.append(SEEN_FILE_EVENTS, events),
        )


def classify_arrivals(events: DataFrame) -> DataFrame:
    """Classify each CREATED event by the delay until its file's next load. ``loaded_at`` is null when overdue."""
    # CREATED sorts before LOADED, so a load with the same timestamp as the arrival is ordered after it.
    event_order = sampled_ordering(
        events, ["file_path"], ["event_time", "event_type", "event_id"]
    )
    load_time = F.when(F.col("event_type") == "LOADED", F.col("event_time"))
    delay = F.col("next_load") - F.col("event_time")
    verdict = (
        F.when(delay < ON_TIME_BELOW, "on_time")
        .when(delay <= OVERDUE_AFTER, "slow")
        .otherwise("overdue")
    )
    return (
        with_running_aggregates(
            events.distinct(), event_order, next_load=min_after(load_time)
        )
        .filter("event_type = 'CREATED'")
        .select(
            "event_id",
            "file_path",
            F.col("event_time").alias("created_at"),
            F.when(delay <= OVERDUE_AFTER, F.col("next_load")).alias("loaded_at"),
            verdict.alias("verdict"),
        )
    )
