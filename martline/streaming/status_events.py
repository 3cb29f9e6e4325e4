"""Emit an event for each account status change as snapshots arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.accounts.snapshots import parse_snapshots
from martline.concurrency import run_concurrently
from martline.functions.logic import all_not_null
from martline.operators.keyed import latest_per_key, union_by_name
from martline.operators.merge import as_replace_edits
from martline.operators.ordered import max_before, with_running_aggregates
from martline.operators.slices import sampled_ordering
from martline.sources.scratch import WriteResult
from martline.sources.store import Transaction
from martline.sources.tables import Table
from martline.streaming.load import StagedLoad

STATUS_EVENTS = Table(
    "account_status_events",
    {
        "row_id": "bigint",
        "account_id": "bigint",
        "changed_at": "timestamp_ntz",
        "old_status": "string",
        "new_status": "string",
    },
)

ACCOUNT_STATES = Table(
    "account_states",
    {"account_id": "bigint", "updated_at": "timestamp_ntz", "status": "string"},
    keys=("account_id",),
)


def _precedence() -> list[Column]:
    """Return sort keys that rank the current snapshot highest: latest updated_at, with ties won by earliest arrival.

    Stored state has a null load_time and counts as arriving before every row in the batch.
    """
    updated_at = F.col("updated_at")
    return [
        updated_at,
        F.isnull("load_time"),
        updated_at - F.col("load_time"),
        F.bitwise_not("row_id"),
    ]


class AccountStatusEvents(StagedLoad):
    """Accepts a snapshot that is newer than all previous ones, and emits an event if the status changed.

    Account state is a running maximum, so a skewed account is split across tasks like any other large group.
    """

    name = "watch_account_status"
    arrival = ("load_time", "row_id")
    lookup_keys = ("account_id",)
    staging = Table("account_states_staging", ACCOUNT_STATES.types)

    def parse(self, batch: DataFrame) -> DataFrame:
        """Parse snapshots, dropping those with a null account_id, updated_at or status."""
        snapshots = parse_snapshots(batch).select(
            *ACCOUNT_STATES.columns, *self.arrival
        )
        return snapshots.filter(all_not_null(ACCOUNT_STATES.columns))

    def apply(self, transaction: Transaction, staged: WriteResult) -> None:
        """Append status change events and upsert account states in one transaction."""
        snapshots = union_by_name(
            [
                staged.rows,
                self.store.read(ACCOUNT_STATES, among=staged.key_filter("account_id")),
            ]
        )
        new_states = latest_per_key(snapshots, ["account_id"], _precedence()).filter(
            "load_time IS NOT NULL"
        )
        arrival_order = sampled_ordering(staged.rows, ["account_id"], self.arrival)
        events = (
            with_running_aggregates(
                snapshots,
                arrival_order,
                before=max_before(F.struct(*_precedence(), "status")),
            )
            .filter("updated_at > before.updated_at AND status != before.status")
            .selectExpr(
                "*",
                "updated_at AS changed_at",
                "before.status AS old_status",
                "status AS new_status",
            )
        )
        run_concurrently(
            self.store.spark,
            lambda: transaction.append(STATUS_EVENTS, events),
            lambda: transaction.merge(ACCOUNT_STATES, as_replace_edits(new_states)),
        )
