"""Load account snapshots into the SCD Type 2 history from the raw table or from landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.accounts.days import DAILY_EFFECTS, DailyBatch, reset_daily_baseline
from martline.accounts.snapshots import ACCOUNT, ACCOUNT_FIELDS, parse_snapshots
from martline.functions.variant import DOCUMENT
from martline.operators.scd2 import as_current_versions, snapshot_edits
from martline.sources.scratch import WriteResult
from martline.sources.store import Store, Transaction
from martline.sources.tables import ACCOUNT_VERSIONS, ACCOUNTS_RAW, Table
from martline.sources.upkeep import compact
from martline.streaming.ingest import ACCOUNTS_TARGET, Ingest
from martline.streaming.load import StagedLoad

# Status returned by a successful load.
LOAD_COMPLETE = "SCD2 load complete"

ACCOUNTS_STAGING = Table("accounts_staging", ACCOUNTS_RAW.types)


class AccountsLoad(StagedLoad):
    """SCD Type 2 load that expires changed current versions and inserts new ones in one commit.

    A value that cannot be cast is read as null or, in ``strict`` mode, fails the whole batch.
    """

    name = "load_accounts"
    arrival = ("load_time", "row_id")
    lookup_keys = (ACCOUNT.key,)
    staging = ACCOUNTS_STAGING
    # Tie-breaker columns for an account's snapshots with the same updated_at. The highest value is kept.
    ties: tuple[str, ...] = ("row_id",)

    def __init__(self, store: Store, daily: bool = False, strict: bool = False) -> None:
        super().__init__(store, daily)
        self.strict = strict

    def parse(self, batch_df: DataFrame) -> DataFrame:
        """Parse snapshots into typed columns for staging."""
        validation_columns = (
            {"conversion_error": DOCUMENT.conversion_error(ACCOUNT_FIELDS)}
            if self.strict
            else {}
        )
        return (
            parse_snapshots(batch_df)
            .withColumns(validation_columns)
            .drop(DOCUMENT.column)
        )

    def apply(self, transaction: Transaction, staged: WriteResult) -> None:
        """Merge staged snapshots into the history, considering only the versions of the batch's accounts."""
        if self.daily:
            day = staged.totals["oldest"].date()
            batch = DailyBatch(transaction, staged, day, self.ties, self.name)
            is_late = (
                batch.has_earlier_days and str(day) <= self.position(transaction).newest
            )
            return batch.load_again() if is_late else batch.load()
        reset_daily_baseline(transaction)
        history_df = self.store.read(
            ACCOUNT_VERSIONS, among=staged.key_filter(ACCOUNT.key)
        )
        transaction.merge(
            ACCOUNT_VERSIONS,
            snapshot_edits(history_df, staged.rows, ACCOUNT, self.ties),
        )


class InitialAccountsLoad(AccountsLoad):
    """Initial full load: every raw snapshot becomes a current version in a new history. Later loads resume from it.

    There is no change detection or deduplication, so the history itself serves as the staging table.
    """

    staging = ACCOUNT_VERSIONS

    def pending(self, feed_df: DataFrame) -> DataFrame:
        """Return all snapshots, including previously loaded ones."""
        return feed_df

    def parse(self, batch_df: DataFrame) -> DataFrame:
        """Parse snapshots into current versions."""
        return as_current_versions(super().parse(batch_df)).drop(
            "raw_data", "updated_at"
        )

    def apply(self, transaction: Transaction, staged: WriteResult) -> None:
        """Reset the daily baseline. Staging already wrote the history, so there is nothing to merge."""
        reset_daily_baseline(transaction)


class LandedAccountsLoad(AccountsLoad):
    """Accounts load for newly ingested raw rows, with one batch per landing date."""

    name = "load_landed_accounts"
    arrival = ("landed_at", "row_id")
    ties = ("source_file", "line_no")


def account_flow(store: Store, strict: bool = False) -> Ingest:
    """Build the end-to-end job from landing folder to history. Run it with ``flow.keep_following(flow.lines(landing))``."""
    return Ingest(
        store,
        ACCOUNTS_TARGET,
        then=LandedAccountsLoad(store, daily=True, strict=strict),
    )


def load_accounts(
    store: Store, raw_df: DataFrame, daily: bool = False, strict: bool = False
) -> str:
    """Apply the pending snapshots and return a status. A failed batch changes nothing and stays pending."""
    return AccountsLoad(store, daily, strict).try_catch_up(raw_df, LOAD_COMPLETE)


def history_journals(store: Store) -> dict[str, DataFrame]:
    """Return the edit journals for all versions and for current versions, used by ``martline.streaming.outcomes``."""
    journal_df = store.journal(ACCOUNT_VERSIONS)
    return {
        "total_versions": journal_df,
        "current_versions": journal_df.filter("is_current"),
    }


def publish_history(store: Store, history_df: DataFrame) -> DataFrame:
    """Overwrite the history and return it as stored. Late-arriving snapshots are then applied on top of it."""
    with store.transaction() as transaction:
        reset_daily_baseline(transaction)
        transaction.replace(ACCOUNT_VERSIONS, history_df)
    return store.read(ACCOUNT_VERSIONS)


def compact_history(store: Store) -> None:
    """Compact the history into separate files for current and expired versions, each sorted by account and time.

    This lets loads skip expired versions and lookups skip files that only contain other accounts.
    """
    compact(
        store,
        ACCOUNT_VERSIONS,
        order=[ACCOUNT.key, "valid_from"],
        apart=F.col("is_current"),
    )
    if store.latest().folders.get(DAILY_EFFECTS.name):
        compact(store, DAILY_EFFECTS, order=["day", ACCOUNT.key])
