"""Daily snapshot batches whose result is independent of arrival order.

Each daily batch uses only the latest snapshot per account. If more snapshots arrive for a day that is already loaded,
for example after a restart or because of a batch size limit, the affected accounts are rolled back to their state
before that day and reprocessed. Two small tables support this: a snapshot log and a log of daily history changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.accounts.snapshots import ACCOUNT
from martline.concurrency import run_concurrently
from martline.operators.keyed import lookup_join, prevent_broadcast, union_by_name
from martline.operators.merge import DELETE, INSERT, apply_edits, as_edits, is_edit
from martline.operators.scd2 import latest_snapshots, version_edits
from martline.sources.scratch import WriteResult, temporary_folder, write_with_metrics
from martline.sources.store import Transaction
from martline.sources.tables import ACCOUNT_VERSIONS, Table

# The versions inserted into (1) and deleted from (-1) the history on each day.
DAILY_EFFECTS = Table(
    "account_day_effects", {**ACCOUNT_VERSIONS.types, "day": "date", "sign": "int"}
)

# The table that logs each account's latest snapshot per batch, and the position key that records which load owns it.
_LOG = "account_day_snapshots"
_OWNER = "account_days.owner"


def reset_daily_baseline(transaction: Transaction) -> None:
    """Make the current history the baseline for daily batches. Any non-daily writer must call this."""
    transaction.positions.pop(_OWNER, None)


class DailyBatch:
    """The staged snapshots of one ``day``, for the load named ``owner``."""

    def __init__(
        self,
        transaction: Transaction,
        staged: WriteResult,
        day: date,
        ties: Sequence[str],
        owner: str,
    ) -> None:
        self.transaction = transaction
        self.staged = staged
        self.day = day
        self.ties = ties
        latest_df = latest_snapshots(staged.rows, ACCOUNT, ties).withColumn(
            "day", F.lit(day)
        )
        self.log = Table(_LOG, dict(latest_df.dtypes))
        self.has_earlier_days = transaction.positions.get(_OWNER) == owner
        if not self.has_earlier_days:
            transaction.positions[_OWNER] = owner
            transaction.truncate(self.log)
            transaction.truncate(DAILY_EFFECTS)
        self.latest, self.history = run_concurrently(
            staged.spark,
            lambda: transaction.append(self.log, latest_df).rows,
            lambda: self._narrowed(ACCOUNT_VERSIONS),
        )

    def load(self) -> None:
        """Apply the batch for a day that is later than all previously loaded days."""
        edits_df = version_edits(self.history, self.latest, ACCOUNT, self.staged.rows)
        write_result = self.transaction.merge(
            ACCOUNT_VERSIONS, _edits_to_effects(edits_df, self.day), "day", "sign"
        )
        self.transaction.share(DAILY_EFFECTS, write_result)

    def load_again(self) -> None:
        """Roll back and replay this day and all later days for the batch's accounts, in one commit."""
        spark = self.staged.spark
        is_replay_day = F.col("day") >= self.day
        history_df = self._of_accounts(self.history)
        applied_df, logged_df = (
            self._of_accounts(self._narrowed(table)).filter(is_replay_day)
            for table in (DAILY_EFFECTS, self.log)
        )
        rollback_df = applied_df.withColumn("sign", -F.col("sign"))
        snapshots_df = logged_df.unionByName(self.log.conform(self.latest))
        days = {
            self.day,
            *(day for (day,) in snapshots_df.select("day").distinct().collect()),
        }

        with temporary_folder(spark, "redo") as folder:
            state_df, effect_dfs = write_with_metrics(
                spark, _apply_effects(history_df, rollback_df), f"{folder}/before"
            ).rows, [rollback_df]
            for day in sorted(days):
                latest_df = latest_snapshots(
                    snapshots_df.filter(F.col("day") == day), ACCOUNT, self.ties
                )
                edits_df = version_edits(
                    state_df,
                    latest_df,
                    ACCOUNT,
                    self.staged.rows.filter(F.lit(day == self.day)),
                )
                edits_df = write_with_metrics(
                    spark, edits_df, f"{folder}/edits-{day}"
                ).rows
                state_df = write_with_metrics(
                    spark,
                    apply_edits(state_df, edits_df, ACCOUNT_VERSIONS.keys),
                    f"{folder}/{day}",
                ).rows
                effect_dfs.append(_edits_to_effects(edits_df, day))
            self.transaction.merge(
                ACCOUNT_VERSIONS,
                as_edits(history_df, DELETE).unionByName(as_edits(state_df, INSERT)),
            )
            self.transaction.append(DAILY_EFFECTS, union_by_name(effect_dfs))

    def _narrowed(self, table: Table) -> DataFrame:
        return self.transaction.store.read(
            table, among=self.staged.key_filter(ACCOUNT.key)
        )

    def _of_accounts(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            prevent_broadcast(self.latest.select(ACCOUNT.key)),
            [ACCOUNT.key],
            "left_semi",
        )


def _edits_to_effects(edits_df: DataFrame, day: date) -> DataFrame:
    return edits_df.withColumns(
        {"day": F.lit(day), "sign": F.when(is_edit(DELETE), -1).otherwise(1)}
    )


def _apply_effects(history_df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Apply signed inserts and deletes to the history and return the remaining versions, preserving duplicates."""
    signed_df = union_by_name([history_df.withColumn("sign", F.lit(1)), effects_df])
    net_counts_df = signed_df.groupBy(*history_df.columns).agg(F.sum("sign").alias("n"))
    return (
        net_counts_df.filter("n > 0")
        .withColumn("n", F.explode(F.sequence(F.lit(1), "n")))
        .drop("n")
    )
