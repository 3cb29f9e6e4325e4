"""Read progress tracking for loads. Progress is part of every commit, so it advances atomically with the tables.

Rows are tracked by id rather than by a timestamp or id high-water mark, since they may arrive late.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.operators.keyed import prevent_broadcast
from martline.sources.scratch import key_range_metrics, materialize
from martline.sources.store import Store, Transaction
from martline.sources.tables import Table

# Ids compress so well that Spark, sizing partitions by shuffle bytes, would sort ten million in a single task.
IDS_PER_TASK = 1_000_000


class StreamPosition(NamedTuple):
    """A load's last completed micro-batch, and the ``newest`` arrival time among its loaded rows."""

    batch_id: int = -1
    newest: str = ""


@dataclass(frozen=True)
class ConsumerProgress:
    """Tracks which rows of a feed the consumer ``name`` has loaded, across on-demand and streaming runs."""

    store: Store
    name: str
    id_column: str

    @property
    def table(self) -> Table:
        """The table of consumed ids."""
        return Table(f"{self.name}_consumed", {self.id_column: "bigint"})

    def add(self, transaction: Transaction, rows: DataFrame) -> None:
        """Mark the rows as consumed when the transaction commits."""
        transaction.append(self.table, rows)

    def pending(self, feed: DataFrame) -> DataFrame:
        """Return the unconsumed rows, reading only the stored ids within the feed's range (none for new files).

        The anti join uses only ids, so the documents of consumed rows are rarely read. Pending ids are broadcast
        only if their count is small. Otherwise, the rows within their ranges are shuffled.
        """
        if not self.store.latest().folders.get(self.table.name):
            return feed
        min_id, max_id, feed_count = feed.select(
            F.min(self.id_column), F.max(self.id_column), F.count("*")
        ).first()
        consumed_ids = self.store.read(self.table).filter(
            F.col(self.id_column).between(min_id, max_id)
        )
        if not (consumed_count := consumed_ids.count()):
            return feed
        if (num_tasks := ceil((feed_count + consumed_count) / IDS_PER_TASK)) > 1:
            # The join reuses this side's partitioning if it has at least spark.sql.shuffle.partitions partitions.
            shuffle_partitions = int(
                feed.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            consumed_ids = consumed_ids.repartition(
                max(num_tasks, shuffle_partitions), self.id_column
            )
        pending_ids = feed.select(self.id_column).join(
            prevent_broadcast(consumed_ids), self.id_column, "left_anti"
        )
        materialized_ids = materialize(pending_ids, **key_range_metrics(self.id_column))
        id_filter = materialized_ids.key_filter(self.id_column)
        rows = id_filter.narrow(feed)
        if id_filter.values is None:
            rows = rows.join(
                prevent_broadcast(materialized_ids.rows), self.id_column, "left_semi"
            )
        return rows.select(*feed.columns)
