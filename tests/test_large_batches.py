"""Test that task size stays bounded for large batches, regardless of the session's shuffle partition count."""

import pytest
from pyspark.sql import functions as F

from martline.accounts.loads import AccountsLoad
from martline.orders.loads import OrdersLoad
from martline.sources import scratch
from martline.sources.store import FILE_COLUMN, Store
from martline.sources.tables import (
    ACCOUNT_VERSIONS,
    MART_CUSTOMERS,
    MART_ORDER_ITEMS,
    MART_ORDERS,
)
from martline.streaming import position
from tests.builders import july, order, snapshot
from tests.compare import collect_rows

ROWS = 120_000


@pytest.fixture
def narrow_store(spark, tmp_path):
    """Return a store whose session uses a single shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return Store(session, tmp_path / "store")


def make_numbered_feed(spark, template: str):
    """Build a synthetic change feed of inserts, replacing ``<id>`` in the JSON template with each row's ID."""
    return spark.range(ROWS).select(
        *(F.col("id").alias(name) for name in ("change_id", "row_id")),
        *(
            F.lit(july(10)).cast("timestamp_ntz").alias(name)
            for name in ("changed_at", "load_time")
        ),
        F.lit("INSERT").alias("metadata_action"),
        F.lit(False).alias("metadata_isupdate"),
        F.replace(F.lit(template), F.lit("<id>"), F.col("id").cast("string")).alias(
            "raw_data"
        ),
    )


def assert_merge_is_partitioned(store, table):
    rows_per_task = [
        count
        for _, count in collect_rows(store.journal(table).groupBy(FILE_COLUMN).count())
    ]
    assert sum(rows_per_task) == ROWS
    assert max(rows_per_task) <= 100_000
    assert store.spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_order_backlog_merge_has_bounded_task_size(narrow_store):
    OrdersLoad(narrow_store).catch_up(
        make_numbered_feed(narrow_store.spark, order("<id>"))
    )
    for table in MART_ORDERS, MART_ORDER_ITEMS:
        assert_merge_is_partitioned(narrow_store, table)
    assert collect_rows(narrow_store.read(MART_CUSTOMERS)) == [
        (7, "Kim", "kim@example.test", "SE")
    ]


@pytest.mark.parametrize("daily", [False, True])
def test_snapshot_backlog_merge_has_bounded_task_size(narrow_store, daily):
    AccountsLoad(narrow_store, daily).catch_up(
        make_numbered_feed(narrow_store.spark, snapshot("<id>", july(9)))
    )
    assert_merge_is_partitioned(narrow_store, ACCOUNT_VERSIONS)


def test_large_feed_id_comparison_has_bounded_task_size(narrow_store, monkeypatch):
    def materialize_spy(df, **metrics):
        task_counts.append(df.rdd.getNumPartitions())
        return scratch.materialize(df, **metrics)

    task_counts = []
    feed_df = narrow_store.spark.range(1_200_000)
    progress = position.ConsumerProgress(narrow_store, "load", "id")
    monkeypatch.setattr(position, "materialize", materialize_spy)
    with narrow_store.transaction() as transaction:
        progress.add(transaction, feed_df.filter("id % 500000 != 7"))
    assert sorted(collect_rows(progress.pending(feed_df))) == [
        (7,),
        (500_007,),
        (1_000_007,),
    ]
    assert task_counts == [3]
