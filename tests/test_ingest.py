"""Test ingestion from a landing directory into raw, mart and history tables. Malformed lines are synthetic."""

import gzip
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from martline.accounts.loads import account_flow
from martline.operators.changes import METADATA
from martline.orders.corrections import (
    correct_raw_orders,
    remove_raw_orders,
    update_raw_orders,
)
from martline.orders.loads import LandedOrdersLoad, order_flow
from martline.orders.marts import MART_TABLES
from martline.orders.validation import DEAD_LETTERS
from martline.plans.changes.feeds import pending_changes, raw_orders_as_of
from martline.plans.marts.audits import raw_mart_reconciliation
from martline.sources.landing import LandingZone
from martline.sources.runlog import read_runs
from martline.sources.store import Store
from martline.sources.tables import (
    ACCOUNT_VERSIONS,
    MART_CUSTOMERS,
    MART_ORDER_ITEMS,
    MART_ORDERS,
    ORDER_CHANGES,
)
from martline.sources.upkeep import compact
from martline.streaming.ingest import (
    CATCH_UP,
    ORDERS_TARGET,
    Ingest,
    UnreadableFilesError,
    ingest_files,
    loaded_files,
)
from martline.streaming.status import flow_status, load_status
from tests.builders import (
    NEW,
    NEW_HALF,
    OLD_HALF,
    REMOVAL,
    make_df,
    item,
    july,
    order,
    snapshot,
)
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def landing(tmp_path):
    """Return a landing zone whose root name contains file-pattern keywords, which must not affect file selection."""
    root = tmp_path / "orders and accounts"
    root.mkdir()
    return LandingZone(str(root))


def drop(
    landing: LandingZone, name: str, lines: list[str], landed_at: datetime = july(17)
) -> None:
    """Write a landing file atomically by renaming a hidden temp file, as producers do to prevent partial reads."""
    path = Path(landing.root, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_file = path.with_name(".draft")
    temp_file.write_bytes("\n".join(lines).encode())
    os.utime(temp_file, (landed_at.replace(tzinfo=UTC).timestamp(),) * 2)
    temp_file.rename(path)


def test_ingest_selects_files_by_path_and_quarantines_malformed_lines(
    spark, store, landing
):
    name = "a+b/orders 100% (copy).json"
    drop(
        landing,
        name,
        [order(1), "", order(2)[:-9], " \r", f"[{order(3)}]", order(1), "null"],
        july(17, 5),
    )
    for unmatched_name in ("orders.json.tmp", "ORDERS.json", "returns.json"):
        drop(landing, unmatched_name, [order(9)])
    ingest_files(store, landing, ORDERS_TARGET)

    raw_df = store.read(ORDERS_TARGET.raw)
    valid_lines = [(1, order(1)), (5, f"[{order(3)}]"), (6, order(1)), (7, "null")]
    expected = [(name, july(17, 5), *line) for line in valid_lines]
    assert_same_rows(
        raw_df.select("source_file", "landed_at", "line_no", "raw_data"), expected
    )
    assert (
        abs(
            (
                datetime.now(UTC) - raw_df.first().load_time.replace(tzinfo=UTC)
            ).total_seconds()
        )
        < 600
    )
    assert collect_rows(store.read(ORDERS_TARGET.quarantine)) == [
        (name, 3, order(2)[:-9])
    ]
    file_sizes = dict(
        collect_rows(landing.files(spark).select("file_path", "size_bytes"))
    )
    assert len(file_sizes) == 4 and file_sizes["returns.json"] == len(order(9))


def test_catch_up_and_continuous_ingest_load_each_file_once_regardless_of_age(
    spark, store, landing
):
    drop(landing, "orders_1.json", [order(1), "junk"])
    ingest_files(store, landing, ORDERS_TARGET, CATCH_UP)
    drop(landing, "orders_0.json", [order(2), order(3)], datetime(2025, 1, 1))
    reopened_store = Store(spark, store.root)
    ingest_files(reopened_store, landing, ORDERS_TARGET)
    ingest_files(reopened_store, landing, ORDERS_TARGET, CATCH_UP)

    expected = [
        ("orders", "orders_1.json", "catch_up", 1, 1),
        ("orders", "orders_0.json", "continuous", 2, 0),
    ]
    assert_same_rows(loaded_files(store, ORDERS_TARGET), expected)
    sorted_df = store.read(ORDERS_TARGET.raw).orderBy("row_id").select("raw_data")
    assert collect_rows(sorted_df) == [(order(1),), (order(2),), (order(3),)]
    assert read_runs(store).count() == 2


@pytest.mark.usefixtures("small_slices")
def test_large_file_is_split_across_tasks_and_preserves_line_numbers(
    spark, tmp_path, landing, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "persist",
        lambda *_: pytest.fail("A batch must not be cached"),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    store = Store(session, tmp_path / "store")
    drop(
        landing,
        "orders.json",
        [str(line_no) if line_no % 7 else "junk" for line_no in range(1, 5001)],
    )
    ingest_files(store, landing, ORDERS_TARGET)

    raw_df = store.read(ORDERS_TARGET.raw)
    assert len(raw_df.inputFiles()) > 8
    expected = [
        (line_no, line_no, str(line_no)) for line_no in range(1, 5001) if line_no % 7
    ]
    assert_same_rows(raw_df.select("row_id", "line_no", "raw_data"), expected)


def test_part_files_in_landing_partition_are_ingested_as_one_file(store, tmp_path):
    partition_dir = (
        tmp_path
        / "landing"
        / "landed_at=2026-07-17 05%3A00%3A00"
        / "file_path=in%2Forders.json"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-9.txt").write_text("1\n2\n")
    (partition_dir / "part-10.txt.gz").write_bytes(gzip.compress(b"3\n"))
    ingest_files(
        store, LandingZone(str(tmp_path / "landing"), partitioned=True), ORDERS_TARGET
    )
    raw_df = store.read(ORDERS_TARGET.raw).select(
        "source_file", "landed_at", "line_no", "raw_data"
    )
    assert_same_rows(
        raw_df,
        [
            ("in/orders.json", july(17, 5), line_no, str(line_no))
            for line_no in (1, 2, 3)
        ],
    )


def test_order_flow_loads_catch_up_files_and_ignores_resent_orders(
    spark, store, landing
):
    item_counts = {1: 2, 2: 1, 3: 3}
    valid_orders = [
        order(key, customer_id=key, items=[item(i) for i in range(n)])
        for key, n in item_counts.items()
    ]
    drop(landing, "orders_1.json", valid_orders)
    ingest_files(store, landing, ORDERS_TARGET, CATCH_UP)
    flow = order_flow(store)
    flow.drain(flow.lines(landing))
    tables = MART_ORDERS, MART_CUSTOMERS, MART_ORDER_ITEMS, DEAD_LETTERS
    assert [store.read(table).count() for table in tables] == [3, 3, 6, 0]

    resent_order = order(1, "CANCELLED", customer_id=1)
    drop(
        landing,
        "orders_2.json",
        [*valid_orders, resent_order, order(4, email=None, items=[item(qty=0)])],
        july(18),
    )
    flow.drain(flow.lines(landing))
    assert [store.read(table).count() for table in tables] == [4, 3, 6, 2]
    dead_letters_df = store.read(DEAD_LETTERS).select(
        "source_id", "order_id", "error_message"
    )
    assert_same_rows(
        dead_letters_df, [(8, 4, "Missing email"), (8, 4, "Invalid quantity")]
    )
    findings_df = raw_mart_reconciliation(spark, store.root).select(
        "order_id", "finding"
    )
    assert_same_rows(
        findings_df, [(1, "differs"), (2, "match"), (3, "match"), (4, "match")]
    )


def test_raw_corrections_propagate_to_marts_exactly_once_after_compaction(
    spark, store, landing
):
    def apply_corrections(*corrections):
        correct_raw_orders(
            store, make_df(spark, corrections, "row_id bigint, raw_data string")
        )

    drop(landing, "orders_1.json", [order(1), order(2), order(3), order(None)])
    flow = order_flow(store)
    flow.drain(flow.lines(landing))
    apply_corrections(
        (1, order(1, "COMPLETED")), (2, None), (3, order(3)), (99, order(99))
    )
    apply_corrections((1, order(1, "CANCELLED")))
    with pytest.raises(PySparkException, match="corrected twice"):
        apply_corrections((3, None), (3, order(3)))
    compact(store, flow.target.raw)
    flow.drain(flow.lines(landing))

    feed_df = store.read(ORDER_CHANGES).orderBy("change_id").select("row_id", *METADATA)
    assert collect_rows(feed_df)[:4] == [(row_id, *NEW) for row_id in (1, 2, 3, 4)]
    assert collect_rows(feed_df)[4:] == [
        (1, *OLD_HALF),
        (1, *NEW_HALF),
        (2, *REMOVAL),
        (1, *OLD_HALF),
        (1, *NEW_HALF),
    ]
    raw_df = store.read(flow.target.raw).select("line_no", "raw_data")
    assert_same_rows(
        raw_df, [(1, order(1, "CANCELLED")), (3, order(3)), (4, order(None))]
    )
    assert_same_rows(
        store.read(MART_ORDERS).select("order_id", "status"),
        [(1, "CANCELLED"), (3, "PENDING")],
    )
    assert store.read(DEAD_LETTERS).count() == 1


def test_account_flow_resumes_from_failed_day(spark, store, landing):
    drop(
        landing,
        "accounts_b.json",
        [snapshot(1, july(1), 1), snapshot(1, july(1), 2)],
        july(17, 1),
    )
    drop(landing, "accounts_a.json", [snapshot(1, july(1), 3)], july(17, 2))
    drop(
        landing,
        "accounts_c.json",
        [snapshot(1, july(2), 4), snapshot(2, july(2), "lots")],
        july(18),
    )
    version_columns = ["account_id", "balance", "valid_to"]
    strict_flow = account_flow(store, strict=True)
    with pytest.raises(StreamingQueryException, match="balance is no decimal"):
        strict_flow.drain(strict_flow.lines(landing))
    assert collect_rows(store.read(ACCOUNT_VERSIONS).select(version_columns)) == [
        (1, Decimal(2), None)
    ]

    lenient_flow = account_flow(Store(spark, store.root))
    lenient_flow.drain(lenient_flow.lines(landing))
    expected = [(1, Decimal(2), july(2)), (1, Decimal(4), None), (2, None, None)]
    assert_same_rows(store.read(ACCOUNT_VERSIONS).select(version_columns), expected)
    source_files = [
        row.source_file
        for row in store.read(lenient_flow.target.raw).orderBy("row_id").collect()
    ]
    assert source_files == [f"accounts_{suffix}.json" for suffix in "bbacc"]


def test_output_is_unaffected_by_batch_byte_limit_and_late_files(
    spark, tmp_path, landing
):
    def run_flows(store_name, max_bytes=None):
        store = Store(spark, tmp_path / store_name)
        for flow in order_flow(store), account_flow(store):
            flow.drain(flow.lines(landing, max_bytes))
        return store

    drop(landing, "orders_a.json", [order(1), order(2, customer_id=8)], july(18))
    drop(
        landing,
        "orders_b.json",
        [order(1, "COMPLETED"), order(3, email="other@example.test")],
        july(18),
    )
    drop(landing, "accounts_a.json", [snapshot(1, july(1), 1)], july(18, 1))
    drop(landing, "accounts_b.json", [snapshot(1, july(2), 2)], july(18, 2))
    run_flows("cut", max_bytes=1)
    drop(
        landing,
        "orders_c.json",
        [order(2, "CANCELLED", 8, "first@example.test")],
        july(17),
    )
    incremental_store = run_flows("cut")
    full_load_store = run_flows("whole")
    for table in *MART_TABLES, ACCOUNT_VERSIONS:
        assert_same_rows(
            incremental_store.read(table), collect_rows(full_load_store.read(table))
        )
    assert [
        full_load_store.read(table).count()
        for table in (*MART_TABLES, ACCOUNT_VERSIONS)
    ] == [4, 3, 4, 1]


def test_restart_without_new_files_reads_no_raw_rows(
    spark, store, landing, monkeypatch
):
    drop(landing, "accounts.json", [snapshot(1, july(1))])
    flow = account_flow(store)
    flow.drain(flow.lines(landing))
    monkeypatch.setattr(
        flow.then,
        "take",
        lambda *_: pytest.fail("A finished version was offered again"),
    )
    flow.drain(flow.lines(landing))
    assert (
        store.journal(
            flow.target.raw, since=flow.then.position().batch_id + 1
        ).inputFiles()
        == []
    )


def test_files_hidden_by_spark_are_listed_and_reported_until_renamed(
    spark, store, landing
):
    hidden_files = ["_incoming/orders_3.json", "in/_orders_2.json"]
    for name in (
        "orders_1.json",
        *hidden_files,
        "_temporary/0/orders_4.json",
        "_incoming/.orders_5.json",
    ):
        drop(landing, name, [order(1)])
    for name in "in/orders 0+ü.json", "_SUCCESS":
        drop(landing, name, [])
    files_df = landing.files(spark)
    expected_names = "orders_1.json", *hidden_files, "in/orders 0+ü.json", "_SUCCESS"
    assert_same_rows(
        files_df.drop("size_bytes"), [(name, july(17)) for name in expected_names]
    )

    with pytest.raises(UnreadableFilesError, match=", ".join(hidden_files)):
        ingest_files(store, landing, ORDERS_TARGET)
    expected_runs = [("check_orders_files", "FAILED"), ("ingest_orders", "SUCCEEDED")]
    assert_same_rows(read_runs(store).select("name", "state"), expected_runs)
    assert_same_rows(
        Ingest(store, ORDERS_TARGET).pending(files_df).select("file_path"),
        zip(hidden_files),
    )

    for name in "_incoming", "in/_orders_2.json":
        Path(landing.root, name).rename(Path(landing.root, name.replace("_", "", 1)))
    ingest_files(store, landing, ORDERS_TARGET)
    assert store.read(ORDERS_TARGET.raw).count() == 3


def test_flow_recovers_from_transient_failure_and_applies_concurrent_raw_edits(
    spark, store, landing
):
    class FailOnceLoad(LandedOrdersLoad):
        def parse(self, batch):
            if errors:
                raise errors.pop()
            return super().parse(batch)

    def wait_for_statuses(expected):
        deadline = time.monotonic() + 300
        while (
            dict(collect_rows(store.read(MART_ORDERS).select("order_id", "status")))
            != expected
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(1)

    errors = [OSError("lost the connection")]
    stop = Event()
    flow = Ingest(store, ORDERS_TARGET, FailOnceLoad(store))
    other_store = Store(spark.newSession(), store.root)
    drop(landing, "orders_1.json", [order(1), order(2)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            flow.keep_following, flow.lines(landing), timedelta(milliseconds=300), stop
        )
        try:
            wait_for_statuses({1: "PENDING", 2: "PENDING"})
            update_raw_orders(
                other_store, F.col("order_id") == 1, status=F.lit("COMPLETED")
            )
            remove_raw_orders(other_store, F.col("order_id") == 2)
            pending_df = (
                pending_changes(spark, store.root)
                .orderBy("change_id")
                .select("order_id", *METADATA)
            )
            assert collect_rows(pending_df) == [
                (1, *OLD_HALF),
                (1, *NEW_HALF),
                (2, *REMOVAL),
            ]
            status_df = flow_status([order_flow(other_store)], landing).select(
                "stage", "done", "pending", "last_state"
            )
            assert collect_rows(status_df) == [
                ("ingest", 1, 0, "SUCCEEDED"),
                ("load", 2, 3, "SUCCEEDED"),
            ]
            drop(landing, "orders_2.json", [order(3)], july(18))
            wait_for_statuses({1: "COMPLETED", 3: "PENDING"})
        finally:
            stop.set()
    assert pending_changes(spark, store.root).isEmpty()
    assert collect_rows(
        read_runs(store).filter("state = 'FAILED'").select("error_message")
    ) == [("lost the connection",)]
    assert_same_rows(
        raw_orders_as_of(spark, store.root, july(17)).select("raw_data"),
        [(order(1),), (order(2),)],
    )


def test_running_ingest_picks_up_new_files_and_reports_status(spark, store, landing):
    ingest = Ingest(store, ORDERS_TARGET)
    query = ingest.follow(ingest.lines(landing), every=timedelta(milliseconds=100))
    try:
        drop(landing, "orders_1.json", [order(1), order(2)])
        while ingest.position().batch_id < 0:
            query.processAllAvailable()
        running = load_status(ingest, query, landing.files(spark)).first()
    finally:
        query.stop()
    drop(landing, "orders_2.json", [order(3)])
    stopped = load_status(ingest, query, landing.files(spark)).first()
    assert (
        running.is_active,
        running.backlog,
        running.last_batch_id,
        running.last_batch_rows,
    ) == (True, 0, 0, 2)
    assert running.rows_per_second > 0
    assert (stopped.is_active, stopped.backlog, stopped.error_message) == (
        False,
        1,
        None,
    )
