"""Test the SCD Type 2 load against a row-by-row reference implementation, and test history maintenance."""

from decimal import Decimal
from urllib.parse import urlparse

import pyarrow.parquet as pq

from martline.accounts.loads import (
    ACCOUNTS_STAGING,
    AccountsLoad,
    InitialAccountsLoad,
    compact_history,
    load_accounts,
)
from martline.accounts.snapshots import ACCOUNT, parse_snapshots
from martline.operators.merge import apply_edits
from martline.operators.scd2 import snapshot_edits
from martline.plans.history.loads import (
    accounts_batch_load,
    accounts_initial_load,
    accounts_load_rollback,
    accounts_scheduled_load,
)
from martline.plans.history.lookups import (
    account_history_lookup,
    accounts_as_of_date,
    accounts_current,
)
from martline.plans.history.recovery import accounts_load_retry
from martline.plans.history.upkeep import history_integrity_audit, history_repair
from martline.plans.operations.runs import table_health_counts
from martline.sources import scratch
from martline.sources.inputs import open_store, read_table, stream_table
from martline.sources.runlog import read_runs
from martline.sources.tables import ACCOUNT_VERSIONS, ACCOUNTS_RAW
from tests import models
from tests.builders import add_rows, make_df, july, read_rows, snapshot, write_tables
from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.odd_tables import generate_edge_case_tables


def read_history(data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in read_rows(data_dir, ACCOUNT_VERSIONS)]


def test_scheduled_load_applies_each_daily_batch_exactly_once(spark, data_dir, store):
    history = read_history(data_dir)
    batches = models.daily_batches(read_rows(data_dir, ACCOUNTS_RAW))
    for texts in batches.values():
        history = models.load_snapshots(history, texts)
    for _ in range(2):
        assert_same_rows(accounts_scheduled_load(spark, data_dir, store.root), history)
    runs_df = read_runs(store).select("batch_date", "state", "rows_staged")
    assert_same_rows(
        runs_df, [(day, "SUCCEEDED", len(texts)) for day, texts in batches.items()]
    )


def test_intraday_restarts_and_late_data_match_single_run_history(
    spark, tmp_path, store
):
    tables = generate_edge_case_tables(seed=4)
    raw_rows = sorted(tables.pop("accounts_raw"), key=lambda row: row[2])
    data_dir = write_tables(tmp_path / "data", **tables)
    for batch in (
        raw_rows[len(raw_rows) // 2 :: 2],
        raw_rows[: len(raw_rows) // 2],
        raw_rows[len(raw_rows) // 2 + 1 :: 2],
    ):
        add_rows(data_dir, ACCOUNTS_RAW, batch)
        accounts_scheduled_load(spark, data_dir, store.root)
        compact_history(store)
    history = read_history(data_dir)
    for texts in models.daily_batches(read_rows(data_dir, ACCOUNTS_RAW)).values():
        history = models.load_snapshots(history, texts)
    assert_same_rows(store.read(ACCOUNT_VERSIONS), history)


def test_late_snapshot_is_loaded_once_after_initial_load(spark, tmp_path, store):
    data_dir = write_tables(tmp_path / "data")
    for key, job in (
        (9, accounts_initial_load),
        (7, accounts_scheduled_load),
        (5, accounts_batch_load),
    ):
        add_rows(
            data_dir, ACCOUNTS_RAW, [(key, snapshot(None, july(key), key), july(key))]
        )
        job(spark, data_dir, store.root)
    assert_same_rows(
        accounts_scheduled_load(spark, data_dir, store.root).select("balance"),
        [(5,), (7,), (9,)],
    )


def test_failed_runs_are_retried_automatically(spark, data_dir, store):
    history, expected_runs = read_history(data_dir), []
    batches = list(models.daily_batches(read_rows(data_dir, ACCOUNTS_RAW)).items())
    while batches:
        day = batches[0][0]
        should_fail = len(expected_runs) + 1 in (1, 2, 5)
        history = (
            history
            if should_fail
            else models.load_snapshots(history, batches.pop(0)[1])
        )
        row_counts = (
            sum(len(texts) for _, texts in batches),
            len(history),
            sum(row[8] for row in history),
        )
        state, message = (
            ("FAILED", "FAILED") if should_fail else ("SUCCEEDED", "SCD2 load complete")
        )
        expected_runs.append((len(expected_runs) + 1, day, state, *row_counts, message))
    actual_df = accounts_load_retry(spark, data_dir, store_dir=store.root)
    assert_same_rows(
        actual_df.selectExpr("* EXCEPT (message)", "substring_index(message, ': ', 1)"),
        expected_runs,
    )
    assert_same_rows(store.read(ACCOUNT_VERSIONS), history)


def test_strict_load_stops_at_first_batch_with_cast_failure(spark, data_dir):
    history, outcome, expected = read_history(data_dir), "COMPLETE", []
    for day, texts in models.daily_batches(read_rows(data_dir, ACCOUNTS_RAW)).items():
        if outcome != "COMPLETE":
            outcome, message = "WAITING", None
        elif any(map(models.has_unconvertible_value, texts)):
            outcome, message = "FAILED", "FAILED"
        else:
            history, message = (
                models.load_snapshots(history, texts),
                "SCD2 load complete",
            )
        expected.append(
            (
                day,
                outcome,
                len(texts),
                len(history),
                sum(row[8] for row in history),
                message,
            )
        )
    outcomes_df = accounts_load_rollback(spark, data_dir)
    assert_same_rows(
        outcomes_df.selectExpr(
            "* EXCEPT (message)", "substring_index(message, ': ', 1)"
        ),
        expected,
    )


def test_failed_batch_rolls_back_atomically_and_stays_pending(spark, store):
    first_day_row = (1, snapshot(1, july(1)), july(10))
    failing_batch = [
        (2, snapshot(1, july(2), 20), july(11)),
        (3, snapshot("x", july(2)), july(11)),
    ]
    raw_df = make_df(spark, [first_day_row, *failing_batch], ACCOUNTS_RAW.schema)
    for _ in range(2):
        assert (
            load_accounts(store, raw_df, daily=True, strict=True)
            == "FAILED: account_id is no bigint: x"
        )
        assert collect_rows(
            store.read(ACCOUNT_VERSIONS).select("balance", "is_current")
        ) == [(Decimal(10), True)]
        assert collect_rows(store.read(ACCOUNTS_STAGING)) == [first_day_row]
        assert_same_rows(AccountsLoad(store).pending(raw_df), failing_batch)
    assert load_accounts(store, raw_df) == "SCD2 load complete"
    assert store.read(ACCOUNT_VERSIONS).count() == 3


def test_streaming_load_resumes_after_initial_load(spark, tmp_path, store):
    """After an initial load of 100 accounts, the next batch has 65 unchanged, 25 changed and 10 new accounts."""
    add_rows(
        tmp_path,
        ACCOUNTS_RAW,
        [(key, snapshot(key, july(1)), july(1)) for key in range(100)],
    )
    InitialAccountsLoad(store).catch_up(read_table(spark, tmp_path, ACCOUNTS_RAW))
    second_batch = [
        snapshot(key, july(5), 10 if key < 65 else 11)
        for key in (*range(90), *range(100, 110))
    ]
    add_rows(
        tmp_path,
        ACCOUNTS_RAW,
        [(row_id, text, july(5)) for row_id, text in enumerate(second_batch, 100)],
    )
    AccountsLoad(store).drain(stream_table(spark, tmp_path, ACCOUNTS_RAW))

    counts = dict(collect_rows(table_health_counts(spark, store.root)))
    assert [
        counts[metric]
        for metric in ("account_versions", "current_versions", "expired_versions")
    ] == [135, 110, 25]
    assert_same_rows(read_runs(store).select("rows_staged"), [(100,), (100,)])
    versions_df = account_history_lookup(spark, store.root, account_id=70).select(
        "position", "balance", "valid_to"
    )
    assert_same_rows(versions_df, [(1, Decimal(10), july(5)), (2, Decimal(11), None)])
    assert account_history_lookup(spark, store.root, account_id=-1).isEmpty()
    for as_of, balance in ((july(3), 10), (july(5), 11)):
        assert collect_rows(
            accounts_as_of_date(spark, store.root, as_of, account_id=70).select(
                "balance"
            )
        ) == [(balance,)]


def test_only_changed_versions_expire_and_reverted_values_create_new_version(
    spark, tmp_path
):
    def make_version(key, balance, start=july(1), end=None):
        return (
            key,
            7,
            "SAVINGS",
            "ACTIVE",
            balance and Decimal(balance),
            "North",
            start,
            end,
            end is None,
        )

    history = [
        make_version(1, 10),
        make_version(1, 10),
        make_version(2, 10),
        make_version(2, 20),
        make_version(3, None),
    ]
    snapshots = [(1, 2, 20), (2, 2, 20), (3, 2, 20), (1, 3, 10)]
    raw_rows = [
        (row_id, snapshot(key, july(day), balance), july(day))
        for row_id, (key, day, balance) in enumerate(snapshots)
    ]
    data_dir = write_tables(tmp_path, account_versions=history, accounts_raw=raw_rows)
    expected_account_1 = [
        *[make_version(1, 10, end=july(2))] * 2,
        make_version(1, 20, july(2), july(3)),
        make_version(1, 10, july(3)),
    ]
    expected_others = [
        make_version(2, 10, end=july(2)),
        make_version(2, 20),
        make_version(3, None),
    ]
    assert_same_rows(
        accounts_scheduled_load(spark, data_dir), expected_account_1 + expected_others
    )


def test_history_repair_passes_audit_and_is_idempotent(spark, odd_dir, store):
    repaired_rows = collect_rows(history_repair(spark, odd_dir, store.root))
    assert {
        row.is_sound for row in history_integrity_audit(spark, store.root).collect()
    } == {True}
    assert_same_rows(history_repair(spark, odd_dir, store.root), repaired_rows)


def test_compaction_separates_current_versions_and_sorts_by_account(
    spark, odd_dir, tmp_path
):
    store = open_store(spark, tmp_path, odd_dir, [ACCOUNT_VERSIONS])
    load_accounts(store, read_table(spark, odd_dir, ACCOUNTS_RAW))
    rows_before = collect_rows(store.read(ACCOUNT_VERSIONS))
    compact_history(store)

    assert_same_rows(store.read(ACCOUNT_VERSIONS), rows_before)
    for file in store.read(ACCOUNT_VERSIONS).inputFiles():
        arrow_table = pq.read_table(urlparse(file).path)
        account_ids = arrow_table["account_id"].drop_null().to_pylist()
        assert len(arrow_table["is_current"].unique()) == 1 and account_ids == sorted(
            account_ids
        )
    assert "EqualTo(is_current,true)" in explain_plan(
        accounts_current(spark, store.root)
    )
    assert "EqualTo(account_id,3005)" in explain_plan(
        accounts_as_of_date(spark, store.root, account_id=3005)
    )


def test_load_does_not_broadcast_snapshots_or_versions(spark, tmp_path):
    history = models.load_snapshots([], [snapshot(1, july(1)), snapshot(2, july(1))])
    texts = [
        snapshot(1, july(2), balance=20),
        snapshot(2, july(2)),
        snapshot(3, july(2)),
    ]
    raw_rows = [(row_id, text, july(2)) for row_id, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, account_versions=history, accounts_raw=raw_rows)
    versions_df, batch_df = (
        read_table(spark, data_dir, table) for table in (ACCOUNT_VERSIONS, ACCOUNTS_RAW)
    )
    edits_df = snapshot_edits(
        versions_df, parse_snapshots(batch_df), ACCOUNT, ["row_id"]
    )
    assert "Broadcast" not in explain_plan(edits_df)
    assert_same_rows(
        apply_edits(versions_df, edits_df, ACCOUNT_VERSIONS.keys),
        models.load_snapshots(history, texts),
    )


def test_large_backlog_does_not_broadcast_loaded_or_pending_ids(
    spark, store, tmp_path, monkeypatch
):
    def capture_plan_and_materialize(df, **metrics):
        plans.append(explain_plan(df))
        return scratch.materialize(df, **metrics)

    plans = []
    raw_rows = [(row_id, snapshot(row_id, july(1)), july(1)) for row_id in range(6)]
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(
        "martline.streaming.position.materialize", capture_plan_and_materialize
    )
    load = AccountsLoad(store)
    feed_df = read_table(
        spark, write_tables(tmp_path, accounts_raw=raw_rows), ACCOUNTS_RAW
    )
    load.skip(feed_df.filter("row_id % 2 = 0"))
    pending_df = load.pending(feed_df)
    assert ["Broadcast" in plan for plan in (*plans, explain_plan(pending_df))] == [
        False,
        False,
    ]
    assert_same_rows(pending_df, raw_rows[1::2])
