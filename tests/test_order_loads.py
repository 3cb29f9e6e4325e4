"""Tests for the orders load: exactly-once processing, atomic commits and the contents of its output tables."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from martline.orders.loads import ORDERS_STAGING, OrdersLoad, load_orders, load_report
from martline.orders.marts import MART_TABLES, as_one_batch
from martline.orders.replay import (
    RECOVERED_ORDERS,
    load_recovered_orders,
    replay_rejects,
)
from martline.orders.strict import UNACCEPTED_RECORDS
from martline.orders.validation import DEAD_LETTERS
from martline.plans.changes.feeds import pending_changes
from martline.plans.marts.loads import (
    merge_order_items,
    orders_full_refresh,
    orders_rule_trial,
    orders_scheduled_load,
    raw_status_corrections,
)
from martline.plans.marts.recovery import orders_load_recovery, orders_load_rollback
from martline.plans.operations.runs import task_outages
from martline.plans.rejects.validation import (
    orders_strict_validation,
    reject_order_documents,
    reject_order_items,
)
from martline.sources import scratch
from martline.sources.inputs import open_store, read_table, stream_table
from martline.sources.runlog import read_runs
from martline.sources.store import Store
from martline.sources.tables import (
    MART_CUSTOMERS,
    MART_ORDER_ITEMS,
    MART_ORDERS,
    ORDER_CHANGES,
    ORDERS_RAW,
    RELAYED_CHANGES,
)
from martline.streaming.load import UnconvertibleValueError
from tests import models
from tests.builders import (
    NEW,
    NEW_HALF,
    OLD_HALF,
    REMOVAL,
    add_rows,
    make_df,
    item,
    july,
    order,
    read_rows,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import generate_edge_case_tables


def make_change(change_id, document, change_type=NEW, time=july(10)):
    return change_id, change_id, time, *change_type, document


def feed(spark, *changes):
    return make_df(spark, changes, ORDER_CHANGES.schema)


def read_store_contents(store: Store) -> list[Counter]:
    table_dfs = [
        store.read(table).drop("rejected_at") for table in (*MART_TABLES, DEAD_LETTERS)
    ]
    return [Counter(collect_rows(df)) for df in table_dfs]


def expected_marts(data_dir: str) -> list[Counter]:
    marts = [
        [tuple(row.values()) for row in read_rows(data_dir, table)]
        for table in MART_TABLES
    ]
    models.apply_order_changes(*marts, read_rows(data_dir, ORDER_CHANGES))
    return [Counter(rows) for rows in marts]


def test_scheduled_load_applies_changes_sequentially(spark, data_dir, store):
    result_df = orders_scheduled_load(spark, data_dir, store.root)
    expected = expected_marts(data_dir)
    assert read_store_contents(store)[:3] == expected
    assert result_df.count() == sum(row_counts.total() for row_counts in expected)


def test_marts_are_unaffected_by_restarts_batch_boundaries_and_broadcast_limit(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 100)
    tables = generate_edge_case_tables(seed=2)
    changes = sorted(tables.pop("order_changes"))
    data_dir = write_tables(tmp_path / "data", **tables)
    for batch in (changes[:60], changes[60:]):
        add_rows(data_dir, ORDER_CHANGES, batch)
        orders_scheduled_load(spark, data_dir, store.root)
    assert read_store_contents(store)[:3] == expected_marts(data_dir)


def test_failure_between_commit_and_checkpoint_creates_no_duplicates(
    spark, tmp_path, store
):
    class FailAfterCommitLoad(OrdersLoad):
        def take(self, micro_batch, batch_id):
            super().take(micro_batch, batch_id)
            raise OSError("lost the machine")

    add_rows(tmp_path, ORDER_CHANGES, [make_change(1, order(None))])
    stream_df = stream_table(spark, tmp_path, ORDER_CHANGES)
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        FailAfterCommitLoad(store).drain(stream_df)
    OrdersLoad(Store(spark, store.root)).drain(stream_df)
    assert [row_counts.total() for row_counts in read_store_contents(store)] == [
        0,
        1,
        1,
        1,
    ]
    assert collect_rows(read_runs(store).select("state", "rows_staged")) == [
        ("SUCCEEDED", 1)
    ]


def test_stream_fails_instead_of_reprocessing_when_checkpoint_is_lost(
    spark, empty_dir, store
):
    OrdersLoad(store).take(feed(spark), batch_id=0)
    with pytest.raises(RuntimeError, match="checkpoint of load_orders is lost"):
        OrdersLoad(store).drain(stream_table(spark, empty_dir, ORDER_CHANGES))


def test_recovery_drill_matches_uninterrupted_load(spark, odd_dir, tmp_path, store):
    orders_load_recovery(spark, odd_dir, store_dir=store.root)
    baseline_store = open_store(spark, tmp_path / "undisturbed", odd_dir, MART_TABLES)
    OrdersLoad(baseline_store, as_one_batch, daily=True).catch_up(
        read_table(spark, odd_dir, ORDER_CHANGES)
    )
    assert read_store_contents(store) == read_store_contents(baseline_store)
    (outage,) = task_outages(spark, store.root).collect()
    assert (
        outage.failed_runs,
        "recovery drill" in outage.first_error,
        bool(outage.recovered_at),
    ) == (1, True, True)


def test_load_stages_only_pending_changes_when_timestamps_tie(spark, store):
    first = make_change(1, order(1))
    second = make_change(2, order(1, "COMPLETED"), NEW_HALF)
    assert load_orders(store, feed(spark, first)) == "Load complete"
    assert collect_rows(store.read(ORDERS_STAGING)) == [first]

    load_orders(store, feed(spark, first, second))
    assert collect_rows(store.read(ORDERS_STAGING)) == [second]
    assert ("orders", 0, 1, 0, 1) in collect_rows(load_report(store))

    load_orders(store, feed(spark, first, second))
    assert store.read(ORDERS_STAGING).isEmpty()
    assert collect_rows(store.read(MART_ORDERS)) == [(1, july(1), "COMPLETED", 7)]


def test_reading_pending_changes_does_not_consume_them(spark, tmp_path, store):
    add_rows(
        tmp_path,
        ORDER_CHANGES,
        [make_change(day, order(day), time=july(day)) for day in (14, 15, 16)],
    )
    assert_same_rows(
        pending_changes(spark, tmp_path, july(15)).select("order_id"), [(15,), (16,)]
    )
    for _ in range(2):
        assert pending_changes(spark, tmp_path, store_dir=store.root).count() == 3
    assert store.latest().version == 0
    OrdersLoad(store).drain(stream_table(spark, tmp_path, ORDER_CHANGES))
    assert_same_rows(store.read(MART_ORDERS).select("order_id"), [(14,), (15,), (16,)])
    assert pending_changes(spark, tmp_path, store_dir=store.root).isEmpty()


def test_out_of_order_change_is_loaded_once_across_batch_and_streaming_loads(
    spark, tmp_path, store
):
    def run_batch_load():
        load_orders(store, read_table(spark, tmp_path, ORDER_CHANGES))

    def run_streaming_load():
        OrdersLoad(store).drain(stream_table(spark, tmp_path, ORDER_CHANGES))

    for order_id, run_load in zip(
        (9, 7, 5, 8),
        (run_batch_load, run_batch_load, run_streaming_load, run_batch_load),
    ):
        add_rows(
            tmp_path,
            ORDER_CHANGES,
            [make_change(order_id, order(order_id, email=None), time=july(order_id))],
        )
        assert collect_rows(
            pending_changes(spark, tmp_path, store_dir=store.root).select("order_id")
        ) == [(order_id,)]
        run_load()
    run_streaming_load()
    for table in MART_ORDERS, DEAD_LETTERS:
        assert_same_rows(store.read(table).select("order_id"), [(5,), (7,), (8,), (9,)])


def test_pending_ids_above_broadcast_limit_are_joined(spark, store, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 1)
    changes = [make_change(change_id, order(change_id)) for change_id in range(3)]
    OrdersLoad(store).skip(feed(spark, changes[1]))
    assert_same_rows(OrdersLoad(store).pending(feed(spark, *changes)), changes[::2])


def test_status_corrections_do_not_block_external_change_feed(spark, sample_dir, store):
    raw_status_corrections(spark, sample_dir, store.root)
    orders_scheduled_load(spark, sample_dir, store.root)
    staged = dict(collect_rows(read_runs(store).select("name", "rows_staged")))
    assert staged["load_landed_orders"] > 0 and staged["load_orders"] == len(
        read_rows(sample_dir, ORDER_CHANGES)
    )


def test_merge_and_reject_jobs_are_idempotent(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path / "data",
        order_changes=[make_change(1, order(None, items=[item(), item(qty=0)]))],
    )
    for job in [merge_order_items, reject_order_documents, reject_order_items] * 2:
        job(spark, data_dir, store.root)
    assert (store.read(MART_ORDER_ITEMS).count(), store.read(DEAD_LETTERS).count()) == (
        1,
        2,
    )


def test_unconvertible_update_preimage_rolls_back_daily_batch_and_blocks_the_next(
    spark, tmp_path, store
):
    changes = [
        make_change(4, order(1), REMOVAL, july(10)),
        make_change(1, order(2, email=None), NEW, july(10)),
        make_change(2, order(None), NEW, july(11)),
        make_change(3, order("two"), OLD_HALF, july(11)),
        make_change(5, order(4), NEW, july(12)),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        relayed_changes=changes,
        mart_orders=[(1, july(1), "PENDING", 7)] * 2,
    )
    expected = [
        (july(10).date(), "COMPLETE", 2, 1, 0, 1, "Load complete"),
        (july(11).date(), "FAILED", 2, 1, 0, 1, "FAILED: order_id is no bigint: two"),
        (july(12).date(), "WAITING", 1, 1, 0, 1, None),
    ]
    for _ in range(2):
        assert_same_rows(orders_load_rollback(spark, data_dir, store.root), expected)
    assert collect_rows(store.read(DEAD_LETTERS).select("error_message")) == [
        ("Missing email",)
    ]
    assert read_runs(store).filter("state = 'FAILED'").count() == 2


def test_strict_load_of_relayed_feed_matches_reference_model(spark, sample_dir):
    mart_keys = [
        [tuple(map(row.get, table.keys)) for row in read_rows(sample_dir, table)]
        for table in MART_TABLES
    ]
    changes_by_day = models.group_by(
        read_rows(sample_dir, RELAYED_CHANGES),
        lambda change: change["changed_at"].date(),
    )
    outcome, expected = "COMPLETE", []
    for day, changes in sorted(changes_by_day.items()):
        if outcome != "COMPLETE":
            outcome = "WAITING"
        elif any(
            models.has_unconvertible_order_value(change["raw_data"])
            for change in changes
        ):
            outcome = "FAILED"
        else:
            mart_keys = models.keys_after_batch(mart_keys, changes)
        expected.append((day, outcome, len(changes), *map(len, mart_keys)))
    assert_same_rows(orders_load_rollback(spark, sample_dir).drop("message"), expected)


def test_rule_trial_does_not_modify_live_mart_or_its_offset(spark, odd_dir, tmp_path):
    store = open_store(spark, tmp_path, odd_dir, [MART_ORDERS])
    live_folders = store.latest().folders[MART_ORDERS.name]
    assert orders_rule_trial(
        spark, odd_dir, "order_id", "order_id", store.root
    ).isEmpty()
    assert (store.latest().folders[MART_ORDERS.name], store.latest().positions) == (
        live_folders,
        {},
    )
    assert {
        "mart_orders_trial_old",
        "mart_orders_trial_new",
    } < store.latest().tables.keys()


def test_strict_load_fails_on_unconvertible_item_and_leaves_batch_pending(spark, store):
    changes_df = feed(
        spark,
        make_change(1, order(1)),
        make_change(2, order(2, items=[None, item(qty="two")])),
    )
    with pytest.raises(UnconvertibleValueError, match="qty is no bigint: two"):
        load_orders(store, changes_df, strict=True)
    assert (store.latest().version, OrdersLoad(store).pending(changes_df).count()) == (
        0,
        2,
    )


def test_replay_repairs_moves_and_loads_dead_letters_exactly_once(spark, store):
    unrepairable = order(None)
    invalid_item = item(2, unit_price=-0.005)
    items = [item(None), invalid_item]
    documents = [
        order(1),
        order(2, " pending ", items=items),
        order(3, email=None),
        unrepairable,
        order(4, status=None),
    ]
    changes = [
        make_change(change_id, document) for change_id, document in enumerate(documents)
    ]
    load_orders(store, feed(spark, *changes, make_change(9, unrepairable, REMOVAL)))
    assert store.read(DEAD_LETTERS).filter("rejected_at IS NOT NULL").count() == 4
    loaded_items = collect_rows(store.read(MART_ORDER_ITEMS))

    for _ in range(2):
        replay_rejects(store, store.read(MART_CUSTOMERS))
        load_recovered_orders(store)
    repaired = [
        json.loads(row.raw_data)
        for row in store.read(RECOVERED_ORDERS).orderBy("order_id").collect()
    ]
    assert repaired == [json.loads(order(2, items=items)), json.loads(order(3))]
    remaining = {
        row.error_message: json.loads(row.raw_row)
        for row in store.read(DEAD_LETTERS).collect()
    }
    assert remaining == {
        "Missing order_id": json.loads(unrepairable),
        "Negative unit_price": invalid_item,
    }
    assert_same_rows(
        store.read(MART_ORDERS),
        [(order_id, july(1), "PENDING", 7) for order_id in (1, 2, 3)],
    )
    assert_same_rows(store.read(MART_ORDER_ITEMS), loaded_items)
    assert ("rejected_records", 0, 0, 0, 2) in collect_rows(load_report(store))


def test_strict_validation_stores_raw_json_with_errors_and_preserves_dead_letters(
    spark, tmp_path, store
):
    load_orders(store, feed(spark, make_change(1, order(None))))
    documents = [
        order(1, items=[item(), item(2, qty=None)]),
        order(2, status=None, items=[]),
    ]
    add_rows(
        tmp_path,
        ORDERS_RAW,
        [
            (row_id, document, july(1), None)
            for row_id, document in enumerate(documents)
        ],
    )
    orders_strict_validation(spark, tmp_path, store.root)

    rejected = {
        row.error_message: json.loads(row.raw_row)
        for row in store.read(UNACCEPTED_RECORDS).collect()
    }
    assert rejected == {
        "Invalid quantity": item(2, qty=None),
        "Invalid status value": json.loads(documents[1]),
    }
    assert collect_rows(store.read(DEAD_LETTERS).select("error_message")) == [
        ("Missing order_id",)
    ]


def test_full_refresh_overwrites_marts_in_one_commit_without_modifying_input(
    spark, odd_dir, tmp_path
):
    files_before = sorted(Path(odd_dir).rglob("*"))
    store = open_store(spark, tmp_path / "store", odd_dir, MART_TABLES)
    refreshed_df = orders_full_refresh(spark, odd_dir, store.root)
    assert store.latest().version == 2
    assert_same_rows(refreshed_df, collect_rows(orders_full_refresh(spark, odd_dir)))
    assert sorted(Path(odd_dir).rglob("*")) == files_before
