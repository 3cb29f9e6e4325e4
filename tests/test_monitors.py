"""Test the data loss and delay monitoring reports against hand-computed results."""

from martline.operators.merge import INSERT, is_edit
from martline.plans.changes.hazards import ignored_order_changes
from martline.plans.changes.trails import change_feed_audit
from martline.plans.operations.runs import missed_task_runs
from martline.plans.operations.streams import stream_file_load_delays
from martline.sources.tables import FILE_EVENTS
from martline.streaming.load_delays import LOAD_DELAYS
from tests.builders import (
    NEW,
    NEW_HALF,
    OLD_HALF,
    REMOVAL,
    add_rows,
    july,
    order,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows


def at_minute(minute):
    return july(10, minute / 60)


def test_load_delay_verdict_is_stored_when_resolved_and_updated_only_by_late_events(
    spark, tmp_path, store
):
    def process_events(*events):
        add_rows(
            tmp_path,
            FILE_EVENTS,
            [(*event[:3], at_minute(event[3]), None) for event in events],
        )
        report_df = stream_file_load_delays(spark, tmp_path, store.root)
        return [
            dict(collect_rows(df.select("event_id", "verdict")))
            for df in (report_df, store.read(LOAD_DELAYS))
        ]

    created_events = (1, "orders_a.json", "CREATED", 0), (
        2,
        "orders_b.json",
        "CREATED",
        0,
    )
    assert process_events(*created_events) == [{1: "overdue", 2: "overdue"}, {}]
    boundary_events = (3, "orders_a.json", "LOADED", 0.5), (
        4,
        "notes.txt",
        "NOTIFIED",
        10,
    )
    assert process_events(*boundary_events) == [
        {1: "on_time", 2: "overdue"},
        {1: "on_time"},
    ]
    past_boundary_events = (5, "orders_a.json", "LOADED", 10), (
        6,
        "notes.txt",
        "NOTIFIED",
        11,
    )
    assert process_events(*past_boundary_events) == [{1: "on_time", 2: "overdue"}] * 2
    assert store.journal(LOAD_DELAYS).filter(is_edit(INSERT)).count() == 2
    assert (
        process_events((7, "orders_b.json", "LOADED", 5))
        == [{1: "on_time", 2: "slow"}] * 2
    )


def test_audit_detects_missing_update_postimage_at_end_of_feed(spark, tmp_path):
    events = [
        (NEW, order(1)),
        (OLD_HALF, order(1)),
        (NEW_HALF, order(2)),
        (OLD_HALF, order(2)),
    ]
    changes = [
        (change_id, 1, july(10), *kind, payload)
        for change_id, (kind, payload) in enumerate(events)
    ]
    audit_df = change_feed_audit(spark, write_tables(tmp_path, order_changes=changes))
    assert_same_rows(
        audit_df.drop("change_date"), [("consistent", 3, 0), ("lost_new_half", 1, 3)]
    )


def test_reports_reason_for_every_change_neither_applied_nor_dead_lettered(
    spark, tmp_path
):
    cases = [
        (REMOVAL, order(1), "superseded"),
        (NEW_HALF, order(1), None),
        (NEW_HALF, order(1, "pending"), None),
        (REMOVAL, order(None), "no_order_id"),
        (NEW, order(None), None),
        (NEW, order(2), "resent"),
        (NEW, order(2, email=None), None),
        (REMOVAL, order(2, "pending"), "invalid_removal"),
        (REMOVAL, order(3), "not_in_mart"),
        (NEW, order(4, None), "no_status"),
        (NEW_HALF, order(5), None),
        (NEW_HALF, order(5), None),
    ]
    changes = [
        (change_id, change_id, july(10), *kind, payload)
        for change_id, (kind, payload, _) in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path,
        order_changes=changes,
        mart_orders=[(key, None, None, 7) for key in (1, 2)],
    )
    expected = [
        (change_id, reason) for change_id, (_, _, reason) in enumerate(cases) if reason
    ]
    assert_same_rows(ignored_order_changes(spark, data_dir).drop("order_id"), expected)


def test_suspended_load_has_open_ended_gap(spark, tmp_path):
    schedule = [
        ("orders", 0),
        ("orders", 1),
        ("accounts", 0),
        ("accounts", 3),
        ("accounts", 4),
    ]
    runs = [
        (i, "eu", name, "SUCCEEDED", None, at_minute(mins), None, None)
        for i, (name, mins) in enumerate(schedule)
    ]
    gaps_df = missed_task_runs(spark, write_tables(tmp_path, task_runs=runs)).drop(
        "deployment"
    )
    assert_same_rows(
        gaps_df,
        [
            ("accounts", at_minute(1), at_minute(3), 2),
            ("orders", at_minute(2), None, 3),
        ],
    )
