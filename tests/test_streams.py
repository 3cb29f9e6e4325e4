"""Tests that the streaming monitors return the same results regardless of micro-batch boundaries and restarts."""

from datetime import timedelta

import pytest

from martline.plans.operations import streams
from martline.plans.statements import read_job_sql
from martline.sources.tables import ACCOUNTS_RAW, FILE_EVENTS, ORDER_CHANGES, ORDERS_RAW
from tests import models
from tests.builders import add_rows, july, order, read_rows
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_tables import generate_edge_case_tables


def run_in_three_batches(job, spark, tmp_path, table, rows):
    """Write the rows as three files, restart the job after each one, and return its final result."""
    batch_size = len(rows) // 3
    for batch in (
        rows[:batch_size],
        rows[batch_size : 2 * batch_size],
        rows[2 * batch_size :],
    ):
        add_rows(tmp_path, table, batch)
        result_df = job(spark, str(tmp_path), str(tmp_path / "store"))
    return result_df


def in_load_order(rows):
    return sorted(rows, key=lambda row: (row[2], row[0]))


@pytest.mark.parametrize(
    ("job", "table", "arrange"),
    [
        (streams.stream_reject_rate, ORDERS_RAW, list),
        (streams.stream_revenue_deltas, ORDER_CHANGES, list),
        (streams.stream_file_load_delays, FILE_EVENTS, list),
        (streams.stream_account_changes, ACCOUNTS_RAW, in_load_order),
    ],
    ids=["reject rate", "revenue", "load delays", "status events"],
)
def test_restarts_and_late_rows_do_not_change_the_result(
    spark, tmp_path, small_slices, job, table, arrange
):
    result_df = run_in_three_batches(
        job,
        spark,
        tmp_path,
        table,
        arrange(generate_edge_case_tables(seed=3)[table.name]),
    )
    assert_matches_sql(result_df, read_job_sql(job), tmp_path)


def test_dedupe_matches_brute_force(spark, data_dir):
    expected = models.deduplicate_orders(read_rows(data_dir, ORDERS_RAW))
    assert_same_rows(streams.stream_order_dedupe(spark, data_dir), expected)


def test_dedupe_retains_state_for_dropped_duplicates_for_exactly_24_hours_across_restarts(
    spark, tmp_path
):
    timestamps = [
        july(1),
        july(2),
        july(3),
        july(3, 1),
        july(4, 1) + timedelta(seconds=1),
        july(4, 2),
    ]
    rows = [
        (row_id, order(1), timestamp, None)
        for row_id, timestamp in enumerate(timestamps)
    ]
    result_df = run_in_three_batches(
        streams.stream_order_dedupe, spark, tmp_path, ORDERS_RAW, rows
    )
    assert_same_rows(result_df.select("row_id"), [(0,), (4,)])


def test_dedupe_keeps_row_arriving_weeks_late(spark, tmp_path):
    rows = [
        (1, order(1), july(30), None),
        (2, order(1), july(1), None),
        (3, order(1), july(1, 1), None),
    ]
    result_df = run_in_three_batches(
        streams.stream_order_dedupe, spark, tmp_path, ORDERS_RAW, rows
    )
    assert_same_rows(result_df.select("row_id"), [(1,), (2,)])
