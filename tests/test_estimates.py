"""Test the error bounds of approximate aggregations and model accuracy on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from math import ceil, floor
from statistics import mean

from pyspark.sql import functions as F

from martline.plans.history.risk import account_closure_risk
from martline.plans.operations import estimates
from martline.plans.operations.runs import run_duration_model
from martline.plans.rejects.volume import (
    REJECT_ALERTS,
    reject_volume_alerts,
    reject_volume_forecast,
)
from martline.sources.tables import (
    ACCOUNT_VERSIONS,
    ACCOUNTS_RAW,
    ORDER_CHANGES,
    ORDERS_RAW,
    REJECTED_RECORDS,
    TASK_RUNS,
)
from tests import models
from tests.builders import add_rows, july, read_rows, write_tables
from tests.compare import assert_same_rows, collect_rows

FORECAST_START = july(3)
CUT_OFF = datetime(2026, 6, 1)


def loaded_orders(data_dir: str) -> list[tuple]:
    return [
        (row["load_time"], *models.read_order(row["raw_data"])[0])
        for row in read_rows(data_dir, ORDERS_RAW)
    ]


def test_approx_distinct_counts_are_within_tolerance_and_match_stored_sketches(
    spark, any_size_dir, store
):
    orders = loaded_orders(any_size_dir)
    orders_by_day = {
        **models.group_by(orders, lambda order: order[0].date()),
        None: orders,
    }
    actual = {
        row.load_date: row
        for row in estimates.approx_distinct_keys(
            spark, any_size_dir, store.root
        ).collect()
    }
    assert actual.keys() == orders_by_day.keys()
    for day, rows in orders_by_day.items():
        assert actual[day].documents == len(rows)
        for estimate, column in (
            (actual[day].distinct_orders, 1),
            (actual[day].distinct_customers, 4),
        ):
            exact = len({row[column] for row in rows} - {None})
            assert abs(estimate - exact) <= 0.05 * exact
    stored_df = store.read(estimates.DAILY_KEY_SKETCHES).select(
        F.hll_sketch_estimate(F.hll_union_agg("orders"))
    )
    assert (
        abs(stored_df.first()[0] - actual[None].distinct_orders)
        <= 0.01 * actual[None].distinct_orders
    )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, any_size_dir):
    by_day = models.group_by(
        [order for order in loaded_orders(any_size_dir) if order[2]],
        lambda row: row[0].date(),
    )
    actual = {
        row.load_date: row
        for row in estimates.approx_arrival_lag(spark, any_size_dir).collect()
    }
    assert actual.keys() == by_day.keys()
    for day, row in actual.items():
        lags = sorted((order[0] - order[2]).total_seconds() for order in by_day[day])
        assert (row.documents, row.max_lag) == (len(lags), lags[-1])
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            allowed = lags[
                max(0, floor((quantile - 0.005) * len(lags)) - 1) : ceil(
                    (quantile + 0.005) * len(lags)
                )
                + 1
            ]
            assert allowed[0] <= estimate <= allowed[-1]


def test_hot_keys_include_frequent_keys_and_exclude_rare_keys(spark, any_size_dir):
    ids_by_feed = {
        "orders": [
            models.read_order(row["raw_data"])[1][0]
            for row in read_rows(any_size_dir, ORDER_CHANGES)
        ],
        "accounts": [
            models.read_snapshot(row["raw_data"])[0]
            for row in read_rows(any_size_dir, ACCOUNTS_RAW)
        ],
    }
    hot_keys = models.group_by(
        estimates.approx_hot_keys(spark, any_size_dir).collect(), lambda row: row.feed
    )
    for feed, ids in ids_by_feed.items():
        counts = Counter(key for key in ids if key is not None)
        total = counts.total()
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= {
            row.id for row in hot_keys[feed]
        }
        for row in hot_keys[feed]:
            assert row.feed_rows == total and counts[row.id] >= 0.005 * total
            assert abs(row.estimated_rows - counts[row.id]) <= 0.005 * total


def hourly_rejects(data_dir: str) -> Counter:
    timestamps = (row["rejected_at"] for row in read_rows(data_dir, REJECTED_RECORDS))
    return Counter(ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps)


def test_forecast_covers_every_hour_without_data_leakage(spark, data_dir, tmp_path):
    counts = hourly_rejects(data_dir)
    hours = [FORECAST_START + timedelta(hours=hour) for hour in range(168)]
    rejected_rows = read_rows(data_dir, REJECTED_RECORDS)
    training_rows = [
        tuple(row.values())
        for row in rejected_rows
        if row["rejected_at"] < FORECAST_START
    ]
    reference_df = reject_volume_forecast(
        spark, write_tables(tmp_path, rejected_records=training_rows)
    )
    expected = dict(collect_rows(reference_df.select("hour_start", "expected")))
    assert min(expected.values()) >= 0
    assert_same_rows(
        reject_volume_forecast(spark, data_dir),
        [(hour, counts[hour], expected[hour]) for hour in hours],
    )


def test_forecast_outperforms_hourly_mean_on_held_out_week(spark, large_dir):
    counts = hourly_rejects(large_dir)
    hourly_mean = mean(
        counts[FORECAST_START - timedelta(hours=lag)] for lag in range(1, 21 * 24 + 1)
    )
    forecast_rows = reject_volume_forecast(spark, large_dir).collect()
    mean_absolute_error = mean(abs(row.actual - row.expected) for row in forecast_rows)
    assert mean_absolute_error <= 0.8 * mean(
        abs(row.actual - hourly_mean) for row in forecast_rows
    )


def test_duration_model_has_no_fit_for_constant_size_and_zero_slope_for_constant_duration(
    spark, tmp_path
):
    def make_run(name, seconds, row_count):
        return (
            0,
            "site",
            name,
            "SUCCEEDED",
            None,
            july(1),
            july(1) + timedelta(seconds=seconds),
            row_count,
        )

    # The mean of 49 equal values is not exact when Spark merges partial aggregates.
    for file_index in range(3):
        add_rows(
            tmp_path,
            TASK_RUNS,
            [make_run("equal sizes", file_index + step, 1) for step in range(49)],
        )
        add_rows(
            tmp_path,
            TASK_RUNS,
            [make_run("equal times", 1, file_index * step) for step in range(49)],
        )
    expected = [
        ("equal sizes", 147, None, None, None),
        ("equal times", 147, 1.0, 0.0, None),
    ]
    assert_same_rows(run_duration_model(spark, tmp_path), expected)


def test_alerting_hours_are_written_to_alerts_table(spark, odd_dir, store):
    alerts = collect_rows(
        reject_volume_alerts(spark, odd_dir, store_dir=store.root).filter("alert")
    )
    assert alerts
    assert_same_rows(store.read(REJECT_ALERTS), alerts)


def test_closure_risk_scores_every_account_open_at_cutoff(spark, data_dir):
    valid_versions = [
        row
        for row in read_rows(data_dir, ACCOUNT_VERSIONS)
        if row["account_id"] and row["valid_from"]
    ]
    expected = []
    for account_id, versions in models.group_by(
        valid_versions, lambda row: row["account_id"]
    ).items():
        prior_statuses = {
            row["status"] for row in versions if row["valid_from"] < CUT_OFF
        }
        if prior_statuses and "CLOSED" not in prior_statuses:
            expected.append(
                (
                    account_id,
                    account_id % 5 == 0,
                    any(row["status"] == "CLOSED" for row in versions),
                    True,
                )
            )
    scores_df = account_closure_risk(spark, data_dir)
    assert_same_rows(
        scores_df.withColumn("risk", F.col("risk").between(0, 1)), expected
    )


def test_closure_risk_meets_held_out_auc_threshold_without_data_leakage(
    spark, large_dir, tmp_path
):
    scores_df = account_closure_risk(spark, large_dir)
    held_out = models.group_by(
        scores_df.filter("held_out").collect(), lambda row: row.closed_later
    )
    open_scores = sorted(row.risk for row in held_out[False])
    ranks = (
        (bisect_left(open_scores, row.risk) + bisect_right(open_scores, row.risk)) / 2
        for row in held_out[True]
    )
    assert mean(ranks) / len(open_scores) >= 0.75

    versions = [
        row
        for row in read_rows(large_dir, ACCOUNT_VERSIONS)
        if row["account_id"] and row["valid_from"]
    ]
    visible_versions = [
        row for row in versions if row["account_id"] % 5 or row["valid_from"] < CUT_OFF
    ]
    masked_versions = [
        tuple((row | {"valid_to": None, "is_current": False}).values())
        for row in visible_versions
    ]
    rescored_df = account_closure_risk(
        spark, write_tables(tmp_path, account_versions=masked_versions)
    )
    assert_same_rows(
        rescored_df.select("account_id", "risk"),
        collect_rows(scores_df.select("account_id", "risk")),
    )
