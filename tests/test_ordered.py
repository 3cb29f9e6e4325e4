"""Tests that ordered operators return the same results however groups are sliced, and that skewed keys are split."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from martline.functions.logic import nulls_last
from martline.operators.keyed import lookup_join
from martline.operators.ordered import (
    collapse_runs,
    lead_monotonic,
    lag_monotonic,
    max_before,
    min_after,
    sum_after,
    sum_before,
    with_global_rank,
    with_running_aggregates,
)
from martline.operators.slices import Ordering, sampled_ordering
from tests.builders import make_df, july
from tests.compare import assert_same_rows, explain_plan
from tests.models import group_by

SCHEMA = "key string, time timestamp_ntz, value bigint"

ORDERINGS = {
    "whole": lambda df: Ordering(["key"], ["time"]),
    "sampled": lambda df: sampled_ordering(df, ["key"], ["time"]),
}


@pytest.fixture
def rows():
    """Return time-ordered rows with two hot keys (one null) and runs of equal values that vary widely in length."""
    rng, value, records = Random(3), None, []
    for step in range(900):
        if rng.random() < (0.5 if step < 450 else 0.01):
            value = rng.choice([None, 1, 2, -3])
        key = rng.choice(["hot", None, f"cold{rng.randrange(40)}"])
        records.append(
            (key, july(1) + step * timedelta(minutes=2, microseconds=1), value)
        )
    return records


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE coalescing disabled, so small shuffle partitions stay separate as large ones would."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


def largest_task_share(df, computed_col: str) -> float:
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col(computed_col) >= 0))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("cut", ORDERINGS)
def test_running_aggregates_match_brute_force(spark, small_slices, rows, cut):
    expected = []
    for group in group_by(rows, lambda row: row[0]).values():
        for index, row in enumerate(group):
            before = [other[2] for other in group[:index] if other[2] is not None]
            after = [other[2] for other in group[index + 1 :] if other[2] is not None]
            expected.append(
                (
                    *row,
                    sum(before),
                    sum(after),
                    max(before, default=None),
                    min(after, default=None),
                )
            )
    df = make_df(spark, rows, SCHEMA)
    aggregates = {
        agg_fn.__name__: agg_fn("value")
        for agg_fn in (sum_before, sum_after, max_before, min_after)
    }
    assert_same_rows(
        with_running_aggregates(df, ORDERINGS[cut](df), **aggregates), expected
    )


@pytest.mark.parametrize("cut", ORDERINGS)
def test_lag_and_lead_cross_slice_boundaries(spark, small_slices, rows, cut):
    expected = []
    for group in group_by(rows, lambda row: row[0]).values():
        timestamps = [None, *(row[1] for row in group), None]
        expected += [
            (*row, timestamps[index], timestamps[index + 2])
            for index, row in enumerate(group)
        ]
    df = make_df(spark, rows, SCHEMA)
    result_df = with_running_aggregates(
        df,
        ORDERINGS[cut](df),
        previous=lag_monotonic("time"),
        next=lead_monotonic("time"),
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("cut", ORDERINGS)
def test_runs_collapse_across_slice_boundaries(spark, small_slices, rows, cut):
    expected = []
    for group in group_by(rows, lambda row: row[0]).values():
        run_starts = [next(run) for _, run in groupby(group, lambda row: row[2])]
        expected += [
            (*row, next_row and next_row[1])
            for row, next_row in zip(run_starts, [*run_starts[1:], None])
        ]
    df = make_df(spark, rows, SCHEMA)
    collapsed_df = collapse_runs(df, ORDERINGS[cut](df), ["value"], carry=["time"])
    assert_same_rows(
        collapsed_df.selectExpr("key", "time", "value", "next.time AS next_time"),
        expected,
    )


def test_global_rank_is_equal_for_ties_and_orders_nulls_last(spark, small_slices):
    rng = Random(4)
    values = [rng.choice([None, 50, rng.randrange(100)]) for _ in range(900)]
    non_null_values = [value for value in values if value is not None]
    expected = [
        (value, 1 + sum(value is None or other < value for other in non_null_values))
        for value in values
    ]
    df = make_df(spark, [(value,) for value in values], "value bigint")
    assert_same_rows(with_global_rank(df, nulls_last("value")), expected)


def test_hot_key_is_split_across_tasks(uncoalesced, small_slices):
    skewed_df = uncoalesced.range(40_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    totals_df = with_running_aggregates(
        skewed_df, sampled_ordering(skewed_df, ["key"], ["id"]), total=sum_before("id")
    )
    assert largest_task_share(totals_df, "total") < 0.25
    assert (
        largest_task_share(with_global_rank(skewed_df, F.struct("key")), "position")
        < 0.25
    )


def test_tables_without_hot_keys_use_unsliced_window(spark, small_slices):
    assert (
        sampled_ordering(
            spark.range(5000).selectExpr("id DIV 3 AS key", "id"), ["key"], ["id"]
        ).cuts
        is None
    )


def test_lookup_join_between_same_key_aggregations_allows_skew_optimization(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )
    lookup_df = skewed_df.groupBy("key").agg(F.max("id").alias("last"))
    totals_df = (
        lookup_join(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("last") - F.col("id")))
    )
    assert len(totals_df.collect()) == 10_000
    assert "skew=true" in explain_plan(totals_df)
