"""Test interval joins, graph traversals and change feeds against brute-force results."""

from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

from martline.operators.changes import (
    METADATA,
    collapse_changes,
    replay_changes,
    table_changes,
)
from martline.operators.graph import find_chain_ends, component_roots
from martline.operators.intervals import as_of_join
from martline.operators.shapes import extract_json_shape, explode_typed_paths
from tests import models
from tests.builders import NEW, NEW_HALF, OLD_HALF, REMOVAL, make_df
from tests.compare import assert_same_rows, collect_rows


def test_as_of_join_matches_intervals_of_any_length_before_and_after_epoch(spark):
    rng = Random(5)

    def duration():
        return timedelta(microseconds=int(10 ** rng.uniform(0, 15)))

    starts = [
        datetime(1970, 1, 1) + rng.choice([-1, 1]) * duration() for _ in range(150)
    ]
    ends = [
        rng.choice(
            [None, start, start - duration(), start + duration(), start + duration()]
        )
        for start in starts
    ]
    intervals = [
        (rng.choice([1, 2 if end else 1, None]), start, end)
        for start, end in zip(starts, ends)
    ]
    boundaries = [ts for interval in intervals for ts in interval[1:] if ts]
    timestamps = [
        None,
        *boundaries,
        *(ts - timedelta(microseconds=1) for ts in boundaries),
    ]
    points = [(rng.choice([1, 2, 3, None]), ts) for ts in timestamps] * 2

    expected = []
    for key, ts in points:
        candidates = [
            (start, end)
            for interval_key, start, end in intervals
            if key and ts and key == interval_key
        ]
        matches = [
            (start, end)
            for start, end in candidates
            if start <= ts and (end is None or ts < end)
        ]
        expected += [(key, ts, *interval) for interval in matches or [(None, None)]]
    joined_df = as_of_join(
        make_df(spark, points, "key bigint, time timestamp_ntz"),
        make_df(
            spark,
            intervals,
            "key bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
        ),
        ["key"],
        "time",
    )
    assert_same_rows(joined_df, expected)


def test_find_chain_ends_resolves_terminal_nodes_and_detects_cycles(spark):
    chain = list(pairwise(range(70)))
    cycle = [(100, 101), (101, 102), (102, 100)]
    into_cycle = [(98, 99), (99, 100)]
    ends_df = find_chain_ends(
        make_df(spark, chain + cycle + into_cycle, "node bigint, successor bigint")
    )
    expected = [(node, 69, 69 - node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycle + into_cycle
    ]
    assert_same_rows(ends_df, expected)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(6)
    path = list(pairwise(rng.sample(range(200), 200)))
    star = [(399, node) for node in range(300, 400)]
    random_edges = [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)
    ]
    components = {node: {node} for edge in path + star + random_edges for node in edge}
    for src, dst in path + star + random_edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    roots_df = component_roots(
        make_df(spark, path + star + random_edges + path, "node bigint, other bigint")
    )
    assert_same_rows(
        roots_df,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_explode_typed_paths_traverses_deeply_nested_json(spark):
    nested_json = (
        '{"a": [' * 8
        + '-1.5e3, "x", null, true, {}, ": ", ":1", {"b.c": [], "": 7, "a\\": 2": 3}'
        + "]}" * 8
    )
    shapes_df = make_df(spark, [(nested_json,)], "text string").select(
        extract_json_shape("text").alias("shape")
    )
    assert_same_rows(
        explode_typed_paths(shapes_df, "shape"),
        models.walk_json(models.parse(nested_json)),
    )


def test_table_changes_replay_to_new_snapshot_and_are_already_collapsed(spark):
    old_df = make_df(
        spark,
        [(1, "same"), (2, None), (3, "gone"), (4, None)],
        "key bigint, value string",
    )
    new_df = make_df(
        spark,
        [(1, "same"), (2, "filled"), (4, None), (5, None)],
        "key bigint, value string",
    )
    expected = [
        (2, *OLD_HALF, None),
        (2, *NEW_HALF, "filled"),
        (3, *REMOVAL, "gone"),
        (5, *NEW, None),
    ]
    changes_df = table_changes(old_df, new_df, ["key"])
    assert_same_rows(changes_df, expected)

    feed_df = changes_df.selectExpr(
        "*", "2 * key + int(metadata_action = 'INSERT') AS step"
    )
    assert_same_rows(
        replay_changes(old_df, feed_df, ["key"], "step").drop("step"),
        collect_rows(new_df),
    )
    assert_same_rows(
        collapse_changes(feed_df, ["key"], "step", ["value"]).select(
            "key", *METADATA, "value"
        ),
        expected,
    )
