"""Test merge semantics with explicit cases and against a row-by-row reference implementation."""

from random import Random

import pytest
from pyspark.errors import PySparkException

from martline.operators.merge import (
    apply_edits,
    batch_edits,
    insert_only_edits,
    sequential_edits,
    upsert_edits,
)
from martline.sources import store as store_module
from martline.sources.tables import Table
from tests.builders import NEW, NEW_HALF, OLD_HALF, REMOVAL, make_df
from tests.compare import assert_same_rows
from tests.models import apply_change

TABLE = Table("things", {"key": "bigint", "value": "string"}, keys=("key",))
CHANGES_SCHEMA = (
    f"{TABLE.schema}, metadata_action string, metadata_isupdate boolean, step bigint"
)
CHANGE_KINDS = [NEW, NEW_HALF, REMOVAL, OLD_HALF]


def make_changes_df(spark, changes):
    return make_df(
        spark, [(*change, step) for step, change in enumerate(changes)], CHANGES_SCHEMA
    )


def run_merge(spark, rows, changes, **options):
    target_df = make_df(spark, rows, TABLE.schema)
    edits_df = batch_edits(
        target_df, make_changes_df(spark, changes), TABLE.keys, ["step"], **options
    )
    return apply_edits(target_df, edits_df, TABLE.keys)


def test_each_change_type_on_matched_and_unmatched_keys(spark):
    rows = [(key, "old") for key in range(4)] * 2
    changes = [(key, "new", *kind) for key, kind in enumerate(CHANGE_KINDS * 2)]
    expected = [(0, "old"), (1, "new"), (3, "old")] * 2 + [(4, "new"), (5, "new")]
    assert_same_rows(run_merge(spark, rows, changes), expected)


def test_null_keys_never_match_and_duplicate_inserts_are_preserved(spark):
    changes = [
        (None, "a", *REMOVAL),
        (None, "b", *NEW_HALF),
        (1, "c", *NEW),
        (1, "c", *NEW),
        (1, "c", *REMOVAL),
    ]
    assert_same_rows(
        run_merge(spark, [(None, "a")], changes),
        [(None, "a"), (None, "b"), (1, "c"), (1, "c")],
    )


def test_conflicts_use_last_write_wins_or_raise_in_error_mode(spark):
    rows = [(1, "old"), (2, "old")]
    changes = [
        (1, "x", *REMOVAL),
        (1, None, *NEW_HALF),
        (2, "x", *NEW_HALF),
        (2, "x", *REMOVAL),
        (2, "y", *NEW),
    ]
    assert_same_rows(run_merge(spark, rows, changes), [(1, None)])
    assert_same_rows(
        run_merge(spark, rows, changes[1:3], on_conflict="error"), [(1, None), (2, "x")]
    )
    with pytest.raises(PySparkException, match="Several changes alter"):
        run_merge(spark, rows, changes, on_conflict="error").collect()


@pytest.mark.parametrize("batch_size", [300, 43])
def test_sequential_merge_is_independent_of_batch_size_and_bundling(
    spark, store, monkeypatch, batch_size
):
    monkeypatch.setattr(store_module, "BATCHES_PER_BUNDLE", 3)
    rng = Random(7)

    def sample_key():
        return rng.choice([None, 0, *rng.sample(range(60), 4)])

    rows = [(sample_key(), "old") for _ in range(40)]
    changes = [
        (sample_key(), rng.choice([None, f"v{step}"]), *rng.choice(CHANGE_KINDS))
        for step in range(300)
    ]
    store.publish(TABLE, make_df(spark, rows, TABLE.schema))
    for start in range(0, len(changes), batch_size):
        batch_df = make_changes_df(spark, changes[start : start + batch_size])
        with store.transaction() as transaction:
            transaction.merge(
                TABLE,
                sequential_edits(store.read(TABLE), batch_df, TABLE.keys, ["step"]),
            )

    for change in changes:
        apply_change(rows, 1, change[:2], *change[2:])
    assert_same_rows(store.read(TABLE), rows)
    assert len(store.latest().folders[TABLE.name]) <= 4


def test_insert_only_keeps_all_rows_from_first_batch_per_new_key(spark):
    target_df = make_df(spark, [(1, "old"), (None, "old")], TABLE.schema)
    rows = [
        (1, "a", 1),
        (2, "b", 2),
        (2, "b", 2),
        (2, "c", 3),
        (3, "d", 3),
        (None, "e", 1),
        (None, "e", 2),
    ]
    edits_df = insert_only_edits(
        target_df,
        make_df(spark, rows, f"{TABLE.schema}, batch bigint"),
        TABLE.keys,
        "batch",
    )
    assert_same_rows(
        edits_df.select(*TABLE.columns),
        [(2, "b"), (2, "b"), (3, "d"), (None, "e"), (None, "e")],
    )


def test_upsert_updates_all_matching_rows_and_is_idempotent(spark):
    target_df = make_df(spark, [(1, "a"), (1, "b"), (2, "c")], TABLE.schema)
    source_df = make_df(spark, [(1, None), (3, "d")], TABLE.schema)
    for _ in range(2):
        target_df = apply_edits(
            target_df, upsert_edits(target_df, source_df, TABLE.keys), TABLE.keys
        )
        assert_same_rows(target_df, [(1, None), (1, None), (2, "c"), (3, "d")])
