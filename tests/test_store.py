"""Tests for the store: atomic commits, snapshot isolation for readers and no writes outside the store."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from martline.operators.merge import (
    DELETE,
    EDIT,
    INSERT,
    MATCHED_ROWS,
    UPDATE,
    as_edits,
    batch_edits,
    as_replace_edits,
    sequential_edits,
)
from martline.plans.operations.runs import recent_task_runs
from martline.sources import runlog, scratch
from martline.sources.inputs import open_store, read_table
from martline.sources.runlog import logged_run, read_runs
from martline.sources.store import Store, retry_on_write_conflict
from martline.sources.tables import MART_ORDERS, Table
from martline.sources.upkeep import (
    compact,
    tables_with_edits,
    compact_edits,
    compact_large_edits,
    unused_folders,
)
from tests.builders import NEW, REMOVAL, make_df, july, read_rows
from tests.compare import assert_same_rows, explain_plan, collect_rows

LEFT = Table("lefts", {"key": "bigint", "value": "string"}, keys=("key",))
RIGHT = LEFT._replace(name="rights")


def things(spark, *rows):
    return make_df(spark, rows, LEFT.schema)


def test_failed_transaction_leaves_tables_and_offsets_unchanged(spark, store):
    store.publish(LEFT, things(spark, (1, "a")))
    with pytest.raises(KeyError), store.transaction() as transaction:
        transaction.replace(LEFT, things(spark, (2, "b")))
        transaction.append(RIGHT, things(spark, (3, "c")))
        transaction.positions["reader"] = 5
        assert collect_rows(Store(spark, store.root).read(LEFT)) == [(1, "a")]
        raise KeyError
    for reader in (store, Store(spark, store.root)):
        assert (collect_rows(reader.read(LEFT)), collect_rows(reader.read(RIGHT))) == (
            [(1, "a")],
            [],
        )
        assert reader.latest().positions == {}


def test_task_retries_do_not_duplicate_rows_or_inflate_row_count(spark, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    df = spark.range(100_000, numPartitions=2).selectExpr("id AS key", "'a' AS value")
    with store.transaction() as transaction:
        written = transaction.append(
            LEFT, df.mapInArrow(fail_on_first_attempt, df.schema)
        )
    assert (
        written.count
        == store.read(LEFT).count()
        == store.read(LEFT).distinct().count()
        == 100_000
    )


def test_reader_snapshot_is_isolated_from_later_commits(spark, store):
    snapshot_df = store.publish(LEFT, things(spark, (1, "a"), (None, "b"), (2, "c")))
    with store.transaction() as transaction:
        transaction.merge(LEFT, as_replace_edits(things(spark, (1, "x"), (None, "y"))))
    assert_same_rows(snapshot_df, [(1, "a"), (None, "b"), (2, "c")])
    assert_same_rows(store.read(LEFT), [(1, "x"), (None, "y"), (2, "c")])


def test_second_concurrent_commit_fails_with_write_conflict(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as transaction:
        transaction.positions["writer"] = "slower"
        with Store(spark, store.root).transaction() as concurrent_transaction:
            concurrent_transaction.positions["writer"] = "faster"
    assert store.latest().positions == {"writer": "faster"}


def test_write_conflict_is_retried_from_latest_snapshot(spark, store):
    def increment_count():
        with store.transaction() as transaction:
            if not transaction.positions:
                with Store(spark, store.root).transaction() as concurrent_transaction:
                    concurrent_transaction.positions["count"] = 1
            transaction.positions["count"] = transaction.positions.get("count", 0) + 1

    retry_on_write_conflict(increment_count)
    assert store.latest().positions == {"count": 2}


def test_writer_expires_only_its_own_superseded_staging_folders(spark, store):
    paths = []
    for writer in Store(spark, store.root), *[store] * 4:
        with writer.transaction() as transaction:
            paths.append(transaction.stage(LEFT, things(spark, (len(paths), "a"))).path)
    assert [store.files.exists(path) for path in paths] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert collect_rows(store.read(LEFT)) == [(4, "a")]


def test_non_key_filters_are_pushed_down_after_update(spark, store):
    store.publish(
        MART_ORDERS,
        make_df(
            spark,
            [(key, july(1), "PENDING", 7) for key in (1, 1, 2)],
            MART_ORDERS.schema,
        ),
    )
    with store.transaction() as transaction:
        transaction.merge(
            MART_ORDERS,
            as_edits(
                make_df(spark, [(1, july(2), "DONE", 7)], MART_ORDERS.schema), UPDATE
            ),
        )
    for status, expected_keys in ("DONE", [1, 1]), ("PENDING", [2]):
        df = store.read(MART_ORDERS).filter(
            f"status = '{status}' AND order_date > timestamp_ntz'2026-06-01'"
        )
        assert [row.order_id for row in df.collect()] == expected_keys
        assert f"EqualTo(status,{status})" in explain_plan(
            df
        ) and "GreaterThan(order_date," in explain_plan(df)


@pytest.mark.parametrize(("count", "is_broadcast"), [(10, True), (150_000, False)])
def test_edit_broadcast_depends_on_row_count_not_compressed_size(
    spark, store, count, is_broadcast
):
    store.publish(LEFT, things(spark, (-1, "old"), (1, "old")))
    with store.transaction() as transaction:
        transaction.merge(
            LEFT,
            as_edits(
                spark.range(count).selectExpr("id AS key", "'new' AS value"), UPDATE
            ),
        )
    assert ("Broadcast" in explain_plan(store.read(LEFT))) == is_broadcast
    assert_same_rows(store.read(LEFT), [(-1, "old"), (1, "new")])


@pytest.mark.parametrize("decide", [batch_edits, sequential_edits])
def test_merge_does_not_broadcast_target_or_deleted_keys(spark, store, decide):
    target_df = store.publish(LEFT, things(spark, (1, "a"), (1, "a")))
    schema = (
        f"{LEFT.schema}, step int, metadata_action string, metadata_isupdate boolean"
    )
    changes_df = scratch.materialize(
        make_df(spark, [(1, "a", 1, *REMOVAL), (2, "b", 2, *NEW)], schema)
    ).rows
    edits_df = decide(target_df, changes_df, LEFT.keys, ["step"])
    assert "Broadcast" not in explain_plan(edits_df)
    assert_same_rows(
        edits_df.select("key", EDIT, MATCHED_ROWS), [(1, DELETE, 2), (2, INSERT, None)]
    )


def test_key_filter_skips_gap_between_distant_keys(spark, store):
    store.publish(LEFT, things(spark, (1, "a"), (40_000_000, "b"), (90_000_000, "c")))
    batch = scratch.materialize(
        things(spark, (1, "x"), (None, "x"), (90_000_000, "x")),
        **scratch.key_range_metrics("key"),
    )
    df = store.read(LEFT, among=batch.key_filter("key"))
    assert_same_rows(df, [(1, "a"), (90_000_000, "c")])
    assert "LessThanOrEqual(key,1)" in explain_plan(
        df
    ) and "GreaterThanOrEqual(key,90000000)" in explain_plan(df)


def test_recent_task_runs_prunes_run_log_by_date(spark, store, monkeypatch):
    for run_time in july(1), july(2, 23.5), july(3, 1):
        monkeypatch.setattr(
            runlog,
            "datetime",
            SimpleNamespace(now=lambda _, run_time=run_time: run_time),
        )
        with logged_run(store, "load"):
            pass
    report_df = recent_task_runs(spark, store.root)
    assert_same_rows(
        report_df.select("position", "scheduled_time"),
        [(1, july(3, 1)), (2, july(2, 23.5))],
    )
    assert {path.split("/")[-2] for path in report_df.inputFiles()} == {
        "2026-07-02",
        "2026-07-03",
    }


def test_finds_latest_version_among_many_commits(spark, store):
    for version in range(1, 20):
        with store.transaction():
            pass
        assert Store(spark, store.root).latest().version == version


def test_bundling_rewrites_only_small_batches_and_preserves_versions(
    spark, store, monkeypatch
):
    monkeypatch.setattr("martline.sources.store.BATCHES_PER_BUNDLE", 2)
    monkeypatch.setattr("martline.sources.store.SMALL_BATCH_ROWS", 2)
    batches = [[(1, "a")], [(2, "b"), (2, "b")], [(3, "c")]]
    paths = []
    for batch in batches:
        with store.transaction() as transaction:
            paths.append(transaction.append(LEFT, things(spark, *batch)).path)
    assert unused_folders(store) == [paths[0], paths[2]]
    assert {
        version: collect_rows(df) for version, df in store.appends(LEFT, since=2)
    } == {2: batches[1], 3: batches[2]}


def test_compaction_preserves_rows_and_removes_merge_on_read_join(spark, store):
    store.publish(LEFT, things(spark, (3, "c"), (1, "a"), (2, "b"), (1, "a")))
    with store.transaction() as transaction:
        transaction.merge(LEFT, as_edits(things(spark, (2, None)), DELETE))
    old_folders = sorted(folder.path for folder in store.latest().folders[LEFT.name])
    assert (tables_with_edits(store), unused_folders(store)) == ([LEFT], [])

    compact(store, LEFT)
    assert collect_rows(store.read(LEFT)) == [(1, "a"), (1, "a"), (3, "c")]
    assert "Join" not in explain_plan(store.read(LEFT))
    assert (tables_with_edits(store), unused_folders(store)) == ([], old_folders)


def test_compact_edits_rewrites_only_affected_files(spark, tmp_path):
    store = Store(spark, tmp_path / "a 100% odd+näme")
    store.publish(
        LEFT, spark.range(8, numPartitions=4).selectExpr("id AS key", "'old' AS value")
    )
    for key, edit_type in (0, UPDATE), (1, DELETE), (7, UPDATE):
        with store.transaction() as transaction:
            transaction.merge(LEFT, as_edits(things(spark, (key, "new")), edit_type))
        compact_edits(store, LEFT)
    assert_same_rows(
        store.read(LEFT),
        [(0, "new"), *((key, "old") for key in range(2, 7)), (7, "new")],
    )
    original_folder, *rewritten_folders = store.latest().folders[LEFT.name]
    assert_same_rows(
        store.scan(LEFT, [original_folder]).select("key"), zip(range(2, 6))
    )
    assert (len(rewritten_folders), tables_with_edits(store)) == (2, [])


def test_compacting_large_edits_preserves_newer_small_edits(spark, store, monkeypatch):
    monkeypatch.setattr("martline.sources.store.SMALL_BATCH_ROWS", 2)
    monkeypatch.setattr("martline.sources.upkeep.MAX_BROADCAST_ROWS", 1)
    store.publish(LEFT, things(spark, (1, "old"), (2, "old")))
    for rows in [(1, "large"), (2, "large")], [(1, "small")]:
        with store.transaction() as transaction:
            transaction.merge(LEFT, as_edits(things(spark, *rows), UPDATE))
    compact_large_edits(store)
    assert [folder.edits for folder in store.latest().folders[LEFT.name]] == [
        {},
        {UPDATE: 1},
    ]
    assert_same_rows(store.read(LEFT), [(1, "small"), (2, "large")])


def test_compaction_preserves_concurrent_commit(spark, store, monkeypatch):
    def sort_with_concurrent_commit(df, order_by):
        with Store(spark, store.root).transaction() as transaction:
            transaction.merge(LEFT, as_replace_edits(things(spark, (1, "new"))))
        return df.orderBy(*order_by)

    store.publish(LEFT, things(spark, (1, "old"), (2, "b")))
    monkeypatch.setattr(
        "martline.sources.upkeep.sorted_across_files", sort_with_concurrent_commit
    )
    compact(store, LEFT)
    assert_same_rows(store.read(LEFT), [(1, "new"), (2, "b")])


def test_store_initializes_from_data_dir_without_copying_or_from_another_store(
    spark, odd_dir, tmp_path
):
    expected = [tuple(row.values()) for row in read_rows(odd_dir, MART_ORDERS)]
    first_store = open_store(spark, tmp_path / "first", odd_dir, [MART_ORDERS])
    assert not list(tmp_path.rglob("*.parquet"))
    second_store = open_store(
        spark, tmp_path / "second", first_store.root, [MART_ORDERS]
    )
    assert_same_rows(read_table(spark, second_store.root, MART_ORDERS), expected)


def test_key_filter_pushes_down_key_range_and_broadcasts_only_small_batches(
    spark, store, monkeypatch
):
    def read_with_key_filter(*keys):
        batch = scratch.materialize(
            things(spark, *((key, "x") for key in keys)),
            **scratch.key_range_metrics("key"),
        )
        return store.read(LEFT, among=batch.key_filter("key"))

    store.publish(LEFT, things(spark, (1, "a"), (2, "b"), (4, "c")))
    assert (
        collect_rows(read_with_key_filter(1, 1, 3)),
        collect_rows(read_with_key_filter(None)),
    ) == ([(1, "a")], [])
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 2)
    range_scan_df = read_with_key_filter(1, 1, 3)
    assert_same_rows(range_scan_df, [(1, "a"), (2, "b")])
    assert "LessThanOrEqual(key,3)" in explain_plan(
        range_scan_df
    ) and "Broadcast" not in explain_plan(range_scan_df)


def test_key_filter_on_non_leading_column_preserves_column_order(spark, store):
    store.publish(LEFT, things(spark, (1, "a"), (2, "b")))
    batch = scratch.materialize(
        things(spark, (3, "b")), **scratch.key_range_metrics("value")
    )
    assert collect_rows(store.read(LEFT, among=batch.key_filter("value"))) == [(2, "b")]


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=mock_context
    )
    assert scratch.scratch_folder(mock_session, "step").startswith(
        "hdfs:///shared/martline/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=mock_context), "step"
        )


def test_run_log_reports_latest_state_of_each_attempt(store):
    assert read_runs(store).isEmpty()
    with logged_run(store, "good"):
        pass
    with pytest.raises(ValueError), logged_run(store, "bad"):
        raise ValueError("two\nlines")
    with logged_run(store, "busy"):
        runs_df = read_runs(store).selectExpr(
            "name", "state", "error_message", "completed_time >= scheduled_time"
        )
        expected = [
            ("good", "SUCCEEDED", None, True),
            ("bad", "FAILED", "two\nlines", True),
        ]
        assert_same_rows(runs_df, [*expected, ("busy", "EXECUTING", None, None)])


def test_large_file_written_by_one_task_is_split_across_read_tasks(spark, store):
    df = spark.range(600_000, numPartitions=1).selectExpr(
        "id AS key", "sha2(string(id), 256) AS value"
    )
    store.publish(LEFT, df)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    counts_df = (
        Store(session, store.root)
        .read(LEFT)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    rows_per_task = [count for _, count in collect_rows(counts_df)]
    assert sum(rows_per_task) == 600_000 and max(rows_per_task) < 300_000
