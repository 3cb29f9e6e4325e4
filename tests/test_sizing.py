"""Tests that a session sized for a large batch inherits the caller's config and produces the same results."""

import pytest

from martline.plans.history.loads import accounts_batch_load
from martline.plans.marts.loads import orders_batch_load
from martline.plans.operations.streams import (
    stream_account_changes,
    stream_file_load_delays,
    stream_order_dedupe,
)
from martline.plans.statements import read_job_sql
from martline.sources import sizing
from tests.compare import assert_matches_sql

LOADS = [
    orders_batch_load,
    accounts_batch_load,
    stream_order_dedupe,
    stream_account_changes,
    stream_file_load_delays,
]


def test_sized_session_inherits_config_and_never_reduces_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    session.conf.set("spark.sql.shuffle.partitions", 50)
    original_conf = session.conf.getAll
    assert sizing.get_sized_session(session, sizing.ROWS_PER_TASK) is session
    for num_tasks, expected_partitions in (2, "50"), (300, "300"):
        sized_session = sizing.get_sized_session(
            session, num_tasks * sizing.ROWS_PER_TASK
        )
        assert (
            sized_session.conf.get("spark.sql.shuffle.partitions")
            == expected_partitions
        )
        assert sized_session.conf.get("spark.sql.session.timeZone") == "Europe/Berlin"
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("load", LOADS)
def test_load_in_sized_session_matches_reference_sql(spark, odd_dir, monkeypatch, load):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)
    assert_matches_sql(load(spark, odd_dir), read_job_sql(load), odd_dir)
