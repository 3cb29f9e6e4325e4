"""Test the CLI end to end, from ingesting landing files to querying the store."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martline.cli import main
from martline.plans.catalog import discover_jobs
from tests.builders import NEW, REMOVAL, july, order, snapshot, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


def test_files_are_loaded_corrected_and_queried(run, tmp_path):
    landing_dir = tmp_path / "landing"
    store_dir = tmp_path / "store"
    landing_dir.mkdir()
    (landing_dir / "orders_1.json").write_text(order(11))
    run("catch-up", "orders", "--landing", landing_dir, "--store", store_dir)
    (landing_dir / "orders_2.json").write_text(order(22, "pending"))
    pending_files = run(
        "files", "orders", "--landing", landing_dir, "--store", store_dir
    )
    assert "orders_2.json" in pending_files and "orders_1.json" not in pending_files
    status = run(
        "status", "orders", "--landing", landing_dir, "--store", store_dir
    ).replace(" ", "")
    assert "|orders|ingest|1|1|" in status and "|orders|load|0|1|" in status
    run(
        "flow",
        "orders",
        "--landing",
        landing_dir,
        "--store",
        store_dir,
        "--once",
        "--max-bytes",
        1000,
    )
    total_query = "SELECT sum(order_id) AS total FROM mart_orders JOIN mart_customers USING (customer_id)"
    assert "|11 " in run("sql", "--store", store_dir, total_query)
    run("replay", "--store", store_dir)
    assert "|33 " in run("sql", "--store", store_dir, total_query)
    run(
        "correct",
        "--store",
        store_dir,
        "SELECT row_id, NULL AS raw_data FROM orders_raw WHERE raw_data LIKE '%: 11,%'",
    )
    assert "|22 " in run(
        "sql", "--store", store_dir, "SELECT sum(order_id) AS total FROM mart_orders"
    )
    assert "|[SUCCEEDED]" in run(
        "sql", "--store", store_dir, "SELECT collect_set(state) FROM task_runs"
    )


def test_feeds_are_loaded_compacted_and_queried(run, tmp_path):
    store_dir = tmp_path / "store"
    output_dir = tmp_path / "output"
    data_dir = write_tables(
        tmp_path / "data",
        mart_orders=[(1, july(1), "PENDING", 7)],
        order_changes=[
            (1, 1, july(1), *REMOVAL, order(1)),
            (2, 2, july(1), *NEW, order(22)),
        ],
        accounts_raw=[(day, snapshot(5, july(day), day), july(day)) for day in (1, 3)],
    )
    for subject in ("orders", "accounts"):
        run("load", subject, "--data", data_dir, "--store", store_dir, "--once")
    unused_dirs = run("compact", "--store", store_dir).split()
    assert any("/account_versions/" in path for path in unused_dirs) and all(
        str(store_dir) in path for path in unused_dirs
    )
    assert "|[22]" in run(
        "sql", "--store", store_dir, "SELECT collect_list(order_id) FROM mart_orders"
    )
    run(
        "run",
        "accounts_as_of_date",
        "--data",
        store_dir,
        "--time",
        "2026-07-02",
        "--account-id",
        5,
        "--output",
        output_dir,
    )
    assert pq.read_table(output_dir)["balance"].to_pylist() == [1]


def test_every_job_is_listed_in_help_and_docs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
    assert set(discover_jobs()) <= set(
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text().split("`")
    )
