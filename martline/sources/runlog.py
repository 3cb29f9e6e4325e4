"""Audit log of batch load attempts. It is written outside transactions, so failed attempts are recorded too."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from martline.operators.keyed import latest_per_key
from martline.sources.store import Store, WriteConflictError
from martline.sources.tables import TASK_RUNS

# Run states.
EXECUTING = "EXECUTING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
CANCELLED = "CANCELLED"

_FOLDER = "run_log"
_RUNS = TASK_RUNS._replace(
    types={**TASK_RUNS.types, "batch_date": "date", "version": "bigint"}
)


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="milliseconds")


@dataclass
class Run:
    """A load attempt: the ``task_runs`` columns, the batch date for daily loads, and the committed store version."""

    deployment: str
    name: str
    batch_date: str | None
    run_id: int = field(default_factory=time.time_ns)
    state: str = EXECUTING
    error_message: str | None = None
    scheduled_time: str = field(default_factory=_utc_now_iso)
    completed_time: str | None = None
    rows_staged: int | None = None
    version: int | None = None


@contextmanager
def logged_run(
    store: Store, name: str, batch_date: date | None = None
) -> Iterator[Run]:
    """Log a run's start on entry and its final state on exit. If the process is killed, the run stays EXECUTING."""
    run = Run(store.root, name, batch_date and str(batch_date))
    run_date = run.scheduled_time.partition("T")[0]

    def write_log_entry() -> None:
        store.files.publish(
            f"{_FOLDER}/{run_date}/{run.run_id}-{name}-{run.state}.json",
            json.dumps(asdict(run)),
        )

    write_log_entry()
    try:
        yield run
        run.state = SUCCEEDED
    except BaseException as error:
        is_failure = isinstance(error, Exception) and not isinstance(
            error, WriteConflictError
        )
        run.state, run.error_message, run.version = (
            FAILED if is_failure else CANCELLED,
            str(error),
            None,
        )
        raise
    finally:
        run.completed_time = _utc_now_iso()
        write_log_entry()


def logged_days(store: Store) -> list[date]:
    """Return the dates on which runs were scheduled, in ascending order."""
    return sorted(
        date.fromisoformat(path.rpartition("/")[2])
        for path in store.files.glob(f"{_FOLDER}/*-*-*")
    )


def read_runs(store: Store, since: date = date.min) -> DataFrame:
    """Return the latest state of each run. Date partitions before ``since`` are pruned without listing their files."""
    paths = [
        f"{store.root}/{_FOLDER}/{run_date}"
        for run_date in logged_days(store)
        if run_date >= since
    ]
    if not paths:
        return _RUNS.without_rows(store.spark)
    return latest_per_key(
        store.spark.read.json(paths, _RUNS.schema),
        ["run_id", "name"],
        ["completed_time"],
    )


def last_run(store: Store, name: str) -> Run | None:
    """Return the most recent run of a load, if any, searching date partitions from newest to oldest."""
    for run_date in reversed(logged_days(store)):
        if paths := store.files.glob(f"{_FOLDER}/{run_date}/*-{name}-*.json"):
            latest_path = max(
                paths,
                key=lambda path: (
                    path.rpartition("-")[0],
                    not path.endswith(f"{EXECUTING}.json"),
                ),
            )
            return Run(**json.loads(store.files.read(latest_path)))
    return None
