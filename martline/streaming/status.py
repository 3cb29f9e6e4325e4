"""Report load progress, from a running query or from stored state alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martline.functions.clock import seconds_between
from martline.operators.keyed import union_by_name
from martline.sources.landing import LandingZone
from martline.sources.runlog import SUCCEEDED, last_run, read_runs
from martline.streaming.ingest import Ingest
from martline.streaming.load import StagedLoad, StreamLoad


def flow_status(flows: Sequence[Ingest], landing: LandingZone) -> DataFrame:
    """Return two rows per flow with ``done`` and ``pending`` counts: files for its ingest, and rows for its load.

    Each row also has the landing times of the newest done and oldest pending items, and the stage's last run. This
    is read-only and works from any session, whether or not the flows are running.
    """
    files = landing.files(flows[0].store.spark)
    stages = []
    for flow in flows:
        loaded_files = flow.store.read(flow.target.loaded_files)
        feed = flow.store.read(flow.target.feed)
        done = loaded_files.groupBy("file_path").agg(
            F.min("landed_at").alias("landed_at"), F.lit(True).alias("is_done")
        )
        stages.append(
            _stage_status(
                flow, "ingest", flow, union_by_name([done, flow.pending(files)])
            )
        )

        time_column, id_column = flow.then.arrival
        done = flow.store.read(flow.then.consumed.table).withColumn(
            "is_done", F.lit(True)
        )
        rows = feed.select(id_column, F.col(time_column).alias("landed_at")).join(
            done, id_column, "left"
        )
        stages.append(_stage_status(flow, "load", flow.then, rows))
    return union_by_name(stages)


def _stage_status(
    flow: Ingest, stage: str, load: StreamLoad, items: DataFrame
) -> DataFrame:
    run = last_run(load.store, load.name)
    is_done = F.isnotnull("is_done")
    landed_at = F.col("landed_at")
    return items.select(
        F.lit(flow.target.name).alias("flow"),
        F.lit(stage).alias("stage"),
        F.count_if(is_done).alias("done"),
        F.count_if(~is_done).alias("pending"),
        F.max(F.when(is_done, landed_at)).alias("newest_done"),
        F.min(F.when(~is_done, landed_at)).alias("oldest_pending"),
        F.lit(run and run.state).cast("string").alias("last_state"),
        F.lit(run and run.scheduled_time).cast("timestamp_ntz").alias("last_run_at"),
    )


def load_status(
    load: Ingest | StagedLoad, query: StreamingQuery, feed: DataFrame
) -> DataFrame:
    """Return one row with the load's query status, backlog in ``feed``, last batch metrics and throughput.

    The backlog is counted in files for an ingest and in rows for any other load. Batch metrics come from the run
    log, so they are available immediately after a restart.
    """
    seconds = seconds_between(F.col("scheduled_time"), F.col("completed_time")).cast(
        "double"
    )
    runs = (
        read_runs(load.store)
        .filter((F.col("name") == load.name) & (F.col("state") == SUCCEEDED))
        .select(
            F.struct("completed_time", "rows_staged", seconds.alias("seconds")).alias(
                "run"
            )
        )
    )
    backlog = load.pending(feed).select(F.lit(True).alias("waiting"))
    error = query.exception()
    batch_id = load.position().batch_id
    last_run = F.max("run")
    return union_by_name([runs, backlog]).select(
        F.lit(load.name).alias("name"),
        F.lit(query.isActive).alias("is_active"),
        F.lit(query.status["message"]).alias("activity"),
        F.lit(str(error) if error else None).cast("string").alias("error_message"),
        F.count("waiting").alias("backlog"),
        F.lit(batch_id if batch_id >= 0 else None)
        .cast("bigint")
        .alias("last_batch_id"),
        last_run["completed_time"].alias("last_batch_time"),
        last_run["rows_staged"].alias("last_batch_rows"),
        last_run["seconds"].alias("last_batch_seconds"),
        F.try_divide(last_run["rows_staged"], last_run["seconds"]).alias(
            "rows_per_second"
        ),
    )
