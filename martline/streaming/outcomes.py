"""Report a daily load's run outcomes and post-run table row counts, using the run log and commit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.operators.keyed import union_by_name
from martline.operators.merge import DELETE, INSERT, MATCHED_ROWS, VERSION, is_edit
from martline.sources.runlog import FAILED, SUCCEEDED, read_runs
from martline.streaming.load import FAILED_PREFIX, StagedLoad


def runs_with_sizes(
    load: StagedLoad, success_message: str, **journals: DataFrame
) -> DataFrame:
    """Return the load's runs with their status ``message`` and the post-run row count of each journal's table.

    Assumes that no other job modified the tables between runs.
    """
    row_delta = F.when(is_edit(INSERT), 1).when(
        is_edit(DELETE), -F.coalesce(MATCHED_ROWS, F.lit(1))
    )
    edits = union_by_name(
        rows.select(F.col(VERSION).alias("version"), row_delta.alias(name))
        for name, rows in journals.items()
    )
    commits = edits.groupBy("version").agg(
        *(F.sum(name).alias(name) for name in journals)
    )
    runs = read_runs(load.store).filter(F.col("name") == load.name)
    # The window has one row per run or commit. Commits without a run sort first.
    running_window = Window.partitionBy("name").orderBy("run_id")
    message = F.when(F.col("state") == SUCCEEDED, success_message).otherwise(
        F.concat(F.lit(FAILED_PREFIX), "error_message")
    )
    return (
        runs.join(commits, "version", "full")
        .fillna({"name": load.name})
        .withColumns(
            {
                "message": message,
                **{
                    name: F.zeroifnull(F.sum(name).over(running_window))
                    for name in journals
                },
            }
        )
        .filter("run_id IS NOT NULL")
    )


def daily_outcomes(
    load: StagedLoad, feed: DataFrame, success_message: str, **journals: DataFrame
) -> DataFrame:
    """Return the outcome of each day in the feed: COMPLETE, FAILED or WAITING.

    Each row also has the day's row count, and the table row counts and status message after its last attempt.
    """
    name = F.lit(load.name).alias("name")
    day = F.to_date(load.arrival[0]).alias("batch_date")
    day_counts = feed.groupBy(name, day).agg(F.count("*").alias("staged_rows"))
    last_attempt = F.max(F.struct("run_id", "state", "message", *journals)).alias("run")
    attempts = (
        runs_with_sizes(load, success_message, **journals)
        .groupBy("name", "batch_date")
        .agg(last_attempt)
    )
    state = F.col("run.state")
    table_sizes = F.coalesce("run", F.max("run").over(Window.partitionBy("name")))
    return day_counts.join(attempts, ["name", "batch_date"], "full").select(
        "batch_date",
        F.when(state == SUCCEEDED, "COMPLETE")
        .when(state == FAILED, "FAILED")
        .otherwise("WAITING")
        .alias("outcome"),
        "staged_rows",
        *(table_sizes[name].alias(name) for name in journals),
        "run.message",
    )
