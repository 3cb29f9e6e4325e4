"""Alerts and forecasts for hourly dead-letter volume."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.functions.clock import epoch_micros, hour_start, timestamp_ntz_lit
from martline.sources.inputs import open_store, read_table
from martline.sources.tables import REJECTED_RECORDS, Table

REJECT_VOLUME = Table(
    "reject_volume",
    {
        "hour_start": "timestamp_ntz",
        "source_table": "string",
        "error_message": "string",
        "rejects": "bigint",
        "previous_24h": "bigint",
        "alert": "boolean",
    },
)
REJECT_ALERTS = Table("reject_alerts", REJECT_VOLUME.types)

_MICROS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


def reject_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    min_rejects: int = 5,
    factor: int = 3,
    store_dir: str | None = None,
) -> DataFrame:
    """Count dead letters per hour and reason, flagging counts above ``factor`` times the trailing 24-hour mean.

    An alert requires at least ``min_rejects`` rejects. Flagged rows are also written to a separate alerts table.
    """
    hour = F.col("hour_start")
    rejects = F.col("rejects")
    reason_window = Window.partitionBy("source_table", "error_message").orderBy(
        epoch_micros(hour)
    )
    volume = (
        read_table(spark, data_dir, REJECTED_RECORDS)
        .groupBy(
            hour_start(F.col("rejected_at")).alias("hour_start"),
            "source_table",
            "error_message",
        )
        .agg(F.count("*").alias("rejects"))
        .withColumn(
            "previous_24h",
            F.zeroifnull(
                F.sum(rejects).over(reason_window.rangeBetween(-_MICROS_PER_DAY, -1))
            ),
        )
        .withColumn(
            "alert",
            (rejects >= min_rejects) & (24 * rejects > factor * F.col("previous_24h")),
        )
    )
    store = open_store(spark, store_dir)
    with store.transaction() as transaction:
        write_result = transaction.replace(REJECT_VOLUME, volume)
        transaction.replace(REJECT_ALERTS, write_result.rows.filter("alert"))
    return store.read(REJECT_VOLUME)


def _hourly_counts(
    spark: SparkSession, data_dir: str, start: datetime, days: int
) -> DataFrame:
    """Count dead letters per hour as ``actual`` for ``days`` days from ``start``, zero-filling empty hours."""
    rejected_at = F.col("rejected_at")
    dead_letters = (
        read_table(spark, data_dir, REJECTED_RECORDS)
        .filter(
            (rejected_at >= timestamp_ntz_lit(start))
            & (rejected_at < timestamp_ntz_lit(start + timedelta(days=days)))
        )
        .select(hour_start(rejected_at).alias("hour_start"), F.lit(1).alias("rejects"))
    )
    hour_spine = spark.range(24 * days, numPartitions=1).select(
        timestamp_ntz_lit(start) + F.make_dt_interval(hours="id"), F.lit(0)
    )
    return (
        dead_letters.union(hour_spine)
        .groupBy("hour_start")
        .agg(F.sum("rejects").alias("actual"))
    )


def reject_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 7, 3),
    training_days: int = 21,
    days: int = 7,
) -> DataFrame:
    """Return ``expected`` and ``actual`` hourly dead-letter counts from ``start``, training on the preceding days.

    The forecast is an hour-of-day baseline times a day-of-week factor. Spikes should trigger alerts rather than inflate
    the baseline, so training counts are clipped at three Poisson standard deviations above the median.
    """
    is_training = F.col("hour_start") < timestamp_ntz_lit(start)
    hour_window = Window.partitionBy(F.hour("hour_start"))
    weekday_window = Window.partitionBy(F.weekday("hour_start"))
    upper_bound = F.expr("ceil(typical + 3 * sqrt(typical + 1))")
    weekday_factor = F.try_divide(
        F.sum("clipped").over(weekday_window),
        F.sum(F.when(is_training, F.col("level"))).over(weekday_window),
    )
    return (
        _hourly_counts(
            spark, data_dir, start - timedelta(days=training_days), training_days + days
        )
        .withColumn(
            "typical", F.median(F.when(is_training, F.col("actual"))).over(hour_window)
        )
        .withColumn("clipped", F.when(is_training, F.least("actual", upper_bound)))
        .withColumn("level", F.avg("clipped").over(hour_window).cast("decimal(24,6)"))
        .withColumn(
            "expected",
            F.col("level").cast("double") * F.coalesce(weekday_factor, F.lit(1)),
        )
        .filter(~is_training)
        .select("hour_start", "actual", "expected")
    )
