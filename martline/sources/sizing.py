"""Scale parallelism with a batch's row count, so that a backlog produces more tasks rather than larger ones."""

from __future__ import annotations

from math import ceil

from pyspark.sql import SparkSession

ROWS_PER_TASK = 100_000

# Spark reports compressed shuffle sizes. Joining and sorting that data takes about ten times as much memory.
SHUFFLE_BYTES_PER_TASK = 8 << 20

_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_AQE_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def get_sized_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Return a session based on ``spark``, tuned to bound scan, shuffle and join task sizes for ``row_count`` rows.

    Repartitioning by key would send all rows of a hot key to one task. Tuning the config instead preserves map-side
    aggregation and skew join splitting. ``spark`` is left unchanged because concurrent loads may be using it.
    """
    num_tasks = ceil(row_count / ROWS_PER_TASK)
    if num_tasks <= 1:
        return spark
    base_conf = spark.conf.getAll
    session = spark.newSession()
    shuffle_partitions = max(
        num_tasks,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
        int(base_conf.get(_AQE_INITIAL_PARTITIONS_SETTING, 0)),
    )
    overrides = {
        _MIN_SCAN_PARTITIONS_SETTING: max(
            num_tasks,
            int(
                base_conf.get(
                    _MIN_SCAN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
                )
            ),
        ),
        _SHUFFLE_PARTITIONS_SETTING: shuffle_partitions,
        _AQE_INITIAL_PARTITIONS_SETTING: shuffle_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": SHUFFLE_BYTES_PER_TASK,
        # Rows of a hot key are similar and compress well, so 10x the rows may be only 3x the bytes.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    for name, value in {**base_conf, **overrides}.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session
