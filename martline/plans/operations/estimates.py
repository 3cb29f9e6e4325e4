"""Approximate metrics from fixed-size sketches, built per task to avoid shuffling individual keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.accounts.snapshots import read_snapshots
from martline.functions.clock import seconds_between
from martline.orders.documents import read_orders
from martline.sources.inputs import open_store
from martline.sources.tables import ORDER_CHANGES, ORDERS_RAW, Table

DAILY_KEY_SKETCHES = Table(
    "daily_key_sketches",
    {
        "load_date": "date",
        "documents": "bigint",
        "orders": "binary",
        "customers": "binary",
    },
)

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The quantile rank error is at most 1 / 1000 of the row count.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The frequency error is under 0.1% of the row count, so a 0.75% threshold finds all keys above 1% and none below 0.5%.
_MAX_TRACKED_KEYS = 4000
_HOT_KEY_MIN_SHARE = 0.0075
# Pre-merge the per-task sketches in this many groups so that a single task per feed doesn't merge them all.
_SKETCH_MERGE_PARTITIONS = 256


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders and customers per load date, plus a grand total row with a null ``load_date``.

    The daily HyperLogLog sketches are persisted, and the totals are computed from those sketches alone.
    """
    daily_sketches = (
        read_orders(spark, data_dir, ORDERS_RAW)
        .groupBy(F.to_date("load_time").alias("load_date"))
        .agg(
            F.count("*").alias("documents"),
            F.hll_sketch_agg("order_id", _HLL_LG_CONFIG_K).alias("orders"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )
    stored_sketches = open_store(spark, store_dir).publish(
        DAILY_KEY_SKETCHES, daily_sketches
    )
    grand_total = stored_sketches.select(
        F.lit(None),
        F.zeroifnull(F.sum("documents")),
        F.hll_union_agg("orders"),
        F.hll_union_agg("customers"),
    )
    return stored_sketches.union(grand_total).select(
        "load_date",
        "documents",
        F.hll_sketch_estimate("orders").alias("distinct_orders"),
        F.hll_sketch_estimate("customers").alias("distinct_customers"),
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles and the maximum of the order-to-load lag, in seconds, per load date."""
    quantiles = F.percentile_approx(
        "lag", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        read_orders(spark, data_dir, ORDERS_RAW)
        .withColumn(
            "lag",
            seconds_between(F.col("order_date"), F.col("load_time")).cast("double"),
        )
        .groupBy(F.to_date("load_time").alias("load_date"))
        .agg(
            F.count("lag").alias("documents"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("lag").alias("max_lag"),
        )
        .filter("documents > 0")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and account ids that make up about 1% or more of their feed and therefore skew its merges."""
    customers = read_orders(spark, data_dir, ORDER_CHANGES).selectExpr(
        "'orders' AS feed", "customer_id AS id"
    )
    accounts = read_snapshots(spark, data_dir).selectExpr(
        "'accounts' AS feed", "account_id AS id"
    )
    max_keys = F.lit(_MAX_TRACKED_KEYS)
    sketch = F.col("sketch")
    top_keys = F.inline(F.call_function("approx_top_k_estimate", sketch, max_keys))
    return (
        customers.union(accounts)
        .filter("id IS NOT NULL")
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy("feed", "merger")
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("id"), max_keys).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy("feed")
        .agg(
            F.call_function("approx_top_k_combine", sketch, max_keys).alias("sketch"),
            F.sum("rows").alias("feed_rows"),
        )
        .select("feed", top_keys.alias("id", "estimated_rows"), "feed_rows")
        .filter(F.col("estimated_rows") >= _HOT_KEY_MIN_SHARE * F.col("feed_rows"))
    )
