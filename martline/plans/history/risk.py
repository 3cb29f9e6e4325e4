"""Account closure risk scoring, with features derived only from the history before a cut-off."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.functions.clock import timestamp_ntz_lit
from martline.functions.logic import all_not_null
from martline.operators.keyed import alias_columns
from martline.sources.inputs import read_table
from martline.sources.scratch import materialize
from martline.sources.tables import ACCOUNT_VERSIONS

# One in every N accounts is held out of training to evaluate the scores.
_HOLDOUT_MODULUS = 5

# Prior strength: with this many accounts, a group's closure rate has the same weight as its parent group's.
_PRIOR_ACCOUNTS = 20


def _account_features() -> dict[str, Column]:
    """Return the account features, most predictive first. They have at most 23 x 4 x 3 combinations."""
    balance = F.col("last.balance")
    status = F.col("last.status")
    peak = F.col("peak_balance")
    log_bucket = F.floor(2 * F.log10(balance + 1))
    return {
        "balance_band": F.when(balance.isNull(), -2)
        .when(balance < 0, -1)
        .otherwise(log_bucket),
        "standing": F.when(
            status.isin("ACTIVE", "DORMANT", "FROZEN"), status
        ).otherwise("other"),
        "trend": F.when(balance < peak / 2, "drained")
        .when(balance < peak, "lower")
        .otherwise("peak"),
    }


def _accounts_open_at(versions: DataFrame, cut_off: datetime) -> DataFrame:
    """Return the accounts open at the cut-off, with their state at that time and whether they closed later."""
    before_cut_off = F.col("valid_from") < timestamp_ntz_lit(cut_off)
    is_closed = F.col("status").eqNullSafe("CLOSED")
    return (
        versions.filter(all_not_null(["account_id", "valid_from"]))
        .groupBy("account_id")
        .agg(
            F.max(
                F.when(before_cut_off, F.struct("valid_from", "status", "balance"))
            ).alias("last"),
            F.max(F.when(before_cut_off, F.col("balance"))).alias("peak_balance"),
            F.bool_or(is_closed & before_cut_off).alias("closed_before"),
            F.bool_or(is_closed & ~before_cut_off).alias("closed_later"),
        )
        .filter("last IS NOT NULL AND NOT closed_before")
        .withColumn("held_out", F.col("account_id") % _HOLDOUT_MODULUS == 0)
    )


def account_closure_risk(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2026, 6, 1)
) -> DataFrame:
    """Score each account that was open at ``cut_off`` with its probability of closing afterwards.

    The model is a hierarchy of closure rates grouped by balance, then status, then trend, each shrunk towards
    its parent's rate. It is fitted from exact counts in one pass, so the scores are deterministic.
    """
    features = _account_features()
    is_training = ~F.col("held_out")
    counts = {
        "trained": F.count_if(is_training),
        "closed": F.count_if(is_training & F.col("closed_later")),
    }
    cohort = _accounts_open_at(read_table(spark, data_dir, ACCOUNT_VERSIONS), cut_off)
    accounts = materialize(
        cohort.select(
            "account_id", "held_out", "closed_later", *alias_columns(features)
        ),
        **counts,
    )

    overall_rate = (accounts.totals["closed"] + 1) / (accounts.totals["trained"] + 2)
    model = accounts.rows.groupBy(*features).agg(
        *alias_columns(counts), F.lit(overall_rate).alias("risk")
    )
    for depth in range(1, len(features) + 1):
        group_window = Window.partitionBy(*list(features)[:depth])
        n_closed = F.sum("closed").over(group_window)
        n_train = F.sum("trained").over(group_window)
        model = model.withColumn(
            "risk",
            (n_closed + _PRIOR_ACCOUNTS * F.col("risk")) / (n_train + _PRIOR_ACCOUNTS),
        )
    return accounts.rows.join(F.broadcast(model), list(features)).select(
        "account_id", "held_out", "closed_later", "risk"
    )
