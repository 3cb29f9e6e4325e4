"""Account snapshot schema and parsing into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martline.functions.variant import DOCUMENT, Field, with_parsed_json
from martline.operators.scd2 import Dimension
from martline.sources.inputs import read_table, repartition_small_scan
from martline.sources.tables import ACCOUNTS_RAW

ACCOUNT_FIELDS = (
    Field("account_id", "bigint"),
    Field("customer_id", "bigint"),
    Field("account_type", "string"),
    Field("status", "string"),
    Field("balance", "decimal(12,2)"),
    Field("branch", "string"),
    Field("updated_at", "timestamp_ntz"),
)

ACCOUNT = Dimension(
    key="account_id",
    attributes=("customer_id", "account_type", "status", "balance", "branch"),
    tracked=("status", "balance", "branch"),
)


def parse_snapshots(df: DataFrame) -> DataFrame:
    """Parse ``raw_data`` into typed columns and copy ``updated_at`` to ``valid_from``.

    Fields that are missing, are JSON null or cannot be cast become null.
    """
    columns = DOCUMENT.columns(ACCOUNT_FIELDS)
    return with_parsed_json(df).withColumns(
        {**columns, "valid_from": columns["updated_at"]}
    )


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the raw account table."""
    return parse_snapshots(
        repartition_small_scan(read_table(spark, data_dir, ACCOUNTS_RAW))
    )
