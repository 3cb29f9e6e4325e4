"""Input table definitions. In a data directory, each table is a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Table(NamedTuple):
    """A table's name and SQL column types. ``keys`` are the merge keys used to match edits and need not be unique."""

    name: str
    types: Mapping[str, str]
    keys: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.types.items())

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def without_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. The optimizer knows it is empty and eliminates joins with it."""
        return self.conform(
            spark.range(1)
            .limit(0)
            .selectExpr(*(f"NULL AS {name}" for name in self.types))
        )

    def conform(self, rows: DataFrame, *extra: str) -> DataFrame:
        """Select and cast the columns of ``rows`` to match the table's schema, followed by any ``extra`` columns."""
        cast_exprs = (
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.types.items()
        )
        return rows.selectExpr(*cast_exprs, *extra)


# Captured landing zone contents, one row per line. Redelivered lines are not deduplicated.
LANDING_LINES = Table(
    "landing_lines",
    {
        "file_path": "string",
        "line_no": "bigint",
        "landed_at": "timestamp_ntz",
        "line": "string",
    },
)

# File events reported by the object store (CREATED, NOTIFIED) and by ingestion (LOADED, LOAD_FAILED).
FILE_EVENTS = Table(
    "file_events",
    {
        "event_id": "bigint",
        "file_path": "string",
        "event_type": "string",
        "event_time": "timestamp_ntz",
        "size_bytes": "bigint",
    },
)

ORDERS_RAW = Table(
    "orders_raw",
    {
        "row_id": "bigint",
        "raw_data": "string",
        "load_time": "timestamp_ntz",
        "source_file": "string",
    },
    keys=("row_id",),
)

# The change data capture (CDC) feed of the raw orders table, sequenced by change_id.
ORDER_CHANGES = Table(
    "order_changes",
    {
        "change_id": "bigint",
        "row_id": "bigint",
        "changed_at": "timestamp_ntz",
        "metadata_action": "string",
        "metadata_isupdate": "boolean",
        "raw_data": "string",
    },
)

# A second CDC feed of the same table, delivered by a relay that drops, duplicates and delays changes.
RELAYED_CHANGES = ORDER_CHANGES._replace(name="relayed_changes")

MART_ORDERS = Table(
    "mart_orders",
    {
        "order_id": "bigint",
        "order_date": "timestamp_ntz",
        "status": "string",
        "customer_id": "bigint",
    },
    keys=("order_id",),
)

MART_CUSTOMERS = Table(
    "mart_customers",
    {"customer_id": "bigint", "name": "string", "email": "string", "country": "string"},
    keys=("customer_id",),
)

MART_ORDER_ITEMS = Table(
    "mart_order_items",
    {
        "order_id": "bigint",
        "item_id": "bigint",
        "product": "string",
        "qty": "bigint",
        "unit_price": "decimal(10,2)",
    },
    keys=("order_id", "item_id"),
)

REJECTED_RECORDS = Table(
    "rejected_records",
    {
        "source_table": "string",
        "raw_row": "string",
        "error_message": "string",
        "rejected_at": "timestamp_ntz",
    },
    keys=("source_table", "raw_row", "error_message", "rejected_at"),
)

ACCOUNTS_RAW = Table(
    "accounts_raw",
    {"row_id": "bigint", "raw_data": "string", "load_time": "timestamp_ntz"},
)

# SCD Type 2 history. An account's current versions with identical tracked values always expire together.
ACCOUNT_VERSIONS = Table(
    "account_versions",
    {
        "account_id": "bigint",
        "customer_id": "bigint",
        "account_type": "string",
        "status": "string",
        "balance": "decimal(12,2)",
        "branch": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    keys=("account_id", "is_current", "status", "balance", "branch"),
)

ACCOUNT_LOOKUPS = Table(
    "account_lookups",
    {"lookup_id": "bigint", "account_id": "bigint", "as_of": "timestamp_ntz"},
)

TASK_RUNS = Table(
    "task_runs",
    {
        "run_id": "bigint",
        "deployment": "string",
        "name": "string",
        "state": "string",
        "error_message": "string",
        "scheduled_time": "timestamp_ntz",
        "completed_time": "timestamp_ntz",
        "rows_staged": "bigint",
    },
)
