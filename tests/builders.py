"""Builders for small test inputs. All names, addresses and balances are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martline.sources import tables
from martline.sources.tables import Table

TABLES = {
    table.name: table for table in vars(tables).values() if isinstance(table, Table)
}

# CDC (action, update flag) pairs for an insert, a delete, an update pre-image and an update post-image.
NEW = ("INSERT", False)
REMOVAL = ("DELETE", False)
OLD_HALF = ("DELETE", True)
NEW_HALF = ("INSERT", True)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def july(day: int, hours: float = 0) -> datetime:
    return datetime(2026, 7, day) + timedelta(hours=hours)


def item(item_id=1, qty=1, unit_price=2.5, product="Pen") -> dict:
    return {
        "item_id": item_id,
        "product": product,
        "qty": qty,
        "unit_price": unit_price,
    }


def order(
    order_id, status="PENDING", customer_id=7, email="kim@example.test", items=None
) -> str:
    customer = {
        "customer_id": customer_id,
        "name": "Kim",
        "email": email,
        "country": "SE",
    }
    header = {"order_id": order_id, "order_date": july(1).isoformat(), "status": status}
    return json.dumps(
        {**header, "customer": customer, "items": [item()] if items is None else items}
    )


def snapshot(
    account_id, updated_at: datetime, balance=10, status="ACTIVE", branch="North"
) -> str:
    header = {"account_id": account_id, "customer_id": 7, "account_type": "SAVINGS"}
    return json.dumps(
        {
            **header,
            "status": status,
            "balance": balance,
            "branch": branch,
            "updated_at": str(updated_at),
        }
    )


def _arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so that reading it does not start Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def add_rows(data_dir: Path | str, table: Table, rows: Iterable[Sequence]) -> None:
    """Append rows to a table in ``data_dir`` as one new Parquet file."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.types.items()}
    )
    pq.write_table(
        _arrow_table(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write all tables to ``data_dir`` and return its path. Tables omitted from ``rows`` are written empty."""
    for name, table in TABLES.items():
        add_rows(data_dir, table, rows.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(table.path(data_dir), columns=table.columns).to_pylist()
