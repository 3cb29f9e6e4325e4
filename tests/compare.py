"""Helpers for comparing results as multisets of rows and for running each job's reference SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = collect_rows(actual)
    expected_rows = [tuple(row) for row in expected]
    actual_counts = Counter(map(_exact_part, actual_rows))
    expected_counts = Counter(map(_exact_part, expected_rows))
    surplus = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not surplus and not missing
    ), f"surplus: {list(surplus.items())[:5]}\nmissing: {list(missing.items())[:5]}"
    assert _floats(actual_rows) == pytest.approx(
        _floats(expected_rows), rel=1e-9, abs=1e-9
    )


def _exact_part(row: tuple) -> tuple:
    return tuple("float" if isinstance(value, float) else value for value in row)


def _floats(rows: list[tuple]) -> list[float]:
    sorted_rows = sorted(rows, key=lambda row: repr(_exact_part(row)))
    return [value for row in sorted_rows for value in row if isinstance(value, float)]


def explain_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output. Capturing stdout would interleave plans from concurrent checks."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = actual_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, collect_rows(expected))
