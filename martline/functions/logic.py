"""Conditions and sort keys with explicit null handling."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if none of the columns is null."""
    return all_of(F.isnotnull(name) for name in columns)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def nulls_last(*columns: str) -> Column:
    """Build a struct sort key that orders by each column with nulls last. A plain struct sorts nulls first."""
    return F.struct(
        *(
            field
            for name in columns
            for field in (F.isnull(name).alias(f"{name}_is_null"), name)
        )
    )
