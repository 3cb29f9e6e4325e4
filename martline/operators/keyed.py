"""Per-key operators that preserve parallelism under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A hash table of this many IDs or file paths takes 50 to 200 MB.
MAX_BROADCAST_ROWS = 1_000_000


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls lowest), plus any ``extra_aggs`` over the key's rows.

    Uses an aggregation instead of a ranking window, so a hot key is reduced to one row per task before the shuffle.
    """
    columns = df.columns
    latest = F.max_by(
        F.struct(*(name for name in columns if name not in keys)), F.struct(*order_by)
    )
    grouped = df.groupBy(*keys).agg(latest.alias("_latest"), *alias_columns(extra_aggs))
    return grouped.select(
        *(name if name in keys else f"_latest.{name}" for name in columns), *extra_aggs
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup`` using null-safe equality on ``keys``.

    Adaptive query execution only splits a skewed partition if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Aggregating by the same keys before or after would prevent that.
    Adding a key hash to the join condition forces dedicated shuffles. Small lookup tables are still broadcast.
    """
    renamed = {key: f"_fact_{key}" for key in keys}
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*renamed.values())
    key_conditions = [
        F.equal_null(key, lookup_key) for key, lookup_key in renamed.items()
    ]
    return df.join(
        lookup.withColumnsRenamed(renamed), [hash_condition, *key_conditions], how
    ).drop(*renamed.values())


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the measured ``row_count`` is at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast join.

    Spark estimates Parquet input size from the compressed files, so it could otherwise collect millions of keys.
    """
    return df.hint("merge")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
