"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` first convert to the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers use intervals instead.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: date | datetime | str) -> Column:
    """Create a TIMESTAMP_NTZ literal. ``F.lit`` would interpret a datetime in the system time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in exact decimal seconds."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return (seconds_between(timestamp_ntz_lit(EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware TIMESTAMP to TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_lit(EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def utc_now() -> Column:
    """Return the current query's start time in UTC, for load and rejection timestamps."""
    return to_utc_ntz(F.current_timestamp())
