"""``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` alone would interpret the value in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_utc(timestamp_col: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp_col), timestamp(datetime(1970, 1, 1))
    )


def micros_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col`` minus ``start_col`` in microseconds, negative if ``end_col`` is earlier."""
    seconds = (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def hour_start(time_col: str) -> Column:
    """Truncate ``time_col`` to the start of the hour."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(time_col),
        F.month(time_col),
        F.day(time_col),
        F.hour(time_col),
        zero,
        zero,
    )
