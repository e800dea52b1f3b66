"""UTC date and interval helpers, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def interval_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned interval containing `timestamp`."""
    if duration <= timedelta(0):
        raise ValueError(f"an interval must be longer than zero, not {duration}")
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(duration))))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)
