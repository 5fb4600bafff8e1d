"""Wall-clock truncation of ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_hour(ts: Column) -> Column:
    """Start of the clock hour holding ``ts``."""
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def floor_to_minute(ts: Column) -> Column:
    """Start of the clock minute holding ``ts``."""
    return F.timestamp_add("MINUTE", F.minute(ts), floor_to_hour(ts))


def wall_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 to ``ts`` on the wall clock."""
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
