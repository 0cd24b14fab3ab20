"""Event-time helpers that never depend on the session time zone.

Day and hour come from whole epoch seconds by integer arithmetic, so a job
gives the same answer under every ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    return F.unix_seconds(ts)


def whole_second(ts: Column) -> Column:
    """The timestamp with its fraction of a second dropped."""
    return F.timestamp_seconds(epoch_seconds(ts))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    secs = epoch_seconds(ts)
    return F.date_from_unix_date(((secs - F.pmod(secs, F.lit(_DAY))) / F.lit(_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(epoch_seconds(ts), F.lit(_DAY)) / F.lit(3600)).cast("int")


def week_start(day: Column) -> Column:
    """The Monday on or before a date (1970-01-05 was a Monday)."""
    n = F.unix_date(day)
    return F.date_from_unix_date(n - F.pmod(n - F.lit(4), F.lit(7)))
