"""Date and time expressions. Creation times are UTC wall clock held as timestamp_ntz, so every
day, week, month and hour computed here is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: str) -> Column:
    """A wall-clock literal ('2024-06-30' or '2024-06-30 12:00:00') as timestamp_ntz.

    A Python datetime literal would be shifted by the session zone; a cast string is not.
    """
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: str) -> Column:
    return F.lit(value).cast("date")


def day_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp_ntz value."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_start(d: Column | str) -> Column:
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "week")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (timestamp with zone), whatever the session zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def iso_weekday(ts: Column | str) -> Column:
    """1 = Monday ... 7 = Sunday."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return ((F.dayofweek(c) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")
