"""Calendar values of instants, always in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """Shift an instant so that session-zone calendar functions read its UTC fields."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_week_monday(ts: Column) -> Column:
    """Monday of the ISO week (UTC) of an instant."""
    return F.date_trunc("week", utc_wall_clock(ts)).cast("date")
