"""Calendar rules: weekends, business days, calendar attributes, epoch conversions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday (``weekday`` is 0 on Monday)."""
    return F.weekday(d) >= 5


def prev_business_day(d: Column) -> Column:
    """Latest Monday-to-Friday date strictly before ``d``; no holiday calendar."""
    wd = F.weekday(d)
    return F.date_sub(d, F.when(wd == 0, 3).when(wd == 6, 2).otherwise(1))


def target_day(as_of: dt.date) -> dt.date:
    """``as_of`` itself on a weekday, else the Friday before it."""
    wd = as_of.weekday()
    return as_of - dt.timedelta(days=wd - 4) if wd >= 5 else as_of


def midnight(ts: Column) -> Column:
    """Start of the day of a wall-clock timestamp, keeping its type."""
    return F.date_trunc("day", ts).cast("timestamp_ntz")


def is_midnight(ts: Column) -> Column:
    return ts == F.date_trunc("day", ts).cast("timestamp_ntz")


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Time-dimension attributes; day of week runs Monday = 1 to Sunday = 7."""
    return {
        "year": F.year(ts),
        "quarter": F.quarter(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "day_of_week": F.weekday(ts) + 1,
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "day_of_year": F.dayofyear(ts),
        "day_start": midnight(ts),
    }


def epoch_ms_to_instant(ms: Column) -> Column:
    """Epoch milliseconds to a UTC instant (TIMESTAMP)."""
    return F.timestamp_millis(ms)


def epoch_ms_to_wallclock(ms: Column) -> Column:
    """Epoch milliseconds to wall-clock time under UTC rules (TIMESTAMP_NTZ), independent of session zone."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ))


def wallclock_to_epoch_ms(ts: Column) -> Column:
    """Inverse of :func:`epoch_ms_to_wallclock`."""
    return F.timestamp_diff("MILLISECOND", F.expr(EPOCH_NTZ), ts)


def weekdays_between(start: Column, end: Column) -> Column:
    """Array of the Monday-to-Friday dates from ``start`` to ``end`` inclusive."""
    days = F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
    return F.filter(days, lambda d: F.weekday(d) < 5)
