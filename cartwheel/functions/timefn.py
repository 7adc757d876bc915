"""Time helpers for zone-less (``timestamp_ntz``) event times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def as_timestamp(value: str | dt.datetime | dt.date) -> Column:
    """A typed ``timestamp_ntz`` literal, so Catalyst folds it and pushes it down.

    The literal is built from its ISO text: a Python ``datetime`` literal would
    pass through a zone-aware timestamp and shift with the session time zone.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def round_to_second(ts: Column) -> Column:
    """Round a timestamp to the nearest second, halves up.

    The fraction is removed with interval arithmetic rather than ``date_trunc``
    so that no session time zone is ever involved.
    """
    shifted = ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0.5))
    fraction = F.extract(F.lit("SECOND"), shifted) % 1
    return shifted - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (47 h -> 1)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in fractional hours."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(
        float(_MICROS_PER_HOUR)
    )


def date_key(day: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def day_of_week_sunday_zero(day: Column) -> Column:
    """Day of week numbered Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(day) - 1).cast("int")


def padded_day_name(day: Column) -> Column:
    """Full English day name, blank-padded to nine characters."""
    return F.rpad(F.date_format(day, "EEEE"), 9, " ")


def padded_month_name(day: Column) -> Column:
    """Full English month name, blank-padded to nine characters."""
    return F.rpad(F.date_format(day, "MMMM"), 9, " ")
