"""Service-day clocks and dates.

A GTFS service-day clock is ``H:M:S`` text counted from midnight of the
service day, so trips after midnight read ``25:10:00``; no time-of-day type
can hold it, so it becomes integer seconds. Dates are computed in UTC from
epoch arithmetic, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_part(parts: Column, i: int) -> Column:
    p = F.get(parts, i)
    return F.when(p.rlike(_INTEGER), F.trim(p).try_cast("long"))


def service_time_seconds(clock: Column | str) -> Column:
    """Seconds after service-day midnight of ``H:M:S`` text, as an int.

    The first three ``:``-separated parts are read as integers (surrounding
    white space ignored); fewer parts or a non-integer part give null, later
    parts are ignored and no range is checked: ``25:10:00`` is 90600,
    ``8:05:00`` is 29100 and ``08:05`` is null. A total too large for an int is null.
    """
    parts = F.split(_col(clock), ":")
    hours, minutes, seconds = (_int_part(parts, i) for i in range(3))
    total = F.try_add(
        F.try_add(F.try_multiply(hours, F.lit(3600)), F.try_multiply(minutes, F.lit(60))), seconds
    )
    return total.try_cast("int")


def hour_of_day(seconds: Column | str) -> Column:
    """Scheduled hour 0-23 of clock seconds; times past midnight wrap around."""
    return F.pmod(F.floor(_col(seconds) / 3600), F.lit(24)).cast("int")


def event_epoch(date: Column | str, seconds: Column | str) -> Column:
    """Epoch seconds of UTC midnight of ``date`` plus clock ``seconds``."""
    return F.unix_date(_col(date)).cast("long") * 86400 + _col(seconds).cast("long")


def day_of_week(date: Column | str) -> Column:
    """Weekday of a date, Sunday 1 through Saturday 7."""
    return F.dayofweek(_col(date))


def service_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
