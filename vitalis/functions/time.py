"""Time parsing and day assignment, independent of the session time zone.

Local device times are built as ``TIMESTAMP_NTZ`` from their parts, so a
cluster's session zone never shifts a wall-clock reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_of

_DAY_FIRST = r"^(\d{2})([-/])(\d{2})\2(\d{4}) (\d{2}):(\d{2})$"
_ISO_INSTANT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})"
_US_DATETIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$"
_CLOCK = r"^(\d{2}):(\d{2})(?::(\d{2}))?$"
_OFFSET = r"^([+-])(\d{2}):?(\d{2})$"


def _part(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i).try_cast("int")


def _guarded(c: Column, pattern: str, value: Column) -> Column:
    return F.when(c.rlike(pattern), value)


def _at(c: Column, pos: int, length: int) -> Column:
    return c.substr(pos, length).try_cast("int")


def parse_day_first(c) -> Column:
    """``dd-MM-yyyy HH:mm`` or ``dd/MM/yyyy HH:mm`` to local time; anything else is NULL.

    One pattern check guards fixed-position fields, which keeps the parse of
    the largest table cheap.
    """
    c = col_of(c)
    ts = F.try_make_timestamp_ntz(_at(c, 7, 4), _at(c, 4, 2), _at(c, 1, 2), _at(c, 12, 2), _at(c, 15, 2), F.lit(0))
    return _guarded(c, _DAY_FIRST, ts)


def parse_us_datetime(c) -> Column:
    """``M/d/yyyy H:mm:ss`` (form submission time) to local time; else NULL."""
    c = col_of(c)
    p = _US_DATETIME
    ts = F.try_make_timestamp_ntz(
        _part(c, p, 3), _part(c, p, 1), _part(c, p, 2), _part(c, p, 4), _part(c, p, 5), _part(c, p, 6)
    )
    return _guarded(c, p, ts)


def parse_local(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` local text to ``TIMESTAMP_NTZ``; else NULL."""
    return col_of(c).try_cast("timestamp_ntz")


def parse_iso_date(c) -> Column:
    """Strict ``yyyy-MM-dd`` text to a date; else NULL."""
    c = col_of(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def utc_wall_seconds(c) -> Column:
    """UTC wall clock of an ISO instant string (``...Z``), truncated to the second."""
    c = col_of(c)
    ts = F.try_make_timestamp_ntz(_at(c, 1, 4), _at(c, 6, 2), _at(c, 9, 2), _at(c, 12, 2), _at(c, 15, 2), _at(c, 18, 2))
    return _guarded(c, _ISO_INSTANT, ts)


def offset_minutes(c) -> Column:
    """Signed minutes of a ``+HH:MM`` / ``-HH:MM`` / ``Z`` offset; the sign covers both parts."""
    c = col_of(c)
    p = _OFFSET
    mins = _part(c, p, 2) * 60 + _part(c, p, 3)
    signed = F.when(F.regexp_extract(c, p, 1) == "-", -mins).otherwise(mins)
    return F.when(F.upper(c) == "Z", F.lit(0)).when(c.rlike(p), signed)


def localize(instant, offset) -> Column:
    """Local wall time of an ISO UTC instant string under its own offset, to the second."""
    return utc_wall_seconds(instant) + F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes(offset), F.lit(0))


def time_text(ts) -> Column:
    """``HH:mm:ss`` text of a local time."""
    return F.date_format(col_of(ts), "HH:mm:ss")


def seconds_of_day(ts) -> Column:
    ts = col_of(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def sleep_day(local_start) -> Column:
    """A sleep starting strictly after 20:00:00 local belongs to the next date."""
    s = col_of(local_start)
    after = seconds_of_day(s) > 20 * 3600
    return F.date_add(F.to_date(s), F.when(after, 1).otherwise(0))


def journal_day(local_cycle_start) -> Column:
    """A cycle starting before noon belongs to the previous date."""
    s = col_of(local_cycle_start)
    return F.to_date(s - F.expr("INTERVAL 12 HOURS"))


def at_clock(date, clock) -> Column:
    """Date plus ``HH:mm`` or ``HH:mm:ss`` clock text as local time; else NULL."""
    d, c = col_of(date), col_of(clock)
    p = _CLOCK
    sec = F.coalesce(_part(c, p, 3), F.lit(0))
    ts = F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), _part(c, p, 1), _part(c, p, 2), sec)
    return _guarded(c, p, ts)


def add_hours(ts, hours) -> Column:
    """Local time plus fractional hours, to the microsecond."""
    micros = F.rint(col_of(hours) * F.lit(3_600_000_000.0)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, col_of(ts))


def yes_no_text(c) -> Column:
    """Boolean to ``Yes`` / ``No``; NULL stays NULL."""
    c = col_of(c)
    return F.when(c, F.lit("Yes")).when(~c, F.lit("No"))
