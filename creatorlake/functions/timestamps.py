"""ISO 8601 timestamps and reporting days.

All warehouse times are TIMESTAMP_NTZ holding UTC, so results never depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def iso_to_utc(text: Column) -> Column:
    """Parse an ISO 8601 text with zone (``...Z`` or ``+hh:mm``) to UTC TIMESTAMP_NTZ.

    The text is read as an instant, turned into epoch microseconds and added to
    the NTZ epoch, which keeps the session time zone out of the result.
    """
    return _add_micros(F.unix_micros(F.try_to_timestamp(text)))


def _add_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def utc_to_local(ts: Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` of a UTC TIMESTAMP_NTZ (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)


def metric_day(ts: Column, tz: str | None = None) -> Column:
    """Reporting day of a UTC timestamp: its UTC date, or its date in ``tz``."""
    return F.to_date(ts if tz is None else utc_to_local(ts, tz))


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as a double."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / 3.6e9


def days_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in days as a double."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / 8.64e10


def month_start(d: Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(d, "month")


def end_of_day(d: Column) -> Column:
    """The last microsecond (23:59:59.999999) of a DATE, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.lit(86_400_000_000 - 1), F.to_timestamp_ntz(d))
