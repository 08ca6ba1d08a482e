"""Time helpers that never depend on the session time zone.

Feeds carry instants as UTC epoch milliseconds.  City wall-clock values are
kept as TIMESTAMP_NTZ and computed with an explicit zone, so the same input
gives the same table whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59 UTC; values
# outside cannot be a timestamp and read as NULL.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799000

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ms_to_utc_ntz(ms: Column) -> Column:
    """UTC wall clock of an epoch-millisecond instant, cut to whole seconds."""
    seconds = F.floor(ms / F.lit(1000))
    shifted = F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))
    return F.when(ms.between(_MIN_MS, _MAX_MS), shifted)


def epoch_ms_to_local(ms: Column, zone: str) -> Column:
    """City wall clock (daylight saving applied) of an epoch-ms instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_ms_to_utc_ntz(ms))


def epoch_ms_to_local_date(ms: Column, zone: str) -> Column:
    """City calendar date of an epoch-ms instant."""
    return F.to_date(epoch_ms_to_local(ms, zone))


def epoch_ms_to_utc_date(ms: Column, min_year: int | None = None) -> Column:
    """UTC calendar date of an epoch-ms instant; NULL before ``min_year``."""
    days = F.floor(ms / F.lit(86400000)).cast("int")
    day = F.when(ms.between(_MIN_MS, _MAX_MS), F.date_add(F.lit(dt.date(1970, 1, 1)), days))
    if min_year is not None:
        day = F.when(F.year(day) >= min_year, day)
    return day


def ntz_literal(value: dt.datetime) -> Column:
    """A naive datetime as a TIMESTAMP_NTZ literal."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def full_weekday(ts: Column) -> Column:
    """Full English day name (Monday, ...)."""
    return F.date_format(ts, "EEEE")


def full_month(day: Column) -> Column:
    """Full English month name (January, ...)."""
    return F.date_format(day, "MMMM")


def parse_iso_date(text: Column) -> Column:
    """YYYY-MM-DD text as a date; anything else is NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_compact_date(text: Column) -> Column:
    """YYYYMMDD text as a date; anything else is NULL."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def add_months_clamped(day: dt.date, months: int) -> dt.date:
    """Move a date by calendar months, clamping the day to the month's end."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))
