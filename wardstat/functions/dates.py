"""Calendar helpers as Column expressions.

Event times are TIMESTAMP_NTZ wall-clock values. Day filters are written as
half-open ranges against NTZ literals so they fold to constants and reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(d), "month")


def days_in_month(d: Column | str, months: int = 0) -> Column:
    """Length of the month of ``d`` shifted by ``months``."""
    return F.dayofmonth(F.last_day(F.add_months(F.to_date(d), months)))


def cast_value(x: Column | str, type_name: str) -> Column:
    """Cast that rejects bad input: the query fails instead of the value turning into NULL.

    Spark's ANSI mode (on by default) raises on an invalid cast; the check is
    repeated here so the rule holds even in a session with ANSI mode off.
    """
    col = F.col(x) if isinstance(x, str) else x
    out = col.try_cast(type_name)
    return F.when(col.isNotNull() & out.isNull(), F.raise_error(F.lit(f"value does not cast to {type_name}"))).otherwise(out)


def round_whole(x: Column) -> Column:
    """Round to a whole number, halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(x, 0)


def exact_ratio(numerator: Column, divisor: Column) -> Column:
    """numerator / divisor in decimal arithmetic, so halves are exact."""
    return numerator.cast("decimal(38,6)") / divisor.cast("decimal(38,6)")


def non_sundays_in_month(first_day: Column) -> Column:
    """Days of the month starting at ``first_day`` that are not Sundays."""
    n = F.dayofmonth(F.last_day(first_day))
    first_dow = F.dayofweek(first_day) - 1
    first_sunday_offset = (F.lit(7) - first_dow) % 7
    sundays = F.floor((n - 1 - first_sunday_offset) / 7) + 1
    return n - sundays


def previous_month(run_date: dt.date) -> dt.date:
    """First day of the calendar month before ``run_date``'s month."""
    first = run_date.replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1)


def month_end(first_day: dt.date) -> dt.date:
    return first_day.replace(day=calendar.monthrange(first_day.year, first_day.month)[1])


def next_month(first_day: dt.date) -> dt.date:
    return month_end(first_day) + dt.timedelta(days=1)


def in_day_range(ts: Column | str, start: dt.date, end: dt.date) -> Column:
    """start <= ts < end + 1 day: whole calendar days, as a pushable range."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ntz(start)) & (col < ntz(end + dt.timedelta(days=1)))


def to_zone_iso(ts: Column | str, zone: str, source_zone: str = "UTC") -> Column:
    """ISO 8601 text of a wall-clock instant in ``source_zone`` seen in ``zone``.

    The fraction is printed only when the microseconds are not zero; the offset
    comes from the zone rules at that instant, not from the session zone.
    """
    col = (F.col(ts) if isinstance(ts, str) else ts).cast("timestamp_ntz")
    local = F.convert_timezone(F.lit(source_zone), F.lit(zone), col)
    offset_s = F.timestamp_diff("SECOND", col, local)
    sign = F.when(offset_s < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(offset_s)
    offset = F.format_string("%s%02d:%02d", sign, (mag / 3600).cast("int"), ((mag % 3600) / 60).cast("int"))
    frac = F.date_format(local, "SSSSSS")
    fraction = F.when(frac != F.lit("000000"), F.concat(F.lit("."), frac)).otherwise(F.lit(""))
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), fraction, offset)


def local_date(ts: Column | str, zone: str, source_zone: str = "UTC") -> Column:
    """Calendar date of a ``source_zone`` wall-clock instant seen in ``zone``."""
    col = (F.col(ts) if isinstance(ts, str) else ts).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.lit(source_zone), F.lit(zone), col))


def utc_iso_micros(ts: Column | str) -> Column:
    """yyyy-MM-ddTHH:mm:ss.ffffff+00:00 for a UTC wall-clock timestamp."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
