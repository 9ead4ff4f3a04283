"""Date and time expressions that do not depend on the session time zone.

Timestamps are instants.  Korean local dates and clock times are derived from
microseconds since the epoch plus a fixed nine-hour offset, so the result is
the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KST_OFFSET_MICROS = 9 * 3600 * 1_000_000
DAY_MICROS = 86_400 * 1_000_000


def _kst_micros(ts: Column) -> Column:
    return F.unix_micros(ts) + F.lit(KST_OFFSET_MICROS)


def kst_date(ts: Column) -> Column:
    """Calendar date of an instant in Korea (UTC+9)."""
    return F.date_from_unix_date(F.floor(_kst_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def kst_clock_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant in Korea (UTC+9)."""
    micros = _kst_micros(ts)
    day = F.floor(micros / F.lit(DAY_MICROS))
    secs = F.floor((micros - day * F.lit(DAY_MICROS)) / F.lit(1_000_000)).cast("int")
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), secs % 60)


def month_day_label(d: Column) -> Column:
    """Korean month-day label without zero padding, e.g. ``7월 4일``."""
    return F.concat(F.month(d).cast("string"), F.lit("월 "), F.dayofmonth(d).cast("string"), F.lit("일"))


def utc_iso_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` of an instant in UTC."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(DAY_MICROS))
    rest = micros - day * F.lit(DAY_MICROS)
    secs = F.floor(rest / F.lit(1_000_000)).cast("int")
    millis = F.floor((rest % F.lit(1_000_000)) / F.lit(1000)).cast("int")
    return F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), secs % 60, millis)


def week_bucket(d: Column) -> Column:
    """Index of the seven-day bucket a date falls in (used by range joins)."""
    return F.floor(F.unix_date(d) / F.lit(7)).cast("int")
