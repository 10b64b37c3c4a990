"""Column expressions over ``start_time`` and the station names.

Calendar parts are taken in UTC from the instant itself (microseconds since
the epoch), so they do not depend on the session time zone.  Every function
here returns a built-in Spark ``Column``: no Python runs per row and the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp; NULL for NULL."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of the day, 0 to 23, as BIGINT."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("long")


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_date(ts)).cast("long")


def utc_month(ts: str | Column) -> Column:
    return F.month(utc_date(ts)).cast("long")


def hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def date_key(ts: str | Column) -> Column:
    """Zero-padded 'YYYY-MM-DD' text of the UTC date (the lake's date folder)."""
    return utc_date(ts).cast("string")


def hour_key(ts: str | Column) -> Column:
    """Two-digit '00'..'23' text of the UTC hour (the lake's hour folder)."""
    return F.lpad(utc_hour(ts).cast("string"), 2, "0")


def local_date(ts: str | Column, zone: str) -> Column:
    """Calendar date of an instant as seen in ``zone``."""
    shifted = F.from_utc_timestamp(_col(ts), zone)
    return utc_date(shifted)


def target_day(logical_time: str | Column, zone: str = "Asia/Taipei", lag_days: int = 1) -> Column:
    """The day a run loads: its logical time's date in ``zone`` minus ``lag_days``."""
    return F.date_sub(local_date(logical_time, zone), lag_days)


def target_day_of(logical_time: _dt.datetime, zone: str = "Asia/Taipei", lag_days: int = 1) -> _dt.date:
    """Scalar version of :func:`target_day` for a job parameter.

    A naive ``logical_time`` is taken as UTC.
    """
    if logical_time.tzinfo is None:
        logical_time = logical_time.replace(tzinfo=_dt.timezone.utc)
    return logical_time.astimezone(ZoneInfo(zone)).date() - _dt.timedelta(days=lag_days)


def route_label(start: str | Column = "start_station_name", end: str | Column = "end_station_name") -> Column:
    """'Route from <start> to <end>'; NULL when either name is NULL."""
    return F.concat(F.lit("Route from "), _col(start), F.lit(" to "), _col(end))


def calendar_parts(df, ts: str = "start_time"):
    """Adds extract_date, extract_hour, extract_year, extract_month and hour_start."""
    return df.withColumns(
        {
            "extract_date": utc_date(ts),
            "extract_hour": utc_hour(ts),
            "extract_year": utc_year(ts),
            "extract_month": utc_month(ts),
            "hour_start": hour_start(ts),
        }
    )


def partition_keys(df, ts: str = "start_time"):
    """Adds the lake's ``date`` and ``hour`` texts."""
    return df.withColumns({"date": date_key(ts), "hour": hour_key(ts)})


def utc_midnight(day: _dt.date) -> _dt.datetime:
    """Start of a UTC calendar day as an aware datetime (a safe literal bound)."""
    return _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)


def as_date(day: str | _dt.date) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(day)
