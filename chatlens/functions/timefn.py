"""Time buckets, archive cutoffs and row lifetimes."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = "yyyy-MM"
DAY_PATTERN = "yyyy-MM-dd"
HOUR_PATTERN = "yyyy-MM-dd HH"

DEFAULT_TTL_SECONDS = 30 * 24 * 3600
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(ts="timestamp", pattern: str = MONTH_PATTERN) -> Column:
    """Bucket text of a timestamp in the session time zone (UTC for jobs)."""
    return F.date_format(_col(ts), pattern)


def add_time_bucket(df, ts: str = "timestamp", pattern: str = MONTH_PATTERN, name: str = "bucket_id"):
    """Add ``bucket_id`` to every row; NULL times give a NULL bucket."""
    return df.withColumn(name, time_bucket(ts, pattern))


def add_year_month(df, ts: str = "timestamp"):
    """Add the archive partition columns ``year`` and ``month``."""
    return df.withColumn("year", F.year(_col(ts))).withColumn("month", F.month(_col(ts)))


def as_utc(value) -> dt.datetime:
    """Accept a datetime (naive means UTC) or ISO text and return an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def archive_cutoff(as_of, months_old: int = 6) -> dt.datetime:
    """Go back whole calendar months keeping day and time of day.

    When that day does not exist in the target month, day 28 is used, so
    2026-10-31 10:30 minus 6 months is 2026-04-28 10:30.
    """
    as_of = as_utc(as_of)
    index = as_of.year * 12 + (as_of.month - 1) - months_old
    year, month = divmod(index, 12)
    month += 1
    day = as_of.day
    if day > calendar.monthrange(year, month)[1]:
        day = 28
    return as_of.replace(year=year, month=month, day=day)


def ts_literal(value) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    value = as_utc(value)
    micros = (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def row_end(written_at="written_at", ttl_seconds: int = DEFAULT_TTL_SECONDS) -> Column:
    """Instant at which a row's lifetime ends."""
    return _col(written_at) + F.make_dt_interval(secs=F.lit(ttl_seconds))


def is_live(as_of, ttl_seconds: int = DEFAULT_TTL_SECONDS, written_at="written_at") -> Column:
    """True while ``written_at + ttl`` is after ``as_of``; TTL 0 means no expiry.

    The stored column is compared with a literal, so the scan can skip expired row groups.
    """
    if not ttl_seconds:
        return F.lit(True)
    oldest = as_utc(as_of) - dt.timedelta(seconds=ttl_seconds)
    return _col(written_at).isNotNull() & (_col(written_at) > ts_literal(oldest))
