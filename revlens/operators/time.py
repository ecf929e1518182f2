"""Calendar helpers that read timestamps in UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, computed from its epoch value."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def parse_utc(text, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Read ``text`` in ``pattern`` as a UTC time; unreadable text gives NULL."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(pattern + "XXX"))
