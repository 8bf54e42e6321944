"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_after(date: str | Column, days: int = 1) -> Column:
    """The instant of midnight UTC starting ``days`` days after a date."""
    date = F.col(date) if isinstance(date, str) else date
    return F.timestamp_seconds((F.unix_date(date) + F.lit(days)).cast("long") * F.lit(86_400))
