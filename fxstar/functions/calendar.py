"""Calendar expressions: integer date keys, month starts and cutoffs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The date written as yyyyMMdd, read as an integer (2025-05-18 -> 20250518)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def trailing_cutoff(as_of: dt.date, months_back: int = 4) -> dt.date:
    """First day of the month ``months_back`` months before ``as_of``'s month."""
    index = as_of.year * 12 + (as_of.month - 1) - months_back
    return dt.date(index // 12, index % 12 + 1, 1)
