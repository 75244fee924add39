"""Small hand-built warehouse tables for the tests (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fxstar import schemas


def D(text: str) -> Decimal:
    return Decimal(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def key_of(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def calendar(spark, days):
    rows = [(key_of(d), d, d.replace(day=1), d.year, d.month) for d in days]
    return table(spark, "dim_date", rows)


def currencies(spark, codes, start_key=1):
    rows = [(start_key + i, c, f"{100 + i:03d}", f"R{i:05d}", f"Currency {c}", 1,
             dt.date(2024, 1, 1), dt.date(9999, 12, 31)) for i, c in enumerate(codes)]
    return table(spark, "dim_currency", rows)


def facts(spark, dim_currency, series, load_ts=None):
    """``series`` maps a code to a list of (date, value text)."""
    keys = {r["char_code"]: r["currency_key"] for r in dim_currency.collect()}
    rows = [(key_of(d), keys[c], D(v), load_ts) for c, points in series.items() for d, v in points]
    return table(spark, "fact_rate", rows)


def star(spark, series, extra_days=()):
    """fact, dim_date and dim_currency for ``series``."""
    days = sorted({d for points in series.values() for d, _ in points} | set(extra_days))
    dd = calendar(spark, days)
    dc = currencies(spark, sorted(series))
    return facts(spark, dc, series), dd, dc
