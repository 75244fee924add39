"""Conversions, movements and revaluation against plain Python over fractions.

Payments and rates are made up for the tests.
"""

from __future__ import annotations

import calendar
import datetime as dt
import random
from decimal import ROUND_HALF_UP
from fractions import Fraction

import pytest
from builders import D, day, table
from fxstar.operators import rates

CODES = ["AAA", "BBB", "CCC", "DDD"]


def rounded(x, places):
    if x is None:
        return None
    scaled = abs(x) * 10 ** places
    whole = (2 * scaled.numerator + scaled.denominator) // (2 * scaled.denominator)
    return D(whole if x >= 0 else -whole).scaleb(-places)


def month_end(d):
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def months_before(d, months):
    year, month = divmod(d.year * 12 + d.month - 1 - months, 12)
    return dt.date(year, month + 1, min(d.day, calendar.monthrange(year, month + 1)[1]))


class Series:
    """Random rates with gaps, missing values (0), changing nominals and late first days."""

    def __init__(self, spark, seed=1):
        draw = random.Random(seed)
        self.rows = []
        for n, code in enumerate(CODES):
            for offset in range(30 * n, 420):
                if draw.random() < 0.4:
                    value = D(draw.choice([0, 1, 3, draw.randint(1, 10 ** 9)])).scaleb(-4)
                    self.rows.append((day("2024-01-20") + dt.timedelta(offset), code, "001", "R1", "N", draw.choice([1, 1, 7, 100, 0]), value, None))
        self.table = table(spark, "ods_rates", self.rows)

    def at(self, code, on):
        known = [(r[0], Fraction(r[6]) / r[5]) for r in self.rows if r[1] == code and on and r[0] <= on and r[6] > 0 and r[5] > 0]
        return max(known, default=(None, None))


@pytest.fixture(scope="module")
def series(spark):
    return Series(spark)


@pytest.fixture(scope="module")
def payments():
    draw = random.Random(2)
    # Most payments are in one currency.
    rows = [(n, draw.choice(["AAA"] * 9 + CODES + ["???"]), day("2024-01-01") + dt.timedelta(draw.randint(0, 500)), draw.randint(-9999, 99999) / 100)
            for n in range(600)]
    return [*rows, (600, None, day("2024-03-01"), 1.0), (601, "AAA", None, 1.0), (602, "AAA", day("2024-06-01"), None), rows[0]]


SCHEMA = "id long, char_code string, paid_on date, amount double"


def test_amounts_convert_at_the_rate_in_force(spark, series, payments):
    found = rates.convert_amounts(spark.createDataFrame(payments, SCHEMA), series.table).collect()
    assert sorted(r["id"] for r in found) == sorted(p[0] for p in payments)
    for r in found:
        on, unit = series.at(r["char_code"], r["paid_on"])
        assert r["rate_date"] == on
        assert r["home_amount"] == (None if on is None or r["amount"] is None else pytest.approx(r["amount"] * float(unit)))


def test_no_rates_convert_nothing(spark, payments):
    found = rates.convert_amounts(spark.createDataFrame(payments, SCHEMA), table(spark, "ods_rates", [])).collect()
    assert len(found) == len(payments) and all(r["home_amount"] is None for r in found)


@pytest.mark.parametrize("as_of", ["2024-03-31", "2025-02-28", "2024-02-29", "2026-01-01"])
def test_movements_look_back_by_the_calendar(series, as_of):
    as_of, expected = day(as_of), []
    for code in CODES:
        on, unit = series.at(code, as_of)
        before = [series.at(code, d)[1] for d in (as_of - dt.timedelta(1), as_of - dt.timedelta(7), months_before(as_of, 1), months_before(as_of, 12))]
        if on:
            expected.append((code, on, rounded(unit, 10), *[None if b is None else rounded(unit / b - 1, 8) for b in before]))
    assert sorted(map(tuple, rates.rate_movements(series.table, as_of).collect())) == expected


def test_balances_are_revalued_every_month(spark, series, payments):
    last, expected = month_end(max(r[0] for r in series.rows)), []
    for code in CODES:
        paid = []
        for _, of, on, amount in payments:
            if of == code and amount is not None and series.at(code, on)[0]:
                cents = D(repr(amount)).quantize(D("0.01"), ROUND_HALF_UP)
                paid.append((on, cents, rounded(Fraction(cents) * series.at(code, on)[1], 2)))
        end, before = month_end(min(p[0] for p in paid)), D(0)
        while end <= last:
            balance, (on, unit) = sum(p[1] for p in paid if p[0] <= end), series.at(code, end)
            home, spent = rounded(Fraction(balance) * unit, 2), sum((p[2] for p in paid if month_end(p[0]) == end), D(0))
            expected.append((code, end, balance, on, home, spent, home - before - spent))
            before, end = home, month_end(end + dt.timedelta(1))
    found = rates.revalue_balances(spark.createDataFrame(payments, SCHEMA), series.table)
    assert sorted(map(tuple, found.collect())) == expected


def test_cross_rates_are_inverse_and_use_one_day_only(series):
    one, other = ({(r["rate_date"], r["char_code"]): r["cross_rate"] for r in rates.cross_rates(series.table, base).collect()} for base in CODES[:2])
    assert len(one) == len(series.rows)
    for on, code, *_, nominal, value, _ in series.rows:
        back = other.get((on, "AAA"))
        if code == "BBB" and one[on, code] is not None:
            assert one[on, code] * back == pytest.approx(1)
        if code == "AAA":
            assert one[on, code] == (1 if value > 0 and nominal > 0 else None)
