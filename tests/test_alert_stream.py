"""Live alerts equal a replay of all changes in log order, whatever the batches."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP
from itertools import groupby

from builders import D, day, table, ts
from fxstar.plans.warehouse import Warehouse
from fxstar.sources.changes import change_candidates
from fxstar.storage import read_table
from fxstar.streaming import alerts


def replayed(changes, known=()):
    """The alerts of a plain replay, one log position after the other."""
    rows = [r for r in change_candidates(changes).where("passed").collect() if r["lsn"] is not None and r["value"] is not None]
    rows.sort(key=lambda r: (r["lsn"], r["kafka_ts"], r["kafka_partition"], r["kafka_offset"]))
    store, found = {}, {}
    for lsn, group in groupby(rows, key=lambda r: r["lsn"]):
        codes = set()
        for r in group:
            store.setdefault(r["char_code"], {})[r["rate_date"]] = r["value"]
            codes.add(r["char_code"])
        for code in codes:
            days = sorted(store[code])
            for before, now in zip(days, days[1:]):
                prev, value = store[code][before], store[code][now]
                if prev > 0 and value - prev >= prev * D("0.05") and (now, code) not in found:
                    pct = ((value - prev) / prev).quantize(D("0.0001"), ROUND_HALF_UP)
                    found[now, code] = (now, code, lsn, pct, prev, value)
    return sorted(v for k, v in found.items() if k not in known)


def stored(wh):
    return sorted(tuple(r) for r in alerts.raised(wh).collect())


def change(offset, lsn, date, value, code="AAA"):
    """A made-up change record."""
    image = {"rate_date": (day(date) - dt.date(1970, 1, 1)).days, "char_code": code, "value": value}
    envelope = {"after": image, "op": "u", "source": {"schema": "raw", "table": "daily_rates", "lsn": lsn}}
    return ("rates", 0, offset, ts("2024-01-01T00:00:00"), None, json.dumps(envelope))


def test_batches_in_any_order_and_repeated_give_the_replay(spark, small, scratch):
    changes, wh = read_table(spark, small, "rate_changes"), Warehouse(spark, scratch, small)
    known = {tuple(r) for r in read_table(spark, small, "rate_alerts").select("rate_date", "char_code").collect()}
    for part in (2, 0, 2, 1):
        alerts.alert_batch(wh, changes.where(f"pmod(xxhash64(kafka_offset), 3) = {part}"))
    expected = replayed(changes, known)
    assert expected and stored(wh) == expected


def test_late_days_corrections_and_equal_positions(spark, scratch):
    rows = [
        change(0, 10, "2024-01-31", 100), change(1, 40, "2024-02-05", 105),    # up by exactly the threshold
        change(2, 30, "2024-02-03", 104), change(3, 20, "2024-02-01", 0),      # came between them before that
        change(4, 50, "2024-02-03", 90), change(5, 60, "2024-02-03", 104.9),   # up for a while, then corrected
        change(6, 70, "2024-02-10", 200), change(7, 70, "2024-02-09", 199),    # appear together
        change(8, 70, "2024-02-10", 201), change(9, None, "2024-02-11", 900), change(10, 80, "2024-02-12", None),
        change(11, 5, "2024-03-01", 300, "BBB"), change(12, 6, "2024-01-01", 100, "BBB"), change(13, 7, "2024-02-01", 299, "BBB"),
        (*change(14, 0, "2024-01-01", 1)[:5], "{broken"),
    ]
    changes = table(spark, "rate_changes", rows)
    expected = replayed(changes)
    assert [(str(r[0]), r[1], r[2]) for r in expected] == [
        ("2024-02-01", "BBB", 7), ("2024-02-05", "AAA", 50), ("2024-02-09", "AAA", 70), ("2024-03-01", "BBB", 6)]
    for i, size in enumerate((len(rows), 6)):
        wh = Warehouse(spark, f"{scratch}/{i}")
        for start in reversed(range(0, len(rows), size)):
            alerts.alert_batch(wh, table(spark, "rate_changes", rows[start:start + size]))
        assert stored(wh) == expected


def test_no_changes_no_alerts(spark, scratch):
    wh = Warehouse(spark, scratch)
    alerts.alert_batch(wh, table(spark, "rate_changes", []))
    assert stored(wh) == []


def test_tables_that_grow_with_the_rates_are_never_broadcast(spark):
    pairs = spark.createDataFrame([("AAA", day("2024-01-02"), day("2024-01-01"), None)], alerts.NEIGHBOURS)
    versions = table(spark, "value_versions", [])
    rises = alerts.first_rises(pairs, versions, D("0.05"))
    stored, judged = table(spark, "live_alerts", []), table(spark, "live_alerts", [])
    replaced = alerts.replace_alerts(stored, judged)
    for found in (rises, replaced):
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().sparkPlan().toString()
