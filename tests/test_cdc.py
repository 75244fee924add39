"""Change capture, landing-record parsing and the staging apply.

The change records below are made up for the tests.
"""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from builders import D, day, table, ts
from fxstar.functions.calendar import utc_day
from fxstar.operators import cdc
from fxstar.plans import jobs
from fxstar.sources.changes import cdc_filter, cdc_unwrap


def envelope(op, lsn, code="USD", days=20000, value=1.5, table_name="daily_rates", wrap=False, name="N"):
    image = {"rate_date": days, "val_id": "R1", "num_code": "001", "char_code": code, "nominal": 1,
             "name": name, "value": value, "load_ts": "2025-01-01T00:00:00.000000Z"}
    env = {"before": image if op == "d" else None, "after": None if op == "d" else image,
           "source": {"schema": "raw", "table": table_name, "lsn": lsn, "ts_ms": 0, "snapshot": "false"},
           "op": op, "ts_ms": 0}
    if wrap:
        env = {"schema": {"type": "struct"}, "payload": env}
    return json.dumps(env, ensure_ascii=False)


def records(spark, values):
    """Landed records at offsets 0.. of partition 0, landing one second apart."""
    rows = [("rawsrc.raw.daily_rates", 0, i, ts(f"2025-01-01T00:00:{i % 60:02d}"), None, v)
            for i, v in enumerate(values)]
    return table(spark, "rate_changes", rows)


def test_published_snapshot_unwraps_back_to_the_raw_rows(spark):
    raw = table(spark, "raw_rates", [
        (day("2025-06-01"), "R01235", "036", "USD", 1, "  Доллар  США ", D("90.1234"), ts("2025-06-01T10:00:00.123456")),
        (day("1999-12-31"), "R0", "000", "abc", 100, "ümlaut \"quoted\"", D("0.0001"), None),
    ])
    published = cdc.cdc_publish(raw)
    landed = published.select(F.col("topic"), F.lit(0).alias("kafka_partition"),
                              F.monotonically_increasing_id().alias("kafka_offset"),
                              F.lit(ts("2025-06-02T00:00:00")).alias("kafka_ts"), "msg_key", "msg_value")
    back = cdc_unwrap(landed).select("rate_date", "val_id", "num_code", "char_code", "nominal", "name", "value",
                                     "load_ts")
    assert sorted(back.collect()) == sorted(raw.collect())
    assert {r["topic"] for r in published.collect()} == {"rawsrc.raw.daily_rates"}


def test_filter_reasons(spark):
    values = [None, envelope("r", 1)[:30], envelope("c", 2, table_name="daily_xml"), envelope("d", 3),
              json.dumps({"op": "u", "after": {"char_code": "X"}, "source": {"schema": "raw", "table": "daily_rates"}}),
              envelope("u", 4, wrap=True), envelope("r", 5)]
    got = [r["reason"] for r in cdc_filter(records(spark, values)).orderBy("kafka_offset").collect()]
    assert got == ["tombstone", "unparseable", "other_table", "delete", "no_image", "passed", "passed"]


def test_latest_change_wins_by_log_position_not_arrival(spark):
    values = [envelope("c", 10, value=1.0), envelope("u", 30, value=3.0), envelope("u", 20, value=2.0),
              envelope("d", 40), envelope("u", 30, value=3.0)]
    got = cdc.latest_change_per_key(records(spark, values)).collect()
    assert len(got) == 1 and got[0]["value"] == D("3") and got[0]["lsn"] == 30


def _apply_in_batches(spark, stg, values, batches, seed):
    order = list(values)
    random.Random(seed).shuffle(order)
    size = max(1, len(order) // batches)
    for start in range(0, len(order), size):
        part = records(spark, order[start:start + size])
        stg = cdc.apply_to_staging(stg, cdc.latest_change_per_key(part), ts("2025-02-01T00:00:00"))
        stg = spark.createDataFrame(stg.collect(), stg.schema)
    return stg


def test_any_split_and_order_of_changes_gives_the_same_staging(spark):
    values = []
    for code in ["AAA", "BBB", "CCC"]:
        for lsn in range(1, 6):
            values.append(envelope("u" if lsn > 1 else "c", lsn * 10 + ord(code[0]), code=code, value=float(lsn)))
    values += values[:4] + [envelope("d", 999, code="AAA")]
    stg0 = table(spark, "stg_rates", [(ts("2024-01-01T00:00:00"), day("2024-10-04"), "R", "0", "AAA", 1, "old",
                                       D("9"), None)])
    outs = set()
    for batches, seed in [(1, 0), (3, 1), (7, 2), (len(values), 3)]:
        out = _apply_in_batches(spark, stg0, values, batches, seed)
        outs.add(tuple(sorted((r["rate_date"], r["char_code"], r["value"], r["source_lsn"], r["event_ts"])
                              for r in out.collect())))
    assert len(outs) == 1
    final = {r[1]: r for r in next(iter(outs))}
    assert final["AAA"][2] == D("5") and final["AAA"][4].isoformat() == "2024-01-01T00:00:00"


def test_capture_reports_inserts_updates_and_deletes(spark):
    old = table(spark, "raw_rates", [
        (day("2025-06-01"), "R", "1", "SAME", 1, "n", D("1"), None),
        (day("2025-06-01"), "R", "1", "UPD", 1, "n", D("1"), None),
        (day("2025-06-01"), "R", "1", "DEL", 1, "n", D("1"), None),
    ])
    new = table(spark, "raw_rates", [
        (day("2025-06-01"), "R", "1", "SAME", 1, "n", D("1"), None),
        (day("2025-06-01"), "R", "1", "UPD", 1, "n", D("1"), ts("2025-06-02T00:00:00")),
        (day("2025-06-01"), "R", "1", "NEW", 1, "n", D("2"), None),
    ])
    got = {r["char_code"]: r["op"] for r in cdc.cdc_capture(old, new).collect()}
    assert got == {"UPD": "u", "DEL": "d", "NEW": "c"}


def test_reconcile_reports_missing_extra_and_different(spark):
    raw = table(spark, "raw_rates", [
        (day("2025-06-01"), "R", "1", "A", 1, "n", D("1"), None),
        (day("2025-06-01"), "R", "1", "B", 1, "n", D("1"), None),
        (day("2025-06-01"), "R", "1", "C", 1, "n", D("1"), None)])
    stg = table(spark, "stg_rates", [
        (None, day("2025-06-01"), "R", "1", "B", 1, "n", D("1.0"), 5),
        (None, day("2025-06-01"), "R", "1", "C", 1, "N", D("1"), 5),
        (None, day("2025-06-01"), "R", "1", "D", 1, "n", D("1"), 5)])
    got = {r["char_code"]: r["status"] for r in cdc.replication_reconcile(raw, stg).collect()}
    assert got == {"A": "missing_in_staging", "C": "different", "D": "extra_in_staging"}


def test_text_after_the_json_object_is_not_a_change(spark):
    one = envelope("c", 1)
    values = [one, one + " trailing", one + one, one + "," + one, one[:-5], one + " "]
    assert [r["kafka_offset"] for r in cdc_unwrap(records(spark, values)).orderBy("kafka_offset").collect()] == [0, 5]


def test_snapshot_times_are_utc_in_any_session_zone(spark):
    raw = table(spark, "raw_rates", [(day("2025-01-01"), "R1", "001", "USD", 1, "N", D("1"), ts("2025-01-01T00:30:00"))])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert cdc.cdc_snapshot(raw).first()["load_ts"] == "2025-01-01T00:30:00.000000Z"
        assert raw.select(utc_day(F.col("load_ts"))).first()[0] == day("2025-01-01")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


RAW = [(day("2025-06-01"), "R1", "001", "USD", 1, "Dollar", D("90"), ts("2025-06-01T10:00:00")),
       (day("2025-06-01"), "R2", "002", "EUR", 1, "Euro", D("99"), ts("2025-06-01T10:00:00"))]


def test_events_of_a_load_are_those_between_the_two_tables(spark):
    old = table(spark, "raw_rates", RAW)
    loaded = table(spark, "raw_rates", [RAW[0], (*RAW[1][:6], D("98"), RAW[1][7]), (*RAW[0][:3], "CHF", *RAW[0][4:])])
    events = cdc.load_events(old, loaded)
    assert {r["char_code"]: (r["op"], r["value"]) for r in events.collect()} == {"EUR": ("u", D("98")), "CHF": ("c", D("90"))}
    assert sorted(events.collect()) == sorted(cdc.cdc_capture(old, jobs.upsert_raw(old, loaded)).collect())


def test_published_changes_reach_staging_in_their_place(spark):
    run = ts("2025-06-02T00:00:00")
    landed = records(spark, [envelope("c", 7, code="USD", days=20240, value=1.0), envelope("c", 9, "GBP", table_name="other")])
    old = table(spark, "raw_rates", [RAW[0]])
    events = cdc.load_events(old, table(spark, "raw_rates", [(*RAW[0][:6], D("98.7654"), None), RAW[1]]), with_before=True)
    published = cdc.change_records(events, run, cdc.last_position(landed))
    assert sorted(r["lsn"] for r in published.collect()) == [10, 11]
    images = {json.loads(r["msg_value"])["op"]: json.loads(r["msg_value"]) for r in published.collect()}
    assert images["c"]["before"] is None and images["u"]["before"]["value"] == 90
    stg = cdc.staging_upsert(table(spark, "stg_rates", []), landed.unionByName(cdc.as_landed(published, run)), run)
    rates = {r["char_code"]: r["value"] for r in stg.where("rate_date = '2025-06-01'").collect()}
    assert rates == {"USD": D("98.7654"), "EUR": D("99")}
    # No older change undoes them, also where they made the row, and later ones apply.
    days = 20240  # 2025-06-01
    again = cdc.staging_upsert(stg, records(spark, [envelope("c", 7, "EUR", days, 1.0), envelope("u", 12, "USD", days, 4.0)]), run)
    assert {r["char_code"]: r["value"] for r in again.collect()} == {"USD": D("4"), "EUR": D("99")}


@pytest.mark.parametrize("after", ["] garbage", "]", " x", ",", ", {}", '{"op": "c"}', ", null", "]]"])
def test_text_after_a_message_makes_it_unparseable(spark, after):
    recs = records(spark, [envelope("c", 1), envelope("c", 1) + " \n", envelope("c", 1) + after])
    assert [r["reason"] for r in cdc_filter(recs).orderBy("kafka_offset").collect()] == ["passed", "passed", "unparseable"]
