"""Repairs of staging, the check before a resume, and the versions of a rate. All rows are made up for the tests."""

from __future__ import annotations

import json

from builders import D, day, table, ts
from fxstar.operators import recovery
from fxstar.operators.cdc import apply_to_staging, latest_change_per_key
from fxstar.operators.reports import rate_version_history
from fxstar.plans import jobs
from fxstar.plans.warehouse import Warehouse
from fxstar.sources.changes import change_candidates
from test_cdc import envelope, records

RUN = ts("2025-07-01T00:00:00")


def raw_row(date, code, value, name="N"):
    return day(date), "R1", "001", code, 1, name, D(value), None


def staged_row(date, code, value, lsn, name="N"):
    return ts("2025-01-01T00:00:00"), day(date), "R1", "001", code, 1, name, D(value), lsn


def test_only_months_that_differ_are_found(spark):
    raw = table(spark, "raw_rates", [raw_row("2025-01-01", "A", "1"), raw_row("2025-02-01", "A", "1"), raw_row("2025-03-01", "A", "1"),
                                     raw_row("2025-05-01", "A", "1", None)])
    stg = table(spark, "stg_rates", [staged_row("2025-01-01", "A", "1", 5), staged_row("2025-02-01", "A", "2", None),
                                     staged_row("2025-04-01", "A", "1", 5), staged_row("2025-05-01", "A", "1", 5, None)])
    found = {r[0] for r in recovery.differing_months(raw, stg).collect()}
    assert found == {day("2025-02-01"), day("2025-03-01"), day("2025-04-01")}


def test_swapped_nulls_change_a_months_digest(spark):
    cols = (day("2025-01-01"), "R1", None, "A", 1, "x", D("1"), None), (day("2025-01-01"), None, "R1", "A", 1, "x", D("1"), None)
    one, other = (table(spark, "raw_rates", [row]) for row in cols)
    assert recovery.differing_months(one, other).count() == 1


def test_resync_repairs_older_rows_once_and_a_replay_leaves_them(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("raw_rates", table(spark, "raw_rates", [raw_row("2025-01-01", "A", "2"), raw_row("2025-01-01", "B", "2"),
                                                     raw_row("2025-01-02", "C", "2"), raw_row("2025-01-03", "D", "2")]))
    wh.write("stg_rates", table(spark, "stg_rates", [
        staged_row("2025-01-01", "A", "1", 5), staged_row("2025-01-01", "B", "1", 99), staged_row("2025-01-03", "D", "1", None),
        staged_row("2025-06-01", "E", "1", 5)]))
    after = jobs.resync_staging_job(wh, RUN, 50)
    found = {r["char_code"]: (r["value"], r["source_lsn"], r["event_ts"] == RUN.replace(tzinfo=None)) for r in after.collect()}
    assert found == {"A": (D("2"), 50, False), "B": (D("1"), 99, False), "C": (D("2"), 50, True), "D": (D("2"), 50, False),
                     "E": (D("1"), 5, False)}
    once = sorted(after.collect())
    assert sorted(jobs.resync_staging_job(wh, ts("2025-08-01T00:00:00"), 50).collect()) == once
    replayed = latest_change_per_key(records(spark, [envelope("u", 40, code="A", days=20089, value=9.0)]))
    assert sorted(apply_to_staging(wh.read("stg_rates"), replayed, RUN).collect()) == once


def test_a_lost_change_is_told_from_one_that_resuming_brings(spark):
    # Offsets 0 to 2 were applied and 4 to 5 too; 3 was never recorded.
    changes = records(spark, [envelope("c", 1, code="LOST"), envelope("c", 2, code="KEPT"), envelope("c", 3, code="NEWER"),
                              envelope("c", 4, code="GAP"), envelope("c", 5, code="KEPT", value=2.0), envelope("d", 6, code="LOST"),
                              envelope("c", 7, code="AHEAD"), envelope("c", 1, code="LOST")])
    ranges = table(spark, "applied_ranges", [(1, "rawsrc.raw.daily_rates", 0, 0, 2, None), (7, "rawsrc.raw.daily_rates", 0, 4, 5, None),
                                             (8, "rawsrc.raw.daily_rates", 0, 1, 2, None), (9, "elsewhere", 0, 0, 9000, None)])
    stg = table(spark, "stg_rates", [staged_row("2024-10-04", "KEPT", "2", None), staged_row("2024-10-04", "NEWER", "7", 8)])
    found = recovery.unapplied_changes(change_candidates(changes), ranges, stg).collect()
    assert {(r["char_code"], r["status"], r["lsn"]) for r in found} == {
        ("LOST", "not_stored", 1), ("GAP", "skipped", 4), ("AHEAD", "pending", 7)}


def replayed(changes, position):
    """The values of the raw table at a log position, by applying one change after the other."""
    state = {}
    for text in sorted(changes, key=lambda text: json.loads(text)["source"]["lsn"]):
        change = json.loads(text)
        if change["source"]["lsn"] <= position:
            image = change["before"] if change["op"] == "d" else change["after"]
            state[image["char_code"]] = None if change["op"] == "d" else D(str(image["value"]))
    return {code: value for code, value in state.items() if value is not None}


def test_versions_give_the_table_at_every_log_position(spark):
    changes = [envelope("d", 1), envelope("c", 2), envelope("u", 3), envelope("u", 5, value=2.5), envelope("d", 6), envelope("d", 7),
               envelope("c", 8, value=2.5), envelope("c", 4, code="EUR"), envelope("u", 9, code="EUR", value=3.5), envelope("u", 9, code="X")]
    versions = rate_version_history(change_candidates(records(spark, changes[::-1]))).collect()
    assert len(versions) == 6
    for position in range(11):
        valid = {v["char_code"]: v["value"] for v in versions
                 if v["from_lsn"] <= position and (v["to_lsn"] is None or v["to_lsn"] > position)}
        assert valid == replayed(changes, position)
