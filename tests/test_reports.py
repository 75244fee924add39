"""Consistency reports on hand-built tables."""

from __future__ import annotations

from builders import D, day, star, table, ts
from fxstar.operators import reports


def test_mart_drift_reports_added_dropped_and_changed_rows(spark):
    june = [day("2025-06-01"), day("2025-06-02")]
    series = {"AAA": [(june[0], "3"), (june[1], "3")], "BBB": [(june[0], "2")], "CCC": [(june[0], "1")],
              "OLD": [(day("2024-01-01"), "9")]}
    fact, dd, dc = star(spark, series)
    stored = table(spark, "top_rates", [
        (day("2025-06-01"), "AAA", D("3"), 1, ts("2025-06-03T00:00:00")),      # unchanged
        (day("2025-06-01"), "BBB", D("2"), 3, ts("2025-06-03T00:00:00")),      # rank moved
        (day("2025-06-01"), "ZZZ", D("5"), 2, ts("2025-06-03T00:00:00")),      # no longer ranked
    ])
    got = {(r["char_code"]): r["status"] for r in reports.mart_drift_check(stored, fact, dd, dc).collect()}
    assert got == {"BBB": "rank_changed", "ZZZ": "dropped", "CCC": "added"}   # 2024 is not in the mart


def test_series_gaps_are_runs_of_missing_days(spark):
    series = {"AAA": [(day("2025-12-30"), "1"), (day("2025-12-31"), "1"), (day("2026-01-04"), "1"),
                      (day("2026-03-01"), "1")],
              "BBB": [(day("2025-01-01"), "1"), (day("2025-01-02"), "1")]}
    fact, _, dc = star(spark, series)
    got = sorted((r["char_code"], r["gap_start"].isoformat(), r["gap_end"].isoformat(), r["gap_days"])
                 for r in reports.series_gap_report(fact, dc).collect())
    assert got == [("AAA", "2026-01-01", "2026-01-03", 3), ("AAA", "2026-01-05", "2026-02-28", 55)]


def test_stale_alerts_name_what_changed(spark):
    series = {"AAA": [(day("2025-06-01"), "100"), (day("2025-06-02"), "110")],
              "BBB": [(day("2025-06-01"), "100"), (day("2025-06-02"), "101")],
              "CCC": [(day("2025-06-01"), "100"), (day("2025-06-02"), "120")]}
    fact, dd, dc = star(spark, series)
    alerts = table(spark, "rate_alerts", [
        (1, day("2025-06-02"), "AAA", D("0.1"), D("100"), D("110"), None),     # still holds
        (2, day("2025-06-02"), "BBB", D("0.1"), D("100"), D("101"), None),     # below the threshold now
        (3, day("2025-06-02"), "CCC", D("0.1"), D("100"), D("110"), None),     # new value corrected
        (4, day("2025-06-02"), "CCC", D("0.1"), D("90"), D("120"), None),      # previous value corrected
        (5, day("2025-06-09"), "AAA", D("0.1"), D("1"), D("2"), None),         # no stored rate that day
    ])
    got = {r["alert_id"]: r["status"] for r in reports.alert_staleness_report(alerts, fact, dd, dc).collect()}
    assert got == {2: "no_longer_a_rise", 3: "new_value_changed", 4: "prev_value_changed", 5: "fact_missing"}


def test_attribute_history_lists_each_change_across_years(spark):
    ods = table(spark, "ods_rates", [
        (day("2024-12-30"), "AAA", "001", "R1", "Old", 1, D("1"), None),
        (day("2024-12-31"), "AAA", "001", "R1", "Old", 1, D("1"), None),
        (day("2025-01-02"), "AAA", "001", "R1", "New", 10, D("1"), None),     # renamed and renominated
        (day("2025-01-03"), "AAA", "002", "R1", "New", 10, D("1"), None),
        (day("2025-01-03"), "BBB", "003", "R3", "Same", 1, D("1"), None),
    ])
    got = sorted((r["char_code"], r["changed_on"].isoformat(), r["attribute"], r["old_value"], r["new_value"])
                 for r in reports.currency_attribute_history(ods).collect())
    assert got == [("AAA", "2025-01-02", "name", "Old", "New"), ("AAA", "2025-01-02", "nominal", "1", "10"),
                   ("AAA", "2025-01-03", "num_code", "001", "002")]


def test_change_lag_counts_passed_records_once_per_landing_day(spark):
    from fxstar.sources.changes import change_candidates
    from test_cdc import envelope, records

    values = [envelope("c", 1, code="AAA", days=20000), envelope("u", 2, code="AAA", days=20000),
              envelope("c", 3, code="BBB", days=19990), envelope("d", 4, code="AAA"), None]
    landed = records(spark, values)
    landed = landed.unionByName(landed.where("kafka_offset = 0"))             # a record landed twice
    row = reports.change_lag_report(change_candidates(landed, distinct=True)).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["n_changes"], r["n_keys"], r["oldest_rate_date"]) == (3, 2, day("2024-09-24"))
    assert r["max_lag_ms"] == 1735689602000                                  # source ts_ms is 0 in these records
