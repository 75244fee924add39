"""Monthly top-k mart and rate-jump alerts on hand-built series."""

from __future__ import annotations

import datetime as dt

from builders import D, day, star, table, ts
from fxstar.operators.star import with_month_key
from fxstar.operators import marts
from fxstar.operators.star import star_join


def _alerts(spark, series, stored=()):
    fact, dd, dc = star(spark, series)
    return marts.new_alerts(fact, dd, dc, table(spark, "rate_alerts", list(stored)), ts("2025-07-01T00:00:00"))


def _pairs(df):
    return sorted((r["rate_date"].isoformat(), r["char_code"]) for r in df.collect())


def test_alerts_fire_on_rises_of_at_least_five_percent_only(spark):
    series = {
        "AAA": [(day("2025-06-01"), "100"), (day("2025-06-02"), "105")],        # exactly 5%: fires
        "BBB": [(day("2025-06-01"), "100"), (day("2025-06-02"), "104.9999")],   # rounds to 0.05 but below
        "CCC": [(day("2025-06-01"), "2.2"), (day("2025-06-02"), "2.31")],       # 5% exactly in decimals
        "DDD": [(day("2025-06-01"), "100"), (day("2025-06-02"), "80")],         # a fall never alerts
    }
    out = _alerts(spark, series)
    assert _pairs(out) == [("2025-06-02", "AAA"), ("2025-06-02", "CCC")]
    row = {r["char_code"]: r for r in out.collect()}
    assert row["AAA"]["change_pct"] == D("0.0500")
    assert row["AAA"]["prev_value"] == D("100.0000") and row["AAA"]["new_value"] == D("105.0000")
    assert row["AAA"]["created_at"] == dt.datetime(2025, 7, 1)


def test_previous_rate_bridges_gaps_and_zero_blocks_the_next_alert(spark):
    series = {
        "AAA": [(day("2025-01-01"), "10"), (day("2025-05-01"), "20")],          # 4-month gap: still previous
        "ZZZ": [(day("2025-01-01"), "10"), (day("2025-01-02"), "0"), (day("2025-01-03"), "50")],
    }
    out = _alerts(spark, series)
    assert _pairs(out) == [("2025-05-01", "AAA")]


def test_stored_alerts_are_never_repeated(spark):
    series = {"AAA": [(day("2025-06-01"), "100"), (day("2025-06-02"), "200")]}
    stored = [(7, day("2025-06-02"), "AAA", D("0.0100"), D("1"), D("2"), None)]
    assert _alerts(spark, series, stored).count() == 0
    fresh = _alerts(spark, series)
    assert fresh.count() == 1 and fresh.first()["alert_id"] >= 1


def test_new_alert_ids_follow_the_stored_ones(spark):
    series = {c: [(day("2025-06-01"), "1"), (day("2025-06-02"), "2")] for c in ["AAA", "BBB", "CCC"]}
    stored = [(41, day("2024-01-01"), "XXX", D("0.1"), D("1"), D("1.1"), None)]
    ids = [r["alert_id"] for r in _alerts(spark, series, stored).collect()]
    assert len(set(ids)) == 3 and min(ids) > 41


def test_rank_uses_the_unrounded_mean_and_ties_share_a_rank(spark):
    june = [day("2025-06-01"), day("2025-06-02")]
    series = {
        "HIGH": [(june[0], "1.0001"), (june[1], "1.0001")],     # mean 1.0001
        "HALF": [(june[0], "1.0001"), (june[1], "1.0000")],     # mean 1.00005, stored 1.0001
        "TIE1": [(june[0], "0.5"), (june[1], "0.5")],
        "TIE2": [(june[0], "0.4"), (june[1], "0.6")],
        "C": [(june[0], "0.3")], "D": [(june[0], "0.2")], "E": [(june[0], "0.1")], "F": [(june[0], "0.05")],
    }
    fact, dd, dc = star(spark, series)
    ranked = {r["char_code"]: r for r in marts.top_k_with_ties(marts.monthly_avg(star_join(fact, dd, dc))).collect()}
    assert ranked["HIGH"]["rank_in_month"] == 1 and ranked["HALF"]["rank_in_month"] == 2
    assert ranked["HALF"]["avg_rate"] == D("1.0001")
    assert ranked["TIE1"]["rank_in_month"] == ranked["TIE2"]["rank_in_month"] == 3
    assert sorted(ranked) == ["C", "D", "HALF", "HIGH", "TIE1", "TIE2"]   # six rows for k = 5


def test_zero_values_count_in_the_average(spark):
    series = {"AAA": [(day("2025-06-01"), "10"), (day("2025-06-02"), "0"), (day("2025-06-03"), "0.0001")]}
    fact, dd, dc = star(spark, series)
    row = marts.monthly_avg(star_join(fact, dd, dc)).first()
    assert row["n_rates"] == 3 and row["sum_value"] == D("10.0001")
    assert row["avg_rate"] == D("3.3334")      # 3.33336... rounds up


def test_mart_keeps_old_months_and_counts_future_dates(spark):
    series = {"AAA": [(day("2025-01-15"), "1"), (day("2025-02-10"), "2"), (day("2025-06-10"), "3"),
                      (day("2025-09-01"), "4")]}
    fact, dd, dc = star(spark, series)
    old = table(spark, "top_rates", [
        (day("2025-01-01"), "OLD", D("9"), 1, ts("2025-01-31T00:00:00")),
        (day("2025-03-01"), "GONE", D("9"), 1, ts("2025-03-31T00:00:00")),
    ])
    mart = marts.refresh_top_mart(old, fact, dd, dc, day("2025-06-15"), ts("2025-06-16T00:00:00"))
    rows = sorted((r["month_start"].isoformat(), r["char_code"]) for r in mart.collect())
    # cutoff is 2025-02-01: January stays frozen, March is emptied, September (future) counts
    assert rows == [("2025-01-01", "OLD"), ("2025-02-01", "AAA"), ("2025-06-01", "AAA"), ("2025-09-01", "AAA")]


def test_values_are_not_divided_by_nominal(spark):
    series = {"PER1": [(day("2025-06-01"), "50")], "P100": [(day("2025-06-01"), "60")]}
    fact, dd, dc = star(spark, series)
    dc = dc.withColumn("nominal", dc["nominal"] * 0 + 100)
    ranked = {r["char_code"]: r["rank_in_month"] for r in
              marts.top_k_with_ties(marts.monthly_avg(star_join(fact, dd, dc))).collect()}
    assert ranked == {"P100": 1, "PER1": 2}


def test_relative_change_is_exact_and_signed(spark):
    series = {"AAA": [(day("2025-06-01"), "3"), (day("2025-06-02"), "4"), (day("2025-06-03"), "2")],
              "ZER": [(day("2025-06-01"), "0"), (day("2025-06-02"), "1")]}
    fact, dd, dc = star(spark, series)
    out = {(r["char_code"], r["rate_date_key"]): r["change"]
           for r in marts.relative_change(marts.previous_rate(fact, dc)).collect()}
    assert out[("AAA", 20250601)] is None
    assert out[("AAA", 20250602)] == D("0.33333333")
    assert out[("AAA", 20250603)] == D("-0.50000000")
    assert out[("ZER", 20250602)] is None


def test_previous_rate_crosses_years_and_empty_years(spark):
    series = {"AAA": [(day("2023-06-01"), "1"), (day("2023-12-31"), "2"), (day("2025-01-02"), "3"),
                      (day("2025-01-03"), "4")],
              "BBB": [(day("2024-12-31"), "7"), (day("2025-01-01"), "8")]}
    fact, _, dc = star(spark, series)
    got = {(r["char_code"], r["rate_date_key"]): r["prev_rate"] for r in marts.previous_rate(fact, dc).collect()}
    assert got == {("AAA", 20230601): None, ("AAA", 20231231): D("1"), ("AAA", 20250102): D("2"),
                   ("AAA", 20250103): D("3"), ("BBB", 20241231): None, ("BBB", 20250101): D("7")}


def test_sliced_dense_rank_equals_the_plain_window_rank(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [(day("2025-06-01") if i % 3 else day("2025-07-01"), f"C{i:03d}", 1, D(str((i * 7) % 13)), D(str((i * 7) % 13)))
            for i in range(150)]
    avg = spark.createDataFrame(rows, "month_start date, char_code string, n_rates bigint, sum_value decimal(38,4), "
                                      "avg_rate decimal(18,4)")
    plain = avg.select("month_start", "char_code", F.dense_rank().over(
        Window.partitionBy("month_start").orderBy(F.col("sum_value").desc())).alias("r"))
    for slices in [1, 3, 8, 64]:
        sliced = marts.monthly_dense_rank(avg, slices)
        got = sorted((r["month_start"], r["char_code"], r["rank_in_month"]) for r in sliced.collect())
        assert got == sorted((r["month_start"], r["char_code"], r["r"]) for r in plain.collect()), slices


def test_backfill_replay_stamps_each_month_by_the_last_run_covering_it(spark, scratch):
    from fxstar.plans import jobs
    from fxstar.plans.warehouse import Warehouse

    series = {"AAA": [(day(f"2025-{m:02d}-10"), str(m)) for m in range(1, 8)]}
    fact, dd, dc = star(spark, series)
    old = table(spark, "top_rates", [(day("2025-01-01"), "OLD", D("1"), 1, ts("2025-01-31T00:00:00"))])
    base = f"{scratch}/base"
    for name, df in [("fact_rate", fact), ("dim_date", dd), ("dim_currency", dc), ("top_rates", old)]:
        df.write.parquet(f"{base}/{name}.parquet")
    mart = jobs.mart_backfill_job(Warehouse(spark, f"{scratch}/wh", base=base), day("2025-06-29"), day("2025-07-02"))
    got = {(r["month_start"].isoformat(), r["char_code"]): r["refreshed_at"].isoformat() for r in mart.collect()}
    assert got == {("2025-01-01", "OLD"): "2025-01-31T00:00:00",
                   ("2025-02-01", "AAA"): "2025-06-30T00:00:00",     # last run with cutoff 2025-02-01
                   **{(f"2025-{m:02d}-01", "AAA"): "2025-07-02T00:00:00" for m in range(3, 8)}}


def test_recent_facts_reach_the_scan_as_key_and_month_filters(spark, scratch):
    fact, dim_date, dim_currency = star(spark, {"AAA": [(day("2024-01-05"), "1"), (day("2025-06-05"), "2")]})
    with_month_key(fact).write.partitionBy("month_key").parquet(f"{scratch}/fact")
    recent = marts.recent_facts(spark.read.parquet(f"{scratch}/fact"), day("2025-02-01"))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_key" in plan and "GreaterThanOrEqual(rate_date_key,20250201)" in plan
    assert recent.count() == 1
