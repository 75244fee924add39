"""Star-schema maintenance: upserts, dimensions, surrogate keys, layout and plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import D, day, star, table, ts
from fxstar.operators import keys, marts, reports, star as star_ops
from fxstar.operators.upsert import keyed_upsert
from fxstar.plans import jobs
from fxstar.plans.warehouse import Warehouse


def _ods(spark, rows):
    return table(spark, "ods_rates", [(day(d), c, "001", "R1", name, nominal, D(v), None)
                                      for d, c, name, nominal, v in rows])


def test_upsert_inserts_updates_keeps_and_can_set_null(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    out = keyed_upsert(target, source, ["k"], update={"v": "v"})
    assert sorted(map(tuple, out.collect())) == [(1, "a", "x"), (2, None, "y"), (3, "c", None)]
    again = keyed_upsert(out, source, ["k"], update={"v": "v"})
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_surrogate_keys_are_new_unique_and_stable(spark):
    new = spark.createDataFrame([(c,) for c in ["USD", "usd", "EUR", "GBP", "JPY"]], "char_code string")
    first = {r["char_code"]: r["k"] for r in keys.assign_keys(new, ["char_code"], "k", 40, 4).collect()}
    second = {r["char_code"]: r["k"] for r in keys.assign_keys(new, ["char_code"], "k", 40, 4).collect()}
    assert first == second and len(set(first.values())) == 5 and min(first.values()) > 40


def test_scd1_overwrites_attributes_and_keeps_keys(spark):
    dim = table(spark, "dim_currency", [
        (7, "USD", "840", "R1", "Old name", 1, day("2025-07-01"), day("9999-12-31")),
        (9, "EUR", "978", "R2", "Euro", 1, None, None),
        (3, "GONE", "000", "R3", "Gone", 1, day("2020-01-01"), day("2021-01-01")),
    ])
    ods = _ods(spark, [("2025-01-01", "USD", "Dollar", 10, "1"), ("2025-02-01", "USD", "Renamed", 1, "1"),
                       ("2025-01-05", "EUR", "Euro", 1, "1"), ("2025-03-01", "NEW", "New", 100, "1")])
    out = {r["char_code"]: r for r in star_ops.dim_currency_scd1(dim, ods, day("2025-06-15")).collect()}
    assert out["USD"]["currency_key"] == 7 and out["USD"]["name"] == "Dollar" and out["USD"]["nominal"] == 10
    assert out["USD"]["effective_from"] == day("2025-06-15")          # the earlier of old and as_of
    assert out["EUR"]["effective_from"] == day("2025-06-15") and out["EUR"]["effective_to"] is None
    assert out["GONE"]["effective_to"] == day("2021-01-01")
    assert out["NEW"]["currency_key"] > 9 and out["NEW"]["effective_to"] == day("9999-12-31")


def test_star_load_resolves_through_the_updated_dimensions(spark, scratch):
    ods = _ods(spark, [("2025-06-01", "USD", "Dollar", 1, "90"), ("2025-06-02", "USD", "Dollar", 1, "91"),
                       ("2025-06-01", "EUR", "Euro", 1, "100")])
    base = f"{scratch}/base"
    ods.write.parquet(f"{base}/ods_rates.parquet")
    wh = Warehouse(spark, f"{scratch}/wh", base=base)
    out = jobs.load_star_job(wh, day("2025-06-03"), ts("2025-06-03T00:00:00"))
    fact = jobs.star_output(out["fact_rate"], out["dim_currency"])
    assert fact.count() == 3 and out["dim_date"].count() == 2 and out["fact_rows_offered"] == 3
    again = jobs.load_star_job(wh, day("2025-06-04"), ts("2025-06-03T00:00:00"))
    assert sorted(map(tuple, jobs.star_output(again["fact_rate"], again["dim_currency"]).collect())) == \
        sorted(map(tuple, fact.collect()))


def test_fact_layout_prunes_months(spark, scratch):
    fact, _, _ = star(spark, {"USD": [(day("2025-05-31"), "1"), (day("2025-06-01"), "2")]})
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.write("fact_rate", star_ops.with_month_key(fact), partition_by=["month_key"],
             sort_within=["currency_key", "rate_date_key"])
    stored = wh.read_raw("fact_rate")
    june = stored.where(F.col("month_key") == 202506)
    plan = june._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_key" in plan
    assert [r["rate_date_key"] for r in june.collect()] == [20250601]


def test_plans_stay_in_the_jvm_and_broadcast_the_calendar(spark):
    fact, dd, dc = star(spark, {"USD": [(day("2025-06-01"), "1"), (day("2025-06-02"), "2")]})
    mart = marts.mart_rows(star_ops.star_join(fact, dd, dc), day("2025-06-15"), ts("2025-06-16T00:00:00"))
    alerts = marts.new_alerts(fact, dd, dc, table(spark, "rate_alerts", []), dt.datetime(2025, 6, 16))
    for df in [mart, alerts]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    mart.collect()
    assert "BroadcastHashJoin" in mart._jdf.queryExecution().executedPlan().toString()


def test_foreign_keys_and_coverage_name_what_is_missing(spark):
    fact, dd, dc = star(spark, {"USD": [(day("2025-06-01"), "1")]})
    usd = dc.first()["currency_key"]
    fact = fact.union(table(spark, "fact_rate", [(20250601, 99, D("1"), None), (20250101, usd, D("1"), None),
                                                 (20250101, 99, D("1"), None)]))
    missing = {(r["rate_date_key"], r["currency_key"]): r["missing"]
               for r in star_ops.foreign_key_check(fact, dd, dc).collect()}
    assert missing == {(20250601, 99): "currency", (20250101, usd): "date", (20250101, 99): "both"}


def test_per_unit_rate_follows_each_days_nominal(spark):
    ods = table(spark, "ods_rates", [(day(d), "AMD", "051", "R1", "Dram", nominal, D(value), None) for d, nominal, value in [
        ("2025-06-01", 1, "0.2001"), ("2025-06-02", 10, "2.001"), ("2025-06-03", 3, "2"), ("2025-06-04", 0, "2"),
        ("2025-06-05", None, "2"), ("2025-06-06", 7, "0")]])
    found = [r["unit_rate"] for r in reports.per_unit_rates(ods).orderBy("rate_date").collect()]
    assert found == [D("0.2001"), D("0.2001"), D("0.6666666667"), None, None, D("0")]
