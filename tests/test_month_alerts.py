"""Alerts looked for in changed months equal those of all history."""

from __future__ import annotations

from builders import day, facts, star, ts
from fxstar.operators import marts
from fxstar.operators.star import write_facts
from fxstar.plans import jobs
from fxstar.plans.warehouse import Warehouse

RUN = ts("2024-06-01T00:00:00")


def test_changed_months_give_the_alerts_of_all_history(spark, scratch):
    days = [day(f"2024-{m:02d}-{d:02d}") for m in range(1, 6) for d in (1, 15, 28)]
    series = {"AAA": [(d, "100") for d in days], "BBB": [(days[0], "100"), (days[-1], "104")], "CCC": [(days[3], "0"), (days[4], "7")]}
    fact, dim_date, dim_currency = star(spark, series)
    wh = Warehouse(spark, scratch)
    for name, rows in (("fact_rate", fact), ("dim_date", dim_date), ("dim_currency", dim_currency)):
        wh.write(name, rows)
    steps = [
        ({}, set()),
        ({"AAA": [(days[5], "90")]}, {("AAA", days[6])}),                # the next month's first rate is now a rise
        ({"AAA": [(days[7], "110")], "BBB": [(days[4], "95")]}, {("AAA", days[7]), ("BBB", days[-1])}),  # across empty months
        ({"CCC": [(days[5], "8")]}, {("CCC", days[5])}),
    ]
    for changes, expected in steps:
        months = []
        if changes:
            new = facts(spark, dim_currency, changes)
            months = wh.upsert_months("fact_rate", new, lambda old, rows: write_facts(old, rows, RUN), date_col="rate_date_key")
        tables = [wh.read(name) for name in ("fact_rate", "dim_date", "dim_currency", "rate_alerts")]
        whole = sorted(tuple(r) for r in marts.unstored_alerts(*tables).collect())
        added = jobs.detect_alerts_in_months(wh, months, RUN)["new_alerts"]
        found = sorted(tuple(r) for r in added.select("rate_date", "char_code", "change_pct", "prev_value", "new_value").collect())
        assert found == whole and {(r[1], r[0]) for r in found} == expected
        wh.drop_stages()
