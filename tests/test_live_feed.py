"""The live feed source, served from local files (documents made up for the test)."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from builders import D, day, table, ts
from fxstar.plans import jobs
from fxstar.plans.warehouse import Warehouse
from fxstar.sources import feed
from fxstar.sources.live import RateFeedSource, fetch_dates
from test_feed import document, valute


def test_live_feed_fetches_every_date_in_parallel_runs(spark, scratch):
    root = Path(scratch)
    for d in ["01/06/2025", "02/06/2025", "04/06/2025"]:
        path = root / f"{d}.xml"            # the dd/MM/yyyy date names nested folders
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(document(valute("USD", value="90,5"), date=d.replace("/", ".")))
    spark.dataSource.register(RateFeedSource)
    docs = (spark.read.format("ratefeed")
            .option("url", f"file://{scratch}/" + "{date}.xml")
            .option("start", "2025-06-01").option("end", "2025-06-04")
            .option("dates_per_partition", "3").option("run_id", "7").load())
    docs = docs.selectExpr("doc_id", "rate_date", "fetched_at", "http_status", "content")
    assert docs.rdd.getNumPartitions() == 2
    verdicts = {r["rate_date"]: r["verdict"] for r in feed.feed_quarantine(docs).collect()}
    assert verdicts == {dt.date(2025, 6, 1): "accepted", dt.date(2025, 6, 2): "accepted",
                        dt.date(2025, 6, 3): "http_error", dt.date(2025, 6, 4): "accepted"}
    assert sorted(r["doc_id"] for r in docs.collect())[0] == 7 * 10 ** 8 + 20250601


def test_catch_up_asks_for_missing_dates_only(spark, scratch):
    for d in ["01/06/2025", "02/06/2025"]:
        path = Path(scratch) / f"{d}.xml"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(document(valute("USD", value="90,5"), date=d.replace("/", ".")))
    wh = Warehouse(spark, f"{scratch}/warehouse")
    stored = (day("2025-06-01"), "R1", "001", "USD", 1, "Name", D("1"), ts("2025-06-01T10:00:00"))
    wh.write("raw_rates", table(spark, "raw_rates", [stored]))

    def catch_up(end):
        return jobs.live_catchup_job(wh, lambda dates: fetch_dates(spark, f"file://{scratch}/" + "{date}.xml", dates),
                                     day("2025-06-01"), day(end), ts("2025-06-04T00:00:00"))

    first = catch_up("2025-06-03")
    assert first["requested"] == [day("2025-06-02"), day("2025-06-03")] and first["rows_parsed"] == 1
    assert {r["rate_date"]: r["value"] for r in first["raw_rates"].collect()} == {
        day("2025-06-01"): D("1"), day("2025-06-02"): D("90.5")}
    assert catch_up("2025-06-02")["requested"] == []
    assert catch_up("2025-06-03")["requested"] == [day("2025-06-03")]
