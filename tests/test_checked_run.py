"""A table's new version is published only if its keys hold."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import WAREHOUSE_TABLES, rows_of_spark
from fxstar.plans import queries
from fxstar.plans.checked import CHECKED_KEYS, CheckedWarehouse, checked_daily_run_job, offer
from fxstar.storage import read_table

STAR = ["dim_date", "dim_currency", "fact_rate"]


@pytest.fixture()
def with_orphan(spark, small, scratch):
    """The smallest tables, with a made-up fact whose currency is unknown."""
    for name in WAREHOUSE_TABLES:
        if name != "fact_rate":
            Path(scratch, f"{name}.parquet").symlink_to(f"{small}/{name}.parquet")
    fact = read_table(spark, small, "fact_rate")
    orphan = fact.limit(1).withColumn("currency_key", F.lit(-1).cast("long"))
    fact.unionByName(orphan).write.parquet(f"{scratch}/fact_rate.parquet")
    return scratch


def run(spark, folder, root):
    wh = CheckedWarehouse(spark, root, base=folder)
    as_of = queries.ods_clock(spark, folder)
    report = checked_daily_run_job(wh, as_of, queries.midnight_after(as_of)).collect()
    return wh, {r["table_name"]: r for r in report}


def test_sound_tables_are_published_as_the_plain_jobs_write_them(spark, small, scratch):
    wh, report = run(spark, small, f"{scratch}/warehouse")
    assert set(report) == set(CHECKED_KEYS) and all(r["published"] for r in report.values())
    assert all(r["n_rows"] == wh.read(name).count() for name, r in report.items())
    as_of = queries.ods_clock(spark, small)
    run_ts = queries.midnight_after(as_of)
    assert rows_of_spark(wh.read("raw_rates")) == rows_of_spark(queries.ingest_rates(spark, small, run_ts=run_ts))
    assert rows_of_spark(wh.read("stg_rates")) == rows_of_spark(queries.staging_upsert(spark, small, run_ts=run_ts))
    assert wh.read("fact_rate").count() == report["fact_rate"]["n_rows"] > read_table(spark, small, "fact_rate").count()


def test_an_orphan_fact_holds_back_the_whole_star(spark, with_orphan, scratch):
    wh, report = run(spark, with_orphan, f"{scratch}/warehouse")
    assert report["fact_rate"]["orphan_rows"] == 1
    assert {name for name, r in report.items() if not r["published"]} == set(STAR)
    for name in STAR:
        assert rows_of_spark(wh.read(name)) == rows_of_spark(read_table(spark, with_orphan, name))


def test_a_doubled_key_leaves_the_old_version_in_place(spark, small, scratch):
    doubled = read_table(spark, small, "ods_rates").orderBy("rate_date", "char_code").limit(1)
    wh = CheckedWarehouse(spark, f"{scratch}/warehouse", base=small)
    before = rows_of_spark(wh.read("ods_rates"))
    broken = wh.write_version("ods_rates", wh.read("ods_rates").unionByName(doubled))
    assert [tuple(r) for r in offer(wh, {"ods_rates": broken})] == [("ods_rates", False, 1, 0, len(before))]
    assert rows_of_spark(wh.read("ods_rates")) == before
    mended = wh.write_version("ods_rates", wh.read("ods_rates").withColumn("name", F.lit("x")))
    assert offer(wh, {"ods_rates": mended})[0][1] and wh.read("ods_rates").where("name = 'x'").count() == len(before)
