"""Whole-table properties of the queries that have no plain-SQL statement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fxstar.plans import jobs, queries
from fxstar.sources.changes import cdc_unwrap
from fxstar.storage import read_table


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_published_records_decode_back_to_the_raw_table(spark, small):
    published = queries.cdc_publish(spark, small)
    landed = published.select("topic", F.lit(0).alias("kafka_partition"),
                              F.monotonically_increasing_id().alias("kafka_offset"),
                              F.lit(dt.datetime(2026, 1, 1)).alias("kafka_ts"), "msg_key", "msg_value")
    cols = ["rate_date", "val_id", "num_code", "char_code", "nominal", "name", "value", "load_ts"]
    assert _rows(cdc_unwrap(landed), cols) == _rows(read_table(spark, small, "raw_rates"), cols)


def test_load_counts_agree_with_the_queries_they_count(spark, small):
    counts = {r["metric"]: r["value"] for r in queries.load_counts(spark, small).collect()}
    verdicts = queries.feed_quarantine(spark, small)
    accepted = verdicts.where("verdict = 'accepted'").select("doc_id")
    parsed = queries.xml_shred(spark, small).join(accepted, "doc_id").count()
    assert counts == {"rows_parsed": parsed,
                      "ods_rows": queries.refresh_ods(spark, small).count(),
                      "fact_rows_offered": read_table(spark, small, "ods_rates").count(),
                      "alerts_total": queries.alert_append(spark, small).count()}


def test_star_rebuild_gives_one_fact_per_operational_row(spark, small):
    rebuilt = queries.star_rebuild(spark, small)
    ods = read_table(spark, small, "ods_rates")
    assert rebuilt.count() == ods.count()
    keys = rebuilt.select("char_code", "currency_key").distinct()
    assert keys.count() == keys.select("char_code").distinct().count() == keys.select("currency_key").distinct().count()
    expected = ods.select(F.date_format("rate_date", "yyyyMMdd").cast("int"), "char_code", "value")
    assert _rows(rebuilt, ["rate_date_key", "char_code", "rate_value"]) == _rows(expected)


def test_new_currency_keys_are_unused_and_known_keys_stay(spark, small):
    dim = read_table(spark, small, "dim_currency")
    after = queries.dim_currency_scd1(spark, small)
    old = {r["char_code"]: r["currency_key"] for r in dim.collect()}
    new = {r["char_code"]: r["currency_key"] for r in after.collect()}
    assert all(new[c] == k for c, k in old.items())
    fresh = [k for c, k in new.items() if c not in old]
    assert len(set(new.values())) == len(new) and all(k > max(old.values(), default=0) for k in fresh)


def test_a_second_alert_run_adds_nothing(spark, small):
    wh = queries.warehouse(spark, small)
    run = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    first = jobs.detect_alerts_job(wh, run)
    second = jobs.detect_alerts_job(wh, run)
    assert second["new_alerts"].count() == 0
    assert second["alerts_total"] == first["alerts_total"] == read_table(spark, small, "rate_alerts").count() \
        + first["new_alerts"].count()
    ids = first["rate_alerts"].select("alert_id")
    assert ids.distinct().count() == ids.count()


def test_partitioned_fact_reads_back_whole_and_prunes(spark, small):
    laid_out = queries.fact_partitioned_write(spark, small)
    fact = read_table(spark, small, "fact_rate")
    cols = ["rate_date_key", "currency_key", "rate_value", "load_ts"]
    assert _rows(laid_out, cols) == _rows(fact, cols)
    assert laid_out.where(F.col("month_key") != F.expr("rate_date_key div 100")).count() == 0
