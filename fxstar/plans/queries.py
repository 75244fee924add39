"""Every job and operator as a query over a folder of warehouse tables.

Each function takes ``(spark, folder)``, where ``folder`` holds one Parquet
table per name (``<folder>/<name>.parquet``), and returns a DataFrame.
Jobs that write tables write into a fresh warehouse under the session's
shared work folder (``spark.checkpoint.dir``); the given folder is only
read.

Parameters that stand for "today" and "now" default to the data: ``as_of``
is the latest date in the tables the query reads, and ``run_ts`` is
midnight UTC after it. Explicit values can be passed as keywords.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.operators import cdc, marts, rates, recovery, reports, star
from fxstar.operators.checks import unique_key_check as unique_key_report
from fxstar.plans import jobs
from fxstar.plans.checked import CheckedWarehouse, checked_daily_run_job
from fxstar.plans.warehouse import Warehouse
from fxstar.session import work_root
from fxstar.sources import changes as chg
from fxstar.sources import feed
from fxstar.functions.calendar import trailing_cutoff, utc_day
from fxstar.storage import new_folder, read_table

UTC = dt.timezone.utc


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _latest(df: DataFrame, col: str):
    return df.agg(F.max(col)).first()[0]


def midnight_after(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0, 0), tzinfo=UTC)


def _latest_day(df: DataFrame, col: str) -> dt.date:
    """Latest UTC calendar day of a date or timestamp column."""
    day = F.col(col) if df.schema[col].dataType.typeName() == "date" else utc_day(F.col(col))
    return df.agg(F.max(day)).first()[0]


def star_clock(spark: SparkSession, folder: str) -> dt.date:
    """Latest calendar day of the star schema."""
    return _latest_day(_t(spark, folder, "dim_date"), "full_date")


def ods_clock(spark: SparkSession, folder: str) -> dt.date:
    """Latest rate date of the operational store."""
    return _latest_day(_t(spark, folder, "ods_rates"), "rate_date")


def feed_clock(spark: SparkSession, folder: str) -> dt.date:
    """UTC day of the latest landed fetch."""
    return _latest_day(_t(spark, folder, "rate_docs"), "fetched_at")


def stage_clock(spark: SparkSession, folder: str) -> dt.date:
    """UTC day of the latest landed change record."""
    return _latest_day(_t(spark, folder, "rate_changes"), "kafka_ts")


SQL_FOLDER = Path(__file__).with_name("sql")


def query_sql(name: str) -> str:
    """Plain SQL stating what query ``name`` returns with its default parameters.

    The statements read the given tables as views named after them and
    serve as an independent check of the DataFrame implementation.
    """
    return (SQL_FOLDER / f"{name}.sql").read_text()


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A fresh warehouse whose tables start as those of ``folder``."""
    return Warehouse(spark, new_folder(work_root(spark), "warehouse"), base=folder.rstrip("/"))


def _star_tables(spark, folder):
    return _t(spark, folder, "fact_rate"), _t(spark, folder, "dim_date"), _t(spark, folder, "dim_currency")


# ---------------------------------------------------------------- star schema reads

def star_join(spark: SparkSession, folder: str) -> DataFrame:
    return star.star_join(*_star_tables(spark, folder))


def trailing_months(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or star_clock(spark, folder)
    fact, dim_date, dim_currency = _star_tables(spark, folder)
    recent = marts.recent_facts(fact, trailing_cutoff(as_of))
    rows = marts.trailing_months(star.star_join(recent, dim_date, dim_currency), as_of)
    return rows.select("full_date", "month_start", "char_code", "rate_value")


def monthly_avg(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_avg(star.star_join(*_star_tables(spark, folder)))


def monthly_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_dense_rank(marts.monthly_avg(star.star_join(*_star_tables(spark, folder))))


def top_k_with_ties(spark: SparkSession, folder: str, k: int = marts.DEFAULT_K) -> DataFrame:
    return marts.top_k_with_ties(marts.monthly_avg(star.star_join(*_star_tables(spark, folder))), k)


def previous_rate(spark: SparkSession, folder: str) -> DataFrame:
    return marts.previous_rate(_t(spark, folder, "fact_rate"), _t(spark, folder, "dim_currency"))


def relative_change(spark: SparkSession, folder: str) -> DataFrame:
    return marts.relative_change(previous_rate(spark, folder))


def jump_filter(spark: SparkSession, folder: str,
                threshold: Decimal = marts.DEFAULT_THRESHOLD) -> DataFrame:
    return marts.jump_filter(previous_rate(spark, folder), _t(spark, folder, "dim_date"), threshold)


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return star.foreign_key_check(*_star_tables(spark, folder))


def fact_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    fact, dim_date, dim_currency = _star_tables(spark, folder)
    return star.fact_coverage_check(_t(spark, folder, "ods_rates"), dim_date, dim_currency, fact)


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return unique_key_report({name: _t(spark, folder, name) for name in
                              ["rate_docs", "raw_rates", "stg_rates", "ods_rates", "dim_currency",
                               "dim_date", "fact_rate", "rate_alerts", "top_rates"]})


def mart_drift_check(spark: SparkSession, folder: str, k: int = marts.DEFAULT_K) -> DataFrame:
    return reports.mart_drift_check(_t(spark, folder, "top_rates"), *_star_tables(spark, folder), k)


def series_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_gap_report(_t(spark, folder, "fact_rate"), _t(spark, folder, "dim_currency"))


def alert_staleness_report(spark: SparkSession, folder: str,
                           threshold: Decimal = marts.DEFAULT_THRESHOLD) -> DataFrame:
    return reports.alert_staleness_report(_t(spark, folder, "rate_alerts"), *_star_tables(spark, folder),
                                          threshold)


def change_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.change_lag_report(chg.change_candidates(_t(spark, folder, "rate_changes"), distinct=True))


def currency_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.currency_attribute_history(_t(spark, folder, "ods_rates"))


def rate_movements(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Each currency's latest rate per unit, and its changes over a day, a week, a month and a year."""
    return rates.rate_movements(_t(spark, folder, "ods_rates"), as_of or ods_clock(spark, folder))


def cross_rates(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Every stored rate in the currency ``base``, by default the one with the most rows."""
    ods = _t(spark, folder, "ods_rates")
    return rates.cross_rates(ods, base or rates.most_quoted(ods) or "")


def per_unit_rate_view(spark: SparkSession, folder: str) -> DataFrame:
    return reports.per_unit_rates(_t(spark, folder, "ods_rates"))


# ---------------------------------------------------------------- marts and alerts (jobs)

def refresh_top_mart(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                     run_ts: dt.datetime | None = None, k: int = marts.DEFAULT_K) -> DataFrame:
    as_of = as_of or star_clock(spark, folder)
    return jobs.refresh_top_mart_job(warehouse(spark, folder), as_of, run_ts or midnight_after(as_of), k)


def mart_backfill_replay(spark: SparkSession, folder: str, first: dt.date | None = None,
                         last: dt.date | None = None, k: int = marts.DEFAULT_K) -> DataFrame:
    """Default period: the seven days ending on the star's latest day."""
    last = last or star_clock(spark, folder)
    first = first or last - dt.timedelta(days=6)
    return jobs.mart_backfill_job(warehouse(spark, folder), first, last, k)


def detect_alerts(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None,
                  threshold: Decimal = marts.DEFAULT_THRESHOLD) -> DataFrame:
    run_ts = run_ts or midnight_after(star_clock(spark, folder))
    return jobs.detect_alerts_job(warehouse(spark, folder), run_ts, threshold)["new_alerts"]


def alert_append(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None,
                 threshold: Decimal = marts.DEFAULT_THRESHOLD) -> DataFrame:
    run_ts = run_ts or midnight_after(star_clock(spark, folder))
    return jobs.detect_alerts_job(warehouse(spark, folder), run_ts, threshold)["rate_alerts"]


# ---------------------------------------------------------------- ODS -> star

def dim_date_derive(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_date_derive(_t(spark, folder, "ods_rates"))


def dim_date_upsert(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return wh.write("dim_date", star.dim_date_upsert(wh.read("dim_date"), wh.read("ods_rates")))


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return star.first_per_key(_t(spark, folder, "ods_rates"))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return star.surrogate_keys(_t(spark, folder, "ods_rates"), _t(spark, folder, "dim_currency"))


def dim_currency_scd1(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or ods_clock(spark, folder)
    wh = warehouse(spark, folder)
    return wh.write("dim_currency", star.dim_currency_scd1(wh.read("dim_currency"), wh.read("ods_rates"), as_of))


def surrogate_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return star.surrogate_lookup(_t(spark, folder, "ods_rates"), _t(spark, folder, "dim_date"),
                                 _t(spark, folder, "dim_currency"))


def fact_upsert(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = run_ts or midnight_after(ods_clock(spark, folder))
    wh = warehouse(spark, folder)
    fact = star.fact_upsert(wh.read("fact_rate"), wh.read("ods_rates"), wh.read("dim_date"),
                            wh.read("dim_currency"), run_ts)
    return wh.write("fact_rate", fact)


def fact_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """The fact laid out by ``month_key``, read back with the partition column."""
    wh = warehouse(spark, folder)
    wh.write("fact_rate", star.with_month_key(wh.read("fact_rate")), partition_by=["month_key"],
             sort_within=["currency_key", "rate_date_key"])
    return wh.read_raw("fact_rate").select("rate_date_key", "currency_key", "rate_value", "load_ts",
                                           F.col("month_key").cast("int"))


def load_star(spark: SparkSession, folder: str, as_of: dt.date | None = None,
              run_ts: dt.datetime | None = None) -> DataFrame:
    as_of = as_of or ods_clock(spark, folder)
    out = jobs.load_star_job(warehouse(spark, folder), as_of, run_ts or midnight_after(as_of))
    return jobs.star_output(out["fact_rate"], out["dim_currency"])


def star_rebuild(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """The star schema built anew from the operational store alone."""
    as_of = as_of or ods_clock(spark, folder)
    wh = warehouse(spark, folder)
    for name in ["dim_date", "dim_currency", "fact_rate"]:
        wh.write(name, wh.read(name).limit(0))
    out = jobs.load_star_job(wh, as_of, run_ts or midnight_after(as_of))
    return jobs.star_output(out["fact_rate"], out["dim_currency"])


def refresh_ods(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = run_ts or midnight_after(stage_clock(spark, folder))
    return jobs.refresh_ods_job(warehouse(spark, folder), run_ts)["ods_rates"]


# ---------------------------------------------------------------- feed

def feed_scan(spark: SparkSession, folder: str, start: dt.date | None = None,
              end: dt.date | None = None) -> DataFrame:
    docs = _t(spark, folder, "rate_docs")
    if start is None or end is None:
        lo, hi = docs.agg(F.min("rate_date"), F.max("rate_date")).first()
        start, end = start or lo, end or hi
    return feed.feed_scan(docs, start, end)


def backfill_dates(spark: SparkSession, folder: str, start: dt.date | None = None,
                   end: dt.date | None = None) -> DataFrame:
    """Default window: the first raw rate date to the last requested date."""
    raw = _t(spark, folder, "raw_rates")
    start = start or raw.agg(F.min("rate_date")).first()[0]
    end = end or _latest(_t(spark, folder, "rate_docs"), "rate_date")
    return feed.backfill_dates(raw, start, end)


def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    return feed.payload_decode(_t(spark, folder, "rate_docs"))


def _shred(spark, folder):
    return feed.xml_shred(feed.judged_documents(_t(spark, folder, "rate_docs")))


def xml_shred(spark: SparkSession, folder: str) -> DataFrame:
    return _shred(spark, folder).select(*feed.SHRED_COLUMNS)


def nominal_coerce(spark: SparkSession, folder: str) -> DataFrame:
    return feed.nominal_coerce(_shred(spark, folder))


def value_coerce(spark: SparkSession, folder: str) -> DataFrame:
    return feed.value_coerce(_shred(spark, folder))


def row_contract(spark: SparkSession, folder: str) -> DataFrame:
    return feed.row_contract(_shred(spark, folder))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    judged = wh.stage("judged_docs", feed.judged_documents(wh.read("rate_docs")).select(
        "doc_id", "rate_date", "fetched_at", "http_status", "verdict", "archived", "n_elements"))
    wh.write("feed_quarantine", judged.where(F.col("verdict") != "accepted"))
    return judged.select("doc_id", "rate_date", "verdict", "archived", "n_elements")


def archive_upsert(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = run_ts or midnight_after(feed_clock(spark, folder))
    wh = warehouse(spark, folder)
    judged = feed.judged_documents(wh.read("rate_docs"))
    jobs.archive_payloads(wh, jobs.archive_rows(judged, F.lit(run_ts).cast("timestamp")))
    return wh.read("payloads").select("rate_date", "doc_id", "payload", "load_ts")


def ingest_rates(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = run_ts or midnight_after(feed_clock(spark, folder))
    wh = warehouse(spark, folder)
    return jobs.ingest_rates_job(wh, wh.read("rate_docs"), run_ts)["raw_rates"]


def daily_catchup(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return jobs.catchup_job(wh, wh.read("rate_docs"))["raw_rates"]


FEED_START = dt.date(2025, 5, 18)  # the first date asked of the feed


def live_catchup(spark: SparkSession, folder: str, start: dt.date = FEED_START, end: dt.date | None = None,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """Raw rates after loading the missing dates only; the landed fetches stand for the live feed."""
    docs = _t(spark, folder, "rate_docs")
    end = end or _latest(docs, "rate_date")
    run_ts = run_ts or midnight_after(feed_clock(spark, folder))
    return jobs.live_catchup_job(warehouse(spark, folder), lambda dates: docs.where(F.col("rate_date").isin(dates)),
                                 start, end, run_ts)["raw_rates"]


# ---------------------------------------------------------------- change capture and apply

def cdc_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.cdc_snapshot(_t(spark, folder, "raw_rates"))


def cdc_publish(spark: SparkSession, folder: str, prefix: str = "rawsrc") -> DataFrame:
    """Snapshot records, also written as a folder of JSON lines (one topic)."""
    records = cdc.cdc_publish(_t(spark, folder, "raw_rates"), prefix)
    path = new_folder(work_root(spark), "topic")
    records.write.mode("overwrite").json(path)
    return spark.read.schema("topic string, msg_key string, msg_value string").json(path)


def cdc_capture(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = run_ts or midnight_after(feed_clock(spark, folder))
    old = _t(spark, folder, "raw_rates")
    return cdc.load_events(old, jobs.loaded_rows(_t(spark, folder, "rate_docs"), run_ts))


def publish_changes(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None, prefix: str = "rawsrc") -> DataFrame:
    """The change records that one feed load publishes, written to a topic folder."""
    run_ts = run_ts or midnight_after(feed_clock(spark, folder))
    wh = warehouse(spark, folder)
    return jobs.ingest_rates_job(wh, wh.read("rate_docs"), run_ts, publish_to=prefix, changes=wh.read("rate_changes"))["published"]


def cdc_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    return chg.cdc_unwrap(_t(spark, folder, "rate_changes"))


def cdc_filter(spark: SparkSession, folder: str) -> DataFrame:
    return chg.cdc_filter(_t(spark, folder, "rate_changes"))


def latest_change_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.latest_change_per_key(_t(spark, folder, "rate_changes"))


def staging_upsert(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = run_ts or midnight_after(stage_clock(spark, folder))
    wh = warehouse(spark, folder)
    return jobs.replicate_batch_job(wh, wh.read("rate_changes"), run_ts)


def replication_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.replication_reconcile(_t(spark, folder, "raw_rates"), _t(spark, folder, "stg_rates"))


def staging_resync(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None, read_lsn: int | None = None) -> DataFrame:
    """Staging after repairing what differs from the raw table, by default read at the last passed change."""
    run_ts = run_ts or midnight_after(stage_clock(spark, folder))
    wh = warehouse(spark, folder)
    if read_lsn is None:
        # Aggregated with a condition: a filter would parse every record twice.
        passed = chg.change_candidates(wh.read("rate_changes"))
        read_lsn = passed.agg(F.max(F.when(F.col("passed"), F.col("lsn")))).first()[0]
    return jobs.resync_staging_job(wh, run_ts, read_lsn)


def resume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that staging lacks, and whether resuming from the recorded offsets applies them."""
    candidates = warehouse(spark, folder).stage("changes", chg.change_candidates(_t(spark, folder, "rate_changes")))
    return recovery.unapplied_changes(candidates, _t(spark, folder, "applied_ranges"), _t(spark, folder, "stg_rates"))


def rate_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rate_version_history(chg.change_candidates(_t(spark, folder, "rate_changes")))


# ---------------------------------------------------------------- counts and the daily chain

def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts the jobs return, each computed on the given tables."""
    judged = feed.judged_documents(_t(spark, folder, "rate_docs"))
    parsed = judged.agg(
        F.lit("rows_parsed").alias("metric"),
        F.coalesce(F.sum(F.when(F.col("verdict") == "accepted", F.col("n_elements"))), F.lit(0))
        .cast("long").alias("value"))
    ods = _t(spark, folder, "ods_rates")
    stg = _t(spark, folder, "stg_rates")
    merged = jobs.refresh_ods(ods, stg, midnight_after(dt.date(1970, 1, 1)))
    ods_rows = merged.agg(F.lit("ods_rows").alias("metric"), F.count(F.lit(1)).cast("long").alias("value"))
    offered = ods.agg(F.lit("fact_rows_offered").alias("metric"), F.count(F.lit(1)).cast("long").alias("value"))
    fact, dim_date, dim_currency = _star_tables(spark, folder)
    alerts = _t(spark, folder, "rate_alerts")
    added = marts.new_alerts(fact, dim_date, dim_currency, alerts, midnight_after(dt.date(1970, 1, 1)))
    total = marts.alert_append(alerts, added).agg(
        F.lit("alerts_total").alias("metric"), F.count(F.lit(1)).cast("long").alias("value"))
    return parsed.unionByName(ods_rows).unionByName(offered).unionByName(total)


def warehouse_daily_run(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    as_of = as_of or feed_clock(spark, folder)
    return jobs.daily_run_job(warehouse(spark, folder), as_of, run_ts or midnight_after(as_of))


def checked_daily_run(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                      run_ts: dt.datetime | None = None) -> DataFrame:
    """Which tables the daily chain published, and the broken keys that held others back."""
    as_of = as_of or ods_clock(spark, folder)
    wh = CheckedWarehouse(spark, new_folder(work_root(spark), "warehouse"), base=folder.rstrip("/"))
    return checked_daily_run_job(wh, as_of, run_ts or midnight_after(as_of))
