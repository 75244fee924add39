"""The warehouse jobs, each a set-based Spark job over a :class:`Warehouse`.

Every job reads the newest version of its input tables, writes the next
version of its outputs, and can be re-run: upserts with the same input give
the same rows, and alert detection adds nothing the second time.

``as_of`` (a date) and ``run_ts`` (a timestamp) are explicit so that runs
are reproducible; they stand for "today" and "now".
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fxstar import schemas
from fxstar.functions.calendar import trailing_cutoff
from fxstar.operators import cdc, marts, recovery, star
from fxstar.operators.keys import max_key
from fxstar.operators.upsert import keyed_upsert, pick_per_key
from fxstar.plans.warehouse import MONTH, Warehouse
from fxstar.sources import feed
from fxstar.storage import new_folder

RATE_KEY = ["rate_date", "char_code"]
RAW_BUSINESS = ["val_id", "num_code", "nominal", "name", "value"]
ODS_BUSINESS = ["num_code", "val_id", "name", "nominal", "value"]
ROW_ORDER = ["fetched_at", "doc_id", "pos"]


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- ingest (feed -> raw)

def archive_rows(judged: DataFrame, load_ts) -> DataFrame:
    """Latest archivable payload per requested date, stamped ``load_ts``.

    ``load_ts`` is a column over the picked fetch (``fetched_at`` for a
    replay) or a literal run time.
    """
    # Archivable fetches order after the others, so a date's pick is its latest
    # archivable fetch whenever it has one; dates without one are dropped after.
    latest = pick_per_key(judged, ["rate_date"], ["archived", "fetched_at", "doc_id"],
                          ["archived", "doc_id", "payload", "fetched_at"])
    return latest.where(F.col("archived")).select("rate_date", "doc_id", "payload", load_ts.alias("load_ts"),
                                                  "fetched_at")


def upsert_archive(payloads: DataFrame, rows: DataFrame, only_newer: bool = False) -> DataFrame:
    """Replace each date's archived payload by the run's one.

    With ``only_newer`` a stored payload is replaced only by a fetch with a
    greater ``(fetched_at, doc_id)``, so fetches may arrive in any order.
    """
    condition = None
    if only_newer:
        stored = F.struct(F.col("t_fetched_at"), F.col("t_doc_id"))
        offered = F.struct(F.col("s_fetched_at"), F.col("s_doc_id"))
        condition = F.col("t_fetched_at").isNull() | (offered > stored)
    return keyed_upsert(payloads, rows, ["rate_date"],
                        update={"doc_id": "doc_id", "payload": "payload", "load_ts": "load_ts",
                                "fetched_at": "fetched_at"},
                        condition=condition)


def archive_payloads(wh: Warehouse, rows: DataFrame, only_newer: bool = False) -> None:
    """Archive the payloads of ``rows`` (one per date); months without one are neither read nor written."""
    wh.upsert_months("payloads", wh.stage("archive", rows), lambda stored, offered: upsert_archive(stored, offered, only_newer))


def quarantine_rejected(wh: Warehouse, judged: DataFrame) -> None:
    """Add the rejected fetches among ``judged`` to the quarantine, where each stays once, whatever run it came from."""
    known = wh.read("feed_quarantine").select("doc_id")
    rejected = judged.where(F.col("verdict") != "accepted").join(known, "doc_id", "left_anti")
    wh.append("feed_quarantine", wh.stage("rejected", rejected.select(*[f.name for f in schemas.FEED_QUARANTINE.fields])))


def latest_feed_rows(rows: DataFrame, load_ts) -> DataFrame:
    """Last write per key among accepted rows, in (fetched_at, doc_id, pos) order."""
    latest = pick_per_key(rows, RATE_KEY, ROW_ORDER, [*RAW_BUSINESS, "fetched_at"])
    return latest.select(*RATE_KEY, *RAW_BUSINESS, load_ts.alias("load_ts"))


def upsert_raw(raw: DataFrame, rows: DataFrame) -> DataFrame:
    return keyed_upsert(raw, rows, RATE_KEY,
                        update={c: c for c in [*RAW_BUSINESS, "load_ts"]})


def loaded_rows(docs: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The raw rows that loading the accepted documents of ``docs`` writes, one per key."""
    return latest_feed_rows(feed.accepted_rows(feed.judged_documents(docs)), _ts(run_ts))


def ingest_rates(raw: DataFrame, docs: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """raw_rates after loading the accepted documents (no I/O)."""
    return upsert_raw(raw, loaded_rows(docs, run_ts))


class RejectedFetches(ValueError):
    """A strict ingest met fetches that break the raw table's rules."""


def ingest_rates_job(wh: Warehouse, docs: DataFrame, run_ts: dt.datetime, strict: bool = False,
                     publish_to: str | None = None, changes: DataFrame | None = None) -> dict:
    """Archive payloads, quarantine rejected fetches and upsert accepted rows.

    With ``strict``, a successful fetch whose document is malformed, holds
    undecodable bytes or breaks a row rule fails the run before anything
    is written, instead of being quarantined.

    raw_rates is kept by month and only the months holding accepted rows
    are rewritten. Returns the written tables, ``rows_parsed`` (the number
    of elements in accepted documents) and, if there is a topic prefix
    ``publish_to``, the ``published`` change records of the load.
    """
    # The parsed-row count is observed while the judged fetches are written.
    counted = Observation("ingest")
    judged = wh.stage("judged_docs", feed.judged_documents(docs).observe(
        counted, F.sum(F.when(F.col("verdict") == "accepted", F.col("n_elements"))).alias("rows_parsed")))
    if strict:
        broken = judged.where(F.col("verdict").isin("malformed", "bad_bytes", "bad_row"))
        first = broken.orderBy("doc_id").select("doc_id", "verdict").first()
        if first is not None:
            raise RejectedFetches(f"{broken.count()} fetches break the rules, first doc_id {first['doc_id']} "
                                  f"({first['verdict']})")
    quarantine_rejected(wh, judged)
    archive_payloads(wh, archive_rows(judged, _ts(run_ts)))
    rows = wh.stage("ingest_rows", latest_feed_rows(feed.accepted_rows(judged), _ts(run_ts)))
    wh.lay_out_by_month("raw_rates")
    published = None
    if publish_to:
        # Published before the table changes: a run that stops in between finds the same changes again.
        stored = wh.read_months("raw_rates", wh.touched_months(rows))
        published = publish_changes(wh, wh.stage("load_events", cdc.load_events(stored, rows, with_before=True)), changes, run_ts,
                                    publish_to)
    wh.upsert_months("raw_rates", rows, upsert_raw)
    wh.drop_stages()
    return {"raw_rates": wh.read("raw_rates"), "payloads": wh.read("payloads"), "feed_quarantine": wh.read("feed_quarantine"),
            "rows_parsed": int(counted.get.get("rows_parsed") or 0), "published": published}


PUBLISHED = "rate_date date, char_code string, op string, lsn bigint, topic string, msg_key string, msg_value string"


def publish_changes(wh: Warehouse, events: DataFrame, changes: DataFrame | None, run_ts: dt.datetime, prefix: str) -> DataFrame:
    """Write the change records of ``events`` as JSON lines into the warehouse's topic folder, and return them read back.

    Their log positions lie above those of the landed ``changes`` and of all earlier
    runs, whose last position is kept in a table.
    """
    known = wh.read_raw("log_positions") if wh.location("log_positions") else None
    last = max(cdc.last_position(changes) if changes is not None else 0, max_key(known, "lsn") if known is not None else 0)
    # The positions are taken before they are used, so that a run that stops never shares them with the next.
    taken = wh.spark.createDataFrame([(last + events.count(), run_ts)], "lsn bigint, taken_at timestamp")
    wh.write("log_positions", taken)
    path = new_folder(f"{wh.root}/_topic", prefix)
    # Envelopes repeat their field names in every record, and shrink to about a tenth.
    cdc.change_records(events, run_ts, last, prefix).write.option("compression", "gzip").json(path)
    return wh.spark.read.schema(PUBLISHED).json(path)


def live_catchup_job(wh: Warehouse, fetch: Callable[[list[dt.date]], DataFrame], start: dt.date, end: dt.date,
                     run_ts: dt.datetime) -> dict:
    """Fetch and ingest the dates in ``[start, end]`` that have no raw rate yet.

    ``fetch`` returns the fetches of the dates it is given, such as
    :func:`fxstar.sources.live.fetch_dates`; it is not called when every date
    is loaded. A date whose document is rejected is asked for again next time.
    Returns what the ingest returns, and the dates ``requested``.
    """
    # One entry per calendar day of the window.
    dates = [row[0] for row in feed.backfill_dates(wh.read("raw_rates"), start, end).orderBy("rate_date").collect()]
    if not dates:
        return {"raw_rates": wh.read("raw_rates"), "rows_parsed": 0, "requested": []}
    return {**ingest_rates_job(wh, fetch(dates), run_ts), "requested": dates}


def catchup_job(wh: Warehouse, docs: DataFrame) -> dict:
    """Replay of one ingest run per fetch, in (fetched_at, doc_id) order.

    Runs are applied in one set-based pass with the same result as applying
    them one at a time: each key ends with its last accepted writer's row
    stamped with that fetch's time, each date's archive with its last
    archivable fetch. Returns the tables and each run's parsed row count.
    """
    judged = wh.stage("judged_docs", feed.judged_documents(docs))
    archive_payloads(wh, archive_rows(judged, F.col("fetched_at")))
    rows = wh.stage("catchup_rows", latest_feed_rows(feed.accepted_rows(judged), F.col("fetched_at")))
    wh.upsert_months("raw_rates", rows, upsert_raw)
    counts = judged.select("doc_id", "fetched_at", "verdict",
                           F.when(F.col("verdict") == "accepted", F.col("n_elements"))
                           .otherwise(0).cast("long").alias("rows_parsed"))
    runs = wh.write("catchup_runs", counts)
    wh.drop_stages()
    return {"raw_rates": wh.read("raw_rates"), "payloads": wh.read("payloads"), "runs": runs}


# ---------------------------------------------------------------- staging -> ODS -> star

def refresh_ods(ods: DataFrame, stg: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Merge all of staging into ODS, restamping every staged key."""
    ts = _ts(run_ts)
    return keyed_upsert(ods, stg.select(*RATE_KEY, *ODS_BUSINESS), RATE_KEY,
                        update={**{c: c for c in ODS_BUSINESS}, "load_ts": ts},
                        insert={"load_ts": ts})


def refresh_ods_job(wh: Warehouse, run_ts: dt.datetime) -> dict:
    ods = wh.write("ods_rates", refresh_ods(wh.read("ods_rates"), wh.read("stg_rates"), run_ts))
    return {"ods_rates": ods, "ods_rows": ods.count()}


def load_star_job(wh: Warehouse, as_of: dt.date, run_ts: dt.datetime) -> dict:
    """Calendar and currency dimensions first, then the fact, laid out by month."""
    ods = wh.read("ods_rates")
    dim_date = wh.write("dim_date", star.dim_date_upsert(wh.read("dim_date"), ods))
    dim_currency = wh.write("dim_currency", star.dim_currency_scd1(wh.read("dim_currency"), ods, as_of))
    fact = star.fact_upsert(wh.read("fact_rate"), ods, dim_date, dim_currency, run_ts)
    fact = wh.write("fact_rate", star.with_month_key(fact), partition_by=["month_key"],
                    sort_within=["currency_key", "rate_date_key"])
    return {"dim_date": dim_date, "dim_currency": dim_currency, "fact_rate": fact,
            "fact_rows_offered": ods.count()}


def star_output(fact: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Fact rows that have a currency row, with its code."""
    return star.facts_with_codes(fact, dim_currency).select(
        "rate_date_key", "char_code", "currency_key", "rate_value", "load_ts")


# ---------------------------------------------------------------- marts and alerts

def refresh_top_mart_job(wh: Warehouse, as_of: dt.date, run_ts: dt.datetime, k: int = 5) -> DataFrame:
    mart = marts.refresh_top_mart(wh.read("top_rates"), wh.read_raw("fact_rate"), wh.read("dim_date"),
                                  wh.read("dim_currency"), as_of, run_ts, k)
    return wh.write("top_rates", mart)


def mart_backfill_job(wh: Warehouse, first: dt.date, last: dt.date, k: int = 5) -> DataFrame:
    """Replay the mart refresh for each day in ``[first, last]``, writing after each run.

    Facts do not change between runs, so the ranked months from
    ``cutoff(first)`` on are computed once; each run keeps the months before
    its own cutoff and replaces the rest, stamped with its own run time.
    """
    recent = marts.recent_facts(wh.read_raw("fact_rate"), trailing_cutoff(first))
    star_rows = star.star_join(recent, wh.read("dim_date"), wh.read("dim_currency"))
    ranked = wh.stage("mart_ranked", marts.top_k_with_ties(
        marts.monthly_avg(marts.trailing_months(star_rows, first)), k))
    mart = wh.read("top_rates")
    day = first
    while day <= last:
        run_ts = dt.datetime.combine(day, dt.time(0, 0), tzinfo=dt.timezone.utc)
        cutoff = trailing_cutoff(day)
        fresh = ranked.where(F.col("month_start") >= F.lit(cutoff)).withColumn("refreshed_at", _ts(run_ts))
        mart = wh.write("top_rates", marts.mart_replace(mart, fresh, cutoff))
        day += dt.timedelta(days=1)
    return mart


def detect_alerts_job(wh: Warehouse, run_ts: dt.datetime,
                      threshold: Decimal = marts.DEFAULT_THRESHOLD) -> dict:
    """Append this run's new alerts; return them and the stored total."""
    return append_alerts(wh, marts.unstored_alerts(wh.read("fact_rate"), wh.read("dim_date"), wh.read("dim_currency"),
                                                   wh.read("rate_alerts"), threshold), run_ts)


def detect_alerts_in_months(wh: Warehouse, months: list[int], run_ts: dt.datetime,
                            threshold: Decimal = marts.DEFAULT_THRESHOLD) -> dict:
    """``detect_alerts_job`` for a fact of which only ``months`` changed since the last call.

    Of other months it reads their edges alone, one short row per currency. The
    first call stores the edges of all months and looks through them all.
    """
    def look(fact: DataFrame, edges: DataFrame) -> dict:
        previous = marts.previous_rate_in_months(fact, edges, months, wh.read("dim_currency"))
        rises = marts.jump_filter(previous, wh.read("dim_date"), threshold)
        return append_alerts(wh, marts.not_stored(rises, wh.read("rate_alerts")), run_ts)

    wh.lay_out_by_month("fact_rate", "rate_date_key")
    if wh.location("month_edges") is None:
        fact = wh.read("fact_rate")
        months = wh.touched_months(fact, "rate_date_key")
        edges = wh.stage("month_edges", marts.month_edges(fact))
        found = look(fact, edges)
        # Stored last: a run that stops before this looks through all months again.
        wh.write("month_edges", edges, partition_by=[MONTH])
        return found
    fact = wh.read_months("fact_rate", months)
    wh.replace_partitions("month_edges", marts.month_edges(fact), MONTH)
    return look(fact, wh.read_partitioned("month_edges", MONTH))


def append_alerts(wh: Warehouse, fresh: DataFrame, run_ts: dt.datetime) -> dict:
    """Number and append ``fresh`` alerts; return them and the stored total."""
    stored = wh.read("rate_alerts")
    # Numbering reads its input twice, so the few new alerts are written first.
    found = wh.stage("found_alerts", fresh)
    added = wh.stage("new_alerts", marts.numbered_alerts(found, stored, run_ts))
    alerts = wh.append("rate_alerts", added)
    return {"new_alerts": added, "rate_alerts": alerts, "alerts_total": alerts.count()}


# ---------------------------------------------------------------- change replication and the daily chain

def replicate_batch_job(wh: Warehouse, changes: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Apply landed change records to the months of staging that they touch."""
    latest = cdc.latest_change_per_key(changes)
    if not wh.is_partitioned("stg_rates"):
        # Laying staging out by month writes all of it, so the changes go in on the way.
        return wh.write_by_month("stg_rates", cdc.apply_to_staging(wh.read("stg_rates"), latest, run_ts))
    latest = wh.stage("latest_changes", latest)
    wh.upsert_months("stg_rates", latest, lambda stg, rows: cdc.apply_to_staging(stg, rows, run_ts))
    wh.drop_stages()
    return wh.read("stg_rates")


def resync_staging_job(wh: Warehouse, run_ts: dt.datetime, read_lsn: int | None) -> DataFrame:
    """Bring staging back in line with the raw table, as it was read at log position ``read_lsn``.

    Only months whose digests differ are compared row by row, and only months
    with a row to repair are written. Nothing is deleted from staging.
    """
    raw, stg = wh.read("raw_rates"), wh.read("stg_rates")
    # One entry per calendar month at most.
    months = [row[0] for row in recovery.differing_months(raw, stg).where("month_start is not null").collect()]
    in_months = F.trunc("rate_date", "month").isin(months)
    repairs = wh.stage("repairs", recovery.staging_repairs(raw.where(in_months), stg.where(in_months), read_lsn))
    wh.upsert_months("stg_rates", repairs, lambda stored, rows: recovery.repair_staging(stored, rows, run_ts))
    wh.drop_stages()
    return wh.read("stg_rates")


def daily_run_job(wh: Warehouse, as_of: dt.date, run_ts: dt.datetime,
                  threshold: Decimal = marts.DEFAULT_THRESHOLD) -> DataFrame:
    """The whole daily chain; returns one row per step with its count."""
    changes = wh.read("rate_changes")
    ingest = ingest_rates_job(wh, wh.read("rate_docs"), run_ts, publish_to="rawsrc", changes=changes)
    # This run's own records join those that have landed.
    replicate_batch_job(wh, changes.unionByName(cdc.as_landed(ingest["published"], run_ts)), run_ts)
    stg = wh.read("stg_rates")
    ods = refresh_ods_job(wh, run_ts)
    loaded = load_star_job(wh, as_of, run_ts)
    refresh_top_mart_job(wh, as_of, run_ts)
    alerts = detect_alerts_job(wh, run_ts, threshold)
    rows = [("ingest_rates", "rows_parsed", ingest["rows_parsed"]),
            ("replicate_changes", "stg_rows", stg.count()),
            ("refresh_ods", "ods_rows", ods["ods_rows"]),
            ("load_star", "fact_rows_offered", loaded["fact_rows_offered"]),
            ("refresh_top_mart", "mart_rows", wh.read("top_rates").count()),
            ("detect_alerts", "alerts_total", alerts["alerts_total"])]
    wh.drop_stages()
    return wh.spark.createDataFrame(rows, "step string, metric string, value bigint")
