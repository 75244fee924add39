"""The star schema kept current from the change topic, one micro-batch at a time.

A batch goes through staging, the operational store, both dimensions and the
fact, in that order, and touches only the months of its own dates. There is no
transaction around these tables. Instead every step can be repeated: it takes
*all* rows of staging whose key is in the batch, not just those that the batch
changed. So when a run stops between two tables, the batch is delivered again on
restart, finds staging up to date, and still carries its rows through the rest.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar import schemas
from fxstar.operators import cdc, star
from fxstar.operators.marts import DEFAULT_THRESHOLD
from fxstar.operators.upsert import keyed_upsert, pick_per_key
from fxstar.plans import jobs as batch_jobs
from fxstar.plans.warehouse import Warehouse
from fxstar.sources.changes import change_candidates
from fxstar.streaming.jobs import RATE_KEY, as_stream, run_until_caught_up

FIRST_ROWS = "first_rates"  # the earliest operational row of each currency, which names its attributes


def load_dimensions(wh: Warehouse, rows: DataFrame, as_of: dt.date) -> None:
    """Bring both dimensions up to date with ``rows`` of the operational store.

    A currency takes its attributes from its earliest row. That row is kept per
    currency, so that no batch has to look for it in all months.
    """
    wh.write("dim_date", star.dim_date_upsert(wh.read("dim_date"), rows))
    known = wh.read_raw(FIRST_ROWS)
    offered = pick_per_key(rows, ["char_code"], ["rate_date"], latest=False)
    earlier = F.col("s_rate_date") <= F.col("t_rate_date")
    first = wh.write(FIRST_ROWS, keyed_upsert(known, offered.select(*known.columns), ["char_code"],
                                              update={c: c for c in known.columns if c != "char_code"}, condition=earlier))
    touched = first.join(rows.select("char_code").distinct(), "char_code", "left_semi")
    wh.write("dim_currency", star.dim_currency_scd1(wh.read("dim_currency"), touched, as_of))


def start_star(wh: Warehouse, run_ts: dt.datetime) -> None:
    """Carry what staging holds already into the star schema, once per warehouse.

    The table of first rows is written last and marks that this is done.
    """
    if wh.location(FIRST_ROWS) is not None:
        return
    batch_jobs.refresh_ods_job(wh, run_ts)
    batch_jobs.load_star_job(wh, run_ts.date(), run_ts)
    for name in ("stg_rates", "ods_rates"):
        wh.lay_out_by_month(name)
    wh.write(FIRST_ROWS, pick_per_key(wh.read("ods_rates"), ["char_code"], ["rate_date"], latest=False).select(
        "char_code", "rate_date", *star.CURRENCY_ATTRS))


def star_batch(wh: Warehouse, batch: DataFrame, threshold: Decimal | None = None) -> None:
    """Apply one micro-batch of change records to staging, the operational store and the star schema.

    With a ``threshold``, rises of that much in the months that the batch changed are stored as alerts.
    """
    latest = wh.stage("star_latest", cdc.latest_images(change_candidates(batch), extra=("kafka_ts",)))
    run_ts = latest.agg(F.max("kafka_ts")).first()[0]
    if run_ts is None:
        wh.drop_stages()
        return
    months = wh.upsert_months("stg_rates", latest, lambda stg, rows: cdc.apply_to_staging(stg, rows, event_ts_col="kafka_ts"))
    rows = wh.stage("star_rows", wh.read_months("stg_rates", months).join(latest.select(*RATE_KEY), RATE_KEY, "left_semi"))
    wh.upsert_months("ods_rates", rows, lambda ods, changed: batch_jobs.refresh_ods(ods, changed, run_ts))
    load_dimensions(wh, rows, run_ts.date())
    facts = wh.stage("star_facts", star.surrogate_lookup(rows, wh.read("dim_date"), wh.read("dim_currency")))
    changed = wh.upsert_months("fact_rate", facts, lambda fact, new: star.write_facts(fact, new, run_ts), date_col="rate_date_key")
    if threshold is not None:
        batch_jobs.detect_alerts_in_months(wh, changed, run_ts, threshold)
    wh.drop_stages()


def continuous_star_load(spark: SparkSession, source: str | DataFrame, wh: Warehouse, checkpoint: str, run_ts: dt.datetime,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Carry the change topic into the star schema; return its facts with their currency codes.

    ``source`` is the folder where records land, or any stream of them. By default the
    job stops when it has caught up; with a trigger such as ``{"processingTime": "1
    minute"}`` it runs until stopped. A later call with the same checkpoint resumes.
    """
    start_star(wh, run_ts)
    stream = as_stream(spark, source, schemas.RATE_CHANGES, max_files_per_trigger)
    run_until_caught_up(stream, lambda batch, _: star_batch(wh, batch), checkpoint, trigger)
    return batch_jobs.star_output(wh.read("fact_rate"), wh.read("dim_currency"))


def continuous_alerts(spark: SparkSession, source: str | DataFrame, wh: Warehouse, checkpoint: str, run_ts: dt.datetime,
                      threshold: Decimal = DEFAULT_THRESHOLD, max_files_per_trigger: int | None = None,
                      trigger: dict | None = None) -> DataFrame:
    """Carry the change topic into the star schema and store alerts on the way; return the whole alert table."""
    start_star(wh, run_ts)
    stream = as_stream(spark, source, schemas.RATE_CHANGES, max_files_per_trigger)
    run_until_caught_up(stream, lambda batch, _: star_batch(wh, batch, threshold), checkpoint, trigger)
    return wh.read("rate_alerts")
