"""The streaming jobs as queries over a folder of warehouse tables.

Each function takes ``(spark, folder)`` and streams the landed table it
names straight from ``folder`` (``<folder>/<name>.parquet``), writing into a
fresh warehouse under the session's shared work folder, with its checkpoint
beside it. The given folder is only read.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fxstar.operators.marts import DEFAULT_THRESHOLD
from fxstar.plans.queries import midnight_after, stage_clock, warehouse
from fxstar.streaming import alerts, jobs, ranking, star


def _checkpoint(wh, name: str) -> str:
    return f"{wh.root}/_checkpoints/{name}"


def cdc_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The change topic's records landed once each, as a restartable stream."""
    wh = warehouse(spark, folder)
    return jobs.land_changes(spark, f"{folder}/rate_changes.parquet", wh, _checkpoint(wh, "landing"))


def replicate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after streaming every landed change into it."""
    wh = warehouse(spark, folder)
    return jobs.replicate_changes(spark, f"{folder}/rate_changes.parquet", wh, _checkpoint(wh, "replication"))


def continuous_star_load(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The star schema after streaming every landed change through staging and the operational store."""
    wh = warehouse(spark, folder)
    return star.continuous_star_load(spark, f"{folder}/rate_changes.parquet", wh, _checkpoint(wh, "star"),
                                     run_ts or midnight_after(stage_clock(spark, folder)))


def continuous_alerts(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The alert table after streaming every landed change into the star schema, with alerts looked for in changed months."""
    wh = warehouse(spark, folder)
    return star.continuous_alerts(spark, f"{folder}/rate_changes.parquet", wh, _checkpoint(wh, "star-alerts"),
                                  run_ts or midnight_after(stage_clock(spark, folder)))


def live_monthly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly averages and ranks after streaming every landed change into the stored sums."""
    wh = warehouse(spark, folder)
    return ranking.live_monthly_ranking(spark, f"{folder}/rate_changes.parquet", wh, _checkpoint(wh, "ranking"))


def live_alerts(spark: SparkSession, folder: str, threshold: Decimal = DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts that are not stored yet, raised by streaming every landed change."""
    wh = warehouse(spark, folder)
    return alerts.live_alerts(spark, f"{folder}/rate_changes.parquet", wh, _checkpoint(wh, "alerts"), threshold)


def feed_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """raw_rates after streaming every landed fetch into the warehouse."""
    wh = warehouse(spark, folder)
    return jobs.feed_stream_ingest(spark, f"{folder}/rate_docs.parquet", wh, _checkpoint(wh, "feed"))
