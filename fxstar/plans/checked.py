"""The daily chain with constraints: a table's new version becomes visible only once its keys were checked.

Plain Parquet has no primary or foreign keys. Here every new version is
written beside the visible one and checked there. Which versions are visible
stands in one short list, and a new list replaces it as a whole, so that a
reader sees all tables of the star schema change together or none of them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.operators import cdc, marts, star
from fxstar.operators.checks import UNIQUE_KEYS, duplicate_keys
from fxstar.plans import jobs
from fxstar.plans.warehouse import Warehouse
from fxstar.sources import feed

VISIBLE = "visible_versions"
# An alert may be stored twice for one day and currency by earlier runs; only its id is a key.
CHECKED_KEYS = {name: UNIQUE_KEYS[name] for name in
                ["raw_rates", "stg_rates", "ods_rates", "dim_date", "dim_currency", "fact_rate", "top_rates"]} | {
    "rate_alerts": [["alert_id"]]}

REPORT = "table_name string, published boolean, duplicate_keys bigint, orphan_rows bigint, n_rows bigint"


@dataclass
class CheckedWarehouse(Warehouse):
    """A warehouse whose keyed tables change only by publishing versions that passed their checks.

    Other tables, such as the payload archive, are written as in a plain warehouse.
    """

    def visible(self) -> dict[str, str]:
        """The folder of each published table."""
        path = super().location(VISIBLE)
        return dict(self.spark.read.schema("table_name string, path string").parquet(path).collect()) if path else {}

    def location(self, name: str) -> str | None:
        return self.visible().get(name) if name in CHECKED_KEYS else super().location(name)

    def publish(self, paths: dict[str, str]) -> None:
        """Make the versions in these folders visible, all at once."""
        rows = list((self.visible() | paths).items())
        self.write_version(VISIBLE, self.spark.createDataFrame(rows, "table_name string, path string").coalesce(1))


def offer(wh: CheckedWarehouse, paths: dict[str, str]) -> list[tuple]:
    """Check the versions written to ``paths``, and publish them if no key is doubled and no fact an orphan.

    Tables offered together are published together. Returns a report row for each.
    """
    new = {name: wh.read_version(name, path) for name, path in paths.items()}
    doubled = {name: sum(duplicate_keys(df, name, key).count() for key in CHECKED_KEYS[name]) for name, df in new.items()}
    orphans = {"fact_rate": star.foreign_key_check(new["fact_rate"], new["dim_date"], new["dim_currency"]).count()} \
        if "fact_rate" in new else {}
    sound = not any(doubled.values()) and not any(orphans.values())
    if sound:
        wh.publish(paths)
    return [(name, sound, doubled[name], orphans.get(name, 0), wh.read(name).count()) for name in paths]


def checked_daily_run_job(wh: CheckedWarehouse, as_of: dt.date, run_ts: dt.datetime,
                          threshold: Decimal = marts.DEFAULT_THRESHOLD) -> DataFrame:
    """Ingest, replication, merge, star load, mart and alerts, each from the versions visible by then.

    A version that fails its check stays unread in its folder, for inspection, and
    the run goes on with the old one. Every version is a whole table, as its
    check reads all of it anyway. Returns one row per table.
    """
    judged = wh.stage("judged_docs", feed.judged_documents(wh.read("rate_docs")))
    jobs.quarantine_rejected(wh, judged)
    jobs.archive_payloads(wh, jobs.archive_rows(judged, F.lit(run_ts).cast("timestamp")))
    loaded = jobs.latest_feed_rows(feed.accepted_rows(judged), F.lit(run_ts).cast("timestamp"))
    report = offer(wh, {"raw_rates": wh.write_version("raw_rates", jobs.upsert_raw(wh.read("raw_rates"), loaded))})

    staged = cdc.staging_upsert(wh.read("stg_rates"), wh.read("rate_changes"), run_ts)
    report += offer(wh, {"stg_rates": wh.write_version("stg_rates", staged)})

    merged = jobs.refresh_ods(wh.read("ods_rates"), wh.read("stg_rates"), run_ts)
    report += offer(wh, {"ods_rates": wh.write_version("ods_rates", merged)})

    ods = wh.read("ods_rates")
    dims = {"dim_date": wh.write_version("dim_date", star.dim_date_upsert(wh.read("dim_date"), ods)),
            "dim_currency": wh.write_version("dim_currency", star.dim_currency_scd1(wh.read("dim_currency"), ods, as_of))}
    # The new fact refers to the new dimensions, which no reader sees yet.
    fact = star.fact_upsert(wh.read("fact_rate"), ods, *[wh.read_version(name, path) for name, path in dims.items()], run_ts)
    report += offer(wh, {**dims, "fact_rate": wh.write_version("fact_rate", fact)})

    tables = wh.read("fact_rate"), wh.read("dim_date"), wh.read("dim_currency")
    mart = marts.refresh_top_mart(wh.read("top_rates"), *tables, as_of, run_ts)
    report += offer(wh, {"top_rates": wh.write_version("top_rates", mart)})

    stored = wh.read("rate_alerts")
    found = wh.stage("found_alerts", marts.unstored_alerts(*tables, stored, threshold))
    alerts = marts.alert_append(stored, marts.numbered_alerts(found, stored, run_ts))
    report += offer(wh, {"rate_alerts": wh.write_version("rate_alerts", alerts)})
    wh.drop_stages()
    return wh.spark.createDataFrame(report, REPORT)
