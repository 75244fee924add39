"""Rate-jump alerts raised while rate changes stream in.

An alert tells when a rate first stood at least a threshold above the currency's previous
one, replaying all changes in log order. Changes can arrive late, so two tables keep what a
replay needs: every version of each rate, and the log position at which each rate first
appeared. A micro-batch adds its versions and then derives anew the alerts of the rates that
it can affect. All steps give the same when repeated, so neither the order of batches nor a
restart nor repeated delivery changes the final alerts.

Which rate is a currency's previous one changes while days are filled in late. Two days are
neighbours as long as no day between them has appeared. There are at most two such pairs per
stored rate, found in one pass over a currency's days.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxstar import schemas
from fxstar.functions.exact import at_least_ratio, ratio_round
from fxstar.operators.marts import DEFAULT_THRESHOLD
from fxstar.operators.upsert import keyed_upsert, pick_per_key
from fxstar.plans.warehouse import Warehouse
from fxstar.sources.changes import change_candidates
from fxstar.streaming.jobs import RATE_KEY, as_stream, run_until_caught_up

VERSION_KEY = [*RATE_KEY, "lsn"]
DELIVERY = ["kafka_ts", "kafka_partition", "kafka_offset"]
NEIGHBOURS = "char_code string, rate_date date, prev_date date, until_lsn long"


def value_versions(changes: DataFrame) -> DataFrame:
    """One row per rate and log position at which a change gave it a value; of several, the last delivered."""
    usable = F.col("passed") & F.col("rate_date").isNotNull() & F.col("lsn").isNotNull() & F.col("value").isNotNull()
    picked = pick_per_key(change_candidates(changes).withColumn("usable", usable), VERSION_KEY, ["usable", *DELIVERY],
                          ["usable", "value", *DELIVERY])
    return picked.where("usable").select(*[f.name for f in schemas.LATEST_VALUES.fields])


def add_versions(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """``stored`` with the new versions, and of two deliveries of one version the later."""
    columns = {c: c for c in ["value", *DELIVERY]}
    later = F.struct(*[F.col(f"s_{c}") for c in DELIVERY]) > F.struct(*[F.col(f"t_{c}") for c in DELIVERY])
    return keyed_upsert(stored, offered, VERSION_KEY, update=columns, insert=columns, condition=later)


def neighbours(days: pd.DataFrame) -> pd.DataFrame:
    """Pairs of one currency's days that were neighbours at some time, and the log position that ended it.

    ``days`` has ``char_code``, ``rate_date``, ``first_lsn`` and ``touched``. Only the pairs of later days that
    a touched day can affect are returned: the touched days, and those that had one as their neighbour.
    """
    days = days.sort_values("rate_date")
    date, first, touched = (days[c].tolist() for c in ("rate_date", "first_lsn", "touched"))
    pairs, affected, open_days = [], set(), []
    for day in range(len(date)):
        until = None
        # Open days appeared in the order of their dates; the nearest one comes last.
        while open_days:
            earlier = open_days[-1]
            if until is None or until > max(first[earlier], first[day]):
                pairs.append((day, earlier, until))
                if touched[day] or touched[earlier]:
                    affected.add(day)
            if first[earlier] <= first[day]:
                break
            until = first[open_days.pop()]
        open_days.append(day)
    code = days["char_code"].iloc[0]
    found = pd.DataFrame([(code, date[d], date[p], until) for d, p, until in pairs if d in affected],
                         columns=["char_code", "rate_date", "prev_date", "until_lsn"])
    return found.astype({"until_lsn": "Int64"})


def first_rises(pairs: DataFrame, versions: DataFrame, threshold: Decimal) -> DataFrame:
    """The first time that each rate stood ``threshold`` above its neighbour of that time."""
    sides = pairs.withColumn("day", F.explode(F.array("rate_date", "prev_date")))
    known = versions.select("char_code", F.col("rate_date").alias("day"), "lsn", "value")
    # Dates and codes take so little room in files that Spark would take many millions of pairs for a table to broadcast.
    steps = sides.hint("merge").join(known, ["char_code", "day"]).where("until_lsn is null or lsn < until_lsn")
    # The range takes in all changes with one log position, which take effect together.
    so_far = (Window.partitionBy("char_code", "rate_date", "prev_date").orderBy("lsn")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    both = steps.select(
        *RATE_KEY, "lsn",
        F.last(F.when(F.col("day") == F.col("rate_date"), F.col("value")), ignorenulls=True).over(so_far).alias("new_value"),
        F.last(F.when(F.col("day") == F.col("prev_date"), F.col("value")), ignorenulls=True).over(so_far).alias("prev_value"))
    rises = both.where(at_least_ratio(F.col("new_value"), F.col("prev_value"), Decimal(threshold)))
    first = pick_per_key(rises, RATE_KEY, ["lsn"], latest=False)
    change = ratio_round(F.col("new_value") - F.col("prev_value"), F.col("prev_value"), 4)
    return first.select(*RATE_KEY, "lsn", change.cast("decimal(38,4)").alias("change_pct"), "prev_value", "new_value")


def replace_alerts(stored: DataFrame, judged: DataFrame) -> DataFrame:
    """``stored`` with the alerts of the ``judged`` rates replaced; a null ``lsn`` there means no alert.

    A stored alert that a late change proves wrong stays as a row with a null ``lsn``, so that no month is
    left without rows: months are replaced by their new rows, and one without any would keep its old ones.
    """
    columns = {c: c for c in stored.columns if c not in RATE_KEY}
    replaced = keyed_upsert(stored.withColumn("had_alert", F.lit(True)), judged, RATE_KEY, update=columns, insert=columns)
    return replaced.where("lsn is not null or had_alert").select(*stored.columns)


def raised(wh: Warehouse) -> DataFrame:
    """The alerts raised so far."""
    return wh.read("live_alerts").where("lsn is not null")


def alert_batch(wh: Warehouse, batch: DataFrame, threshold: Decimal = DEFAULT_THRESHOLD) -> None:
    """Bring versions, first appearances and alerts up to date with one micro-batch of change records.

    Of the stored history, a batch reads the first appearances of its currencies, which take one short row
    per rate, and the versions of the months that hold affected rates.
    """
    offered = wh.stage("alert_versions", value_versions(batch))
    if not wh.upsert_months("value_versions", offered, add_versions):
        wh.drop_stages()
        return
    appeared = offered.groupBy(*RATE_KEY).agg(F.min("lsn").alias("first_lsn"))
    wh.upsert_months("first_changes", appeared, lambda stored, new: keyed_upsert(
        stored, new, RATE_KEY, update={"first_lsn": F.least("s_first_lsn", "t_first_lsn")}))
    days = (wh.read("first_changes").join(offered.select("char_code").distinct(), "char_code", "left_semi")
            .join(appeared.select(*RATE_KEY, F.lit(True).alias("touched")), RATE_KEY, "left").fillna(False, ["touched"]))
    pairs = wh.stage("alert_pairs", days.groupBy("char_code").applyInPandas(neighbours, NEIGHBOURS))
    months = sorted({*wh.touched_months(pairs), *wh.touched_months(pairs, "prev_date")})
    rises = first_rises(pairs, wh.read_months("value_versions", months), threshold)
    known = wh.read("rate_alerts").select(*RATE_KEY).distinct()
    judged = wh.stage("alert_judged", pairs.select(*RATE_KEY).distinct().join(rises.join(known, RATE_KEY, "left_anti"), RATE_KEY, "left"))
    wh.upsert_months("live_alerts", judged, replace_alerts)
    wh.drop_stages()


def live_alerts(spark: SparkSession, source: str | DataFrame, wh: Warehouse, checkpoint: str,
                threshold: Decimal = DEFAULT_THRESHOLD, max_files_per_trigger: int | None = None,
                trigger: dict | None = None) -> DataFrame:
    """Raise alerts from the change topic; return those that ``rate_alerts`` does not hold.

    By default the job stops when it has caught up. With a trigger such as ``{"processingTime": "1 minute"}``
    it runs until stopped, and ``raised`` reads the alerts, which are written after each micro-batch. A later
    call with the same checkpoint resumes.
    """
    stream = as_stream(spark, source, schemas.RATE_CHANGES, max_files_per_trigger)
    run_until_caught_up(stream, lambda batch, _: alert_batch(wh, batch, threshold), checkpoint, trigger)
    return raised(wh)
