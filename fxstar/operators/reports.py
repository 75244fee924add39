"""Consistency reports over the star schema and its derived tables.

They answer the questions a team running the daily chain asks after
corrections arrive: which stored mart rows no longer match their facts,
which stored alerts rest on values since corrected, and where a currency's
series has holes. None of them changes a table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstar.functions.calendar import date_key, utc_day
from fxstar.functions.exact import at_least_ratio, ratio_round
from fxstar.operators.cdc import BUSINESS, RATE_KEY
from fxstar.operators.marts import DEFAULT_K, DEFAULT_THRESHOLD, monthly_avg, previous_in_history, \
    previous_rate, top_k_with_ties
from fxstar.operators.star import facts_with_codes, star_join
from fxstar.operators.upsert import pick_per_key
from fxstar.sources.changes import RAW_TABLE


def mart_drift_check(top_rates: DataFrame, fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame,
                     k: int = DEFAULT_K) -> DataFrame:
    """Stored mart rows that differ from a fresh ranking of the same months.

    Only months the mart holds are compared (frozen months included, which
    is where drift accumulates). ``status`` is "added" (ranked now, not
    stored), "dropped" (stored, not ranked now), "rank_changed" or
    "avg_changed". The mart has one row per month and ranked code, a size
    fixed by the calendar, so its month list is short; it restricts the
    facts before they are averaged.
    """
    months = top_rates.select("month_start").distinct()
    rows = star_join(fact, dim_date, dim_currency).join(months, "month_start", "left_semi")
    fresh = top_k_with_ties(monthly_avg(rows), k).select(
        "month_start", "char_code", F.col("avg_rate").alias("fresh_avg"),
        F.col("rank_in_month").alias("fresh_rank"), F.lit(True).alias("__f"))
    stored = top_rates.select("month_start", "char_code", F.col("avg_rate").alias("stored_avg"),
                              F.col("rank_in_month").alias("stored_rank"), F.lit(True).alias("__s"))
    j = stored.join(fresh, ["month_start", "char_code"], "full_outer")
    status = (F.when(F.col("__f").isNull(), "dropped")
              .when(F.col("__s").isNull(), "added")
              .when(~F.col("stored_rank").eqNullSafe(F.col("fresh_rank")), "rank_changed")
              .when(~F.col("stored_avg").eqNullSafe(F.col("fresh_avg")), "avg_changed"))
    return (j.select("month_start", "char_code", status.alias("status"), "stored_rank", "fresh_rank",
                     "stored_avg", "fresh_avg")
            .where(F.col("status").isNotNull()))


def series_gap_report(fact: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Runs of calendar days with no stored rate between two stored days of a currency."""
    rows = facts_with_codes(fact, dim_currency).select("char_code", "rate_date_key")
    prev = previous_in_history(rows, "char_code", "rate_date_key", "rate_date_key", "prev_key")
    day = F.to_date(F.col("rate_date_key").cast("string"), "yyyyMMdd")
    before = F.to_date(F.col("prev_key").cast("string"), "yyyyMMdd")
    gaps = prev.where(F.col("prev_key").isNotNull()).select(
        "char_code", F.date_add(before, 1).alias("gap_start"), F.date_sub(day, 1).alias("gap_end"),
        (F.datediff(day, before) - 1).cast("int").alias("gap_days"))
    return gaps.where(F.col("gap_days") > 0)


def alert_staleness_report(rate_alerts: DataFrame, fact: DataFrame, dim_date: DataFrame,
                           dim_currency: DataFrame, threshold: Decimal = DEFAULT_THRESHOLD) -> DataFrame:
    """Stored alerts whose values no longer match the stored facts.

    ``status`` is the first that applies: "fact_missing" (no stored rate for
    the alert's date and code), "new_value_changed", "prev_value_changed",
    or "no_longer_a_rise" (the current values miss the threshold). Alerts
    that still hold give no row; nothing is changed.
    """
    dates = dim_date.select(F.col("date_key").alias("rate_date_key"),
                                         F.col("full_date").alias("rate_date"))
    current = previous_rate(fact, dim_currency).join(dates, "rate_date_key").select(
        "rate_date", "char_code", F.col("rate_value").alias("current_new"),
        F.col("prev_rate").alias("current_prev"), F.lit(True).alias("__c"))
    j = rate_alerts.join(current, ["rate_date", "char_code"], "left")
    rise = F.coalesce(at_least_ratio(F.col("current_new"), F.col("current_prev"), Decimal(threshold)), F.lit(False))
    status = (F.when(F.col("__c").isNull(), "fact_missing")
              .when(~F.col("new_value").eqNullSafe(F.col("current_new")), "new_value_changed")
              .when(~F.col("prev_value").eqNullSafe(F.col("current_prev")), "prev_value_changed")
              .when(~rise, "no_longer_a_rise"))
    return (j.select("alert_id", "rate_date", "char_code", status.alias("status"),
                     F.col("prev_value").alias("stored_prev"), "current_prev",
                     F.col("new_value").alias("stored_new"), "current_new")
            .where(F.col("status").isNotNull()))


def change_lag_report(candidates: DataFrame) -> DataFrame:
    """Per landing day: passed changes, keys they touch, the largest source-to-landing lag, the oldest date.

    ``candidates`` are parsed landed records, each distinct record once, with
    their ``passed`` flag (see ``fxstar.sources.changes``). The lag is the
    landing time minus the source's commit time, in milliseconds; the
    oldest rate date shows how far back corrections reach.
    """
    passed = candidates.where(F.col("passed"))
    return passed.groupBy(utc_day(F.col("kafka_ts")).alias("land_date")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.countDistinct("rate_date", "char_code").alias("n_keys"),
        F.max(F.unix_millis("kafka_ts") - F.col("source_ts_ms")).alias("max_lag_ms"),
        F.min("rate_date").alias("oldest_rate_date"))


ATTRIBUTES = ["num_code", "val_id", "name", "nominal"]


def currency_attribute_history(ods: DataFrame) -> DataFrame:
    """Each change of a currency's descriptive attributes between consecutive stored days.

    One row per (currency, day, attribute) whose value differs from the
    currency's previous stored day, with both values as text. The currency
    dimension keeps no history, so this is where renames and nominal
    changes remain visible.
    """
    rows = ods.select("char_code", "rate_date", date_key(F.col("rate_date")).alias("date_key"),
                      F.struct(*[F.col(a).cast("string").alias(a) for a in ATTRIBUTES]).alias("attrs"))
    prev = previous_in_history(rows, "char_code", "date_key", "attrs", "prev_attrs")
    changes = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(f"prev_attrs.{a}").alias("old_value"),
                                 F.col(f"attrs.{a}").alias("new_value")) for a in ATTRIBUTES])
    exploded = prev.where(F.col("prev_attrs").isNotNull()).select(
        "char_code", F.col("rate_date").alias("changed_on"), F.explode(changes).alias("c"))
    return (exploded.select("char_code", "changed_on", "c.attribute", "c.old_value", "c.new_value")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def per_unit_rates(ods: DataFrame) -> DataFrame:
    """Each stored rate divided by its own day's nominal, to compare currencies per single unit.

    The quotient is exact to 10 places, halves away from zero, and null where
    the nominal is 0 or missing. Stored rates stay undivided.
    """
    unit = ratio_round(F.col("value"), F.col("nominal").cast("decimal(10,0)"), 10)
    return ods.select("rate_date", "char_code", "nominal", "value", unit.cast("decimal(28,10)").alias("unit_rate"))


def rate_version_history(candidates: DataFrame) -> DataFrame:
    """Every version each stored rate has had, with the log positions and times between which it was valid.

    A version starts with a change of a business column, or with the first change
    after a delete, and ends with the key's next version or delete. ``candidates``
    are typed change records; of several with one log position the last landed counts.
    """
    counts = (F.col("parsed") & (F.col("src_table") == RAW_TABLE) & F.col("lsn").isNotNull()
              & F.col("rate_date").isNotNull() & F.col("char_code").isNotNull())
    rows = candidates.withColumn("counts", F.coalesce(counts, F.lit(False)))
    # Records that do not count order first and go after the pick, so that the parse is not repeated in a filter below it.
    picked = pick_per_key(rows, [*RATE_KEY, "lsn"], ["counts", "kafka_ts", "kafka_partition", "kafka_offset"],
                          ["counts", "op", "source_ts_ms", *BUSINESS]).where("counts")
    in_order = Window.partitionBy(*RATE_KEY).orderBy("lsn")
    image = F.when(F.col("op") != "d", F.struct(*BUSINESS))  # null once deleted
    steps = picked.withColumn("image", image).withColumn("before", F.lag("image").over(in_order))
    turns = steps.where(~F.col("image").eqNullSafe(F.col("before")))
    ended = turns.select(*RATE_KEY, "image", F.col("lsn").alias("from_lsn"), F.lead("lsn").over(in_order).alias("to_lsn"),
                         F.timestamp_millis("source_ts_ms").alias("valid_from"),
                         F.timestamp_millis(F.lead("source_ts_ms").over(in_order)).alias("valid_to"))
    return ended.where(F.col("image").isNotNull()).select(*RATE_KEY, "from_lsn", "to_lsn", "valid_from", "valid_to", "image.*")
