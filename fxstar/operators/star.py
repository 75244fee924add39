"""Star-schema maintenance: calendar and currency dimensions and the daily fact.

The dimensions carry no broadcast hint. The planner and adaptive execution
broadcast one only if its measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and keep a shuffle join beyond.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.functions.calendar import date_key, month_start
from fxstar.operators.keys import assign_keys, max_key
from fxstar.operators.upsert import keyed_upsert, pick_per_key

OPEN_END = dt.date(9999, 12, 31)
CURRENCY_ATTRS = ["num_code", "val_id", "name", "nominal"]


def dim_date_derive(ods: DataFrame) -> DataFrame:
    """One calendar row per distinct rate date; gaps are not filled."""
    dates = ods.select("rate_date").where(F.col("rate_date").isNotNull()).distinct()
    d = F.col("rate_date")
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        month_start(d).alias("month_start"),
        F.year(d).cast("int").alias("year_num"),
        F.month(d).cast("int").alias("month_num"),
    )


def dim_date_upsert(dim_date: DataFrame, ods: DataFrame) -> DataFrame:
    """Add or rewrite the calendar rows of every date seen; nothing is deleted."""
    derived = dim_date_derive(ods)
    return keyed_upsert(dim_date, derived, ["date_key"],
                        update={c: c for c in ["full_date", "month_start", "year_num", "month_num"]})


def first_per_key(ods: DataFrame) -> DataFrame:
    """Attributes of each currency from its earliest stored row."""
    return pick_per_key(ods, ["char_code"], ["rate_date"], CURRENCY_ATTRS, latest=False) \
        .select("char_code", *CURRENCY_ATTRS)


def surrogate_keys(ods: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """New, stable keys for currencies the dimension does not hold yet."""
    codes = ods.select("char_code").where(F.col("char_code").isNotNull()).distinct()
    new_codes = codes.join(dim_currency.select("char_code"), "char_code", "left_anti")
    return assign_keys(new_codes, ["char_code"], "currency_key",
                       start_after=max_key(dim_currency, "currency_key"))


def dim_currency_scd1(dim_currency: DataFrame, ods: DataFrame, as_of: dt.date) -> DataFrame:
    """Type-1 overwrite of currency attributes; known codes keep their keys.

    ``effective_from`` becomes the earlier of its old value and ``as_of``
    (``as_of`` when the old one is null); ``effective_to`` is never updated.
    New codes get fresh keys, ``effective_from = as_of`` and an open end.
    """
    first = first_per_key(ods)
    keyed = first.join(surrogate_keys(ods, dim_currency), "char_code", "left")
    as_of_lit = F.lit(as_of)
    return keyed_upsert(
        dim_currency, keyed, ["char_code"],
        update={**{c: c for c in CURRENCY_ATTRS},
                "effective_from": F.least(F.col("t_effective_from"), as_of_lit)},
        insert={"currency_key": "currency_key",
                "effective_from": as_of_lit,
                "effective_to": F.lit(OPEN_END)},
    )


def surrogate_lookup(ods: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Resolve operational rows to fact keys; unmatched rows are dropped."""
    rows = ods.select(date_key(F.col("rate_date")).alias("date_key"), "char_code",
                      F.col("value").alias("rate_value"))
    return (rows
            .join(dim_date.select("date_key"), "date_key")
            .join(dim_currency.select("char_code", "currency_key"), "char_code")
            .select(F.col("date_key").alias("rate_date_key"), "currency_key", "rate_value"))


def fact_upsert(fact: DataFrame, ods: DataFrame, dim_date: DataFrame, dim_currency: DataFrame,
                run_ts: dt.datetime) -> DataFrame:
    """Write every resolved operational row into the fact, restamping ``load_ts``."""
    return write_facts(fact, surrogate_lookup(ods, dim_date, dim_currency), run_ts)


def write_facts(fact: DataFrame, rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Write resolved ``rows`` into the fact, restamping ``load_ts``."""
    ts = F.lit(run_ts).cast("timestamp")
    return keyed_upsert(fact, rows, ["rate_date_key", "currency_key"],
                        update={"rate_value": "rate_value", "load_ts": ts},
                        insert={"rate_value": "rate_value", "load_ts": ts})


def facts_with_codes(fact: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Fact rows that have a currency row, with its ``char_code``."""
    return fact.join(dim_currency.select("currency_key", "char_code"), "currency_key")


def star_join(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Each stored rate with its date, month and currency (inner joins)."""
    dd = dim_date.select(F.col("date_key").alias("rate_date_key"), "full_date", "month_start")
    dc = dim_currency.select("currency_key", "char_code", "name", "nominal")
    return (fact.select("rate_date_key", "currency_key", "rate_value")
            .join(dd, "rate_date_key")
            .join(dc, "currency_key")
            .select("full_date", "month_start", "char_code", "name", "nominal", "rate_value"))


def foreign_key_check(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Fact rows whose date or currency key points to no dimension row."""
    dates = dim_date.select(F.col("date_key").alias("rate_date_key")).distinct().withColumn("__d", F.lit(True))
    curs = dim_currency.select("currency_key").distinct().withColumn("__c", F.lit(True))
    j = (fact.select("rate_date_key", "currency_key")
         .join(dates, "rate_date_key", "left")
         .join(curs, "currency_key", "left"))
    no_d, no_c = F.col("__d").isNull(), F.col("__c").isNull()
    missing = (F.when(no_d & no_c, "both").when(no_c, "currency").when(no_d, "date"))
    return (j.select("rate_date_key", "currency_key", missing.alias("missing"))
            .where(F.col("missing").isNotNull()))


def fact_coverage_check(ods: DataFrame, dim_date: DataFrame, dim_currency: DataFrame,
                        fact: DataFrame) -> DataFrame:
    """Operational rows the star load would drop, or whose stored fact differs."""
    rows = ods.select("rate_date", "char_code", F.col("value").alias("ods_value"),
                      date_key(F.col("rate_date")).alias("rate_date_key"))
    dates = dim_date.select(F.col("date_key").alias("rate_date_key")).distinct().withColumn("__d", F.lit(True))
    curs = dim_currency.select("char_code", "currency_key")
    resolved = rows.join(dates, "rate_date_key", "left").join(curs, "char_code", "left")
    facts = fact.select("rate_date_key", "currency_key", F.col("rate_value").alias("fact_value"),
                        F.lit(True).alias("__f"))
    j = resolved.join(facts, ["rate_date_key", "currency_key"], "left")
    unresolved = F.col("__d").isNull() | F.col("currency_key").isNull()
    status = (F.when(unresolved, "no_dimension")
              .when(F.col("__f").isNull(), "missing_fact")
              .when(~F.col("fact_value").eqNullSafe(F.col("ods_value")), "different"))
    return (j.select("rate_date", "char_code", status.alias("status"), "ods_value",
                     F.when(~unresolved, F.col("fact_value")).alias("fact_value"))
            .where(F.col("status").isNotNull()))


def with_month_key(fact: DataFrame) -> DataFrame:
    """The fact with its storage partition column ``month_key`` (yyyyMM)."""
    return fact.withColumn("month_key", F.expr("rate_date_key div 100").cast("int"))
