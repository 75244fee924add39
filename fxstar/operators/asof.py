"""As-of join: the row of a series that is in force on a given day.

A row of a dated series holds until the series' next row. The series is spread
out to one row per key and calendar day, so that a lookup is a plain join on key
and day. That table grows with the calendar, not with the requests, and a key
that most requests ask for is dealt out by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force_daily(series: DataFrame, key: str, day: str, values: list[str]) -> DataFrame:
    """``(key, in_force_on, day, *values)``: for each calendar day the latest row of each key dated that day or before.

    Days run from a key's first row to the last day of the whole series.
    ``series`` has one row per ``key`` and ``day`` at most.
    """
    last = series.agg(F.max(day)).first()[0]
    following = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last).cast("date"))
    return (series.where(F.col(day).isNotNull()).select(key, day, *values, until.alias("__until"))
            .select(key, F.explode(F.sequence(F.col(day), F.col("__until"))).alias("in_force_on"), day, *values))


def as_of_join(requests: DataFrame, series: DataFrame, key: str, asked: str, day: str, values: list[str]) -> DataFrame:
    """``requests`` with ``day`` and ``values`` of the latest row of ``series`` dated on the day ``asked`` or before.

    Without such a row they are null, and so they are if the key or the day
    asked for is null; a later row is never used. Repeated requests stay repeated.
    """
    last = series.agg(F.max(day)).first()[0]
    # What is in force on the last day stays so.
    on = F.least(F.col(asked), F.lit(last).cast("date"))
    wanted = requests.withColumn("__on", F.when(F.col(asked).isNotNull(), on))
    known = in_force_daily(series, key, day, values).withColumnsRenamed({key: "__key", "in_force_on": "__day"})
    found = wanted.join(known, (F.col(key) == F.col("__key")) & (F.col("__on") == F.col("__day")), "left")
    return found.select(*requests.columns, day, *values)
