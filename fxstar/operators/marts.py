"""Monthly top-k mart and rate-jump alerts, in exact decimal arithmetic.

Values are never divided by ``nominal``. Ranking and the alert threshold use
unrounded values; rounding happens once, on output.

Partitioning: the monthly aggregate is partial before its shuffle. The
top-k filter on a dense rank plans as a window group limit, so only the top
rows of each month leave the map side. The previous-rate window partitions
by currency, which has one row per calendar day at most.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstar.functions.calendar import trailing_cutoff
from fxstar.functions.exact import at_least_ratio, ratio_round
from fxstar.operators.keys import assign_keys, max_key
from fxstar.operators.star import facts_with_codes, star_join
from fxstar.plans.warehouse import MONTH, month_of
from fxstar.session import work_root

DEFAULT_THRESHOLD = Decimal("0.05")
DEFAULT_K = 5


def trailing_months(star: DataFrame, as_of: dt.date, months_back: int = 4) -> DataFrame:
    """Star rows from the start of the month ``months_back`` months before ``as_of``'s.

    No upper bound: the partial current month and future dates are kept.
    """
    cutoff = trailing_cutoff(as_of, months_back)
    return star.where(F.col("full_date") >= F.lit(cutoff))


def recent_facts(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Facts from ``cutoff`` on, filtered by the columns of the stored table so that its scan is pruned."""
    first = cutoff.year * 10000 + cutoff.month * 100 + cutoff.day
    recent = fact.where(F.col("rate_date_key") >= first)
    return recent.where(F.col("month_key") >= first // 100) if "month_key" in fact.columns else recent


def monthly_avg(star: DataFrame) -> DataFrame:
    """Count, exact sum and rounded mean of the rates per month and currency."""
    agg = star.groupBy("month_start", "char_code").agg(
        F.count(F.lit(1)).alias("n_rates"),
        F.sum("rate_value").cast("decimal(38,4)").alias("sum_value"))
    return agg.select(
        "month_start", "char_code", "n_rates", "sum_value",
        ratio_round(F.col("sum_value"), F.col("n_rates"), 4).cast("decimal(18,4)").alias("avg_rate"))


RANK_SCALE = 10


def _exact_mean(avg: DataFrame):
    # Two different means s1/n1 and s2/n2 of 4-place values differ by at least
    # 1e-4 / (n1 * n2); rounded in one exact step to 10 places they stay apart
    # while n1 * n2 < 1e6 (a month holds at most 31 rows per currency), and
    # equal means round alike. Plain decimal division would keep only 6.
    return ratio_round(F.col("sum_value"), F.col("n_rates"), RANK_SCALE)


RANK_SLICES = 64


def monthly_dense_rank(avg: DataFrame, slices: int = RANK_SLICES) -> DataFrame:
    """Dense rank of the unrounded mean within each month, highest first.

    A month is ranked in ``slices`` value ranges rather than in one task.
    Approximate quantiles of each month's means (one row per month) cut it
    into ranges; a row's slice is the number of cut points above its mean,
    so equal means always share a slice and every mean of a lower slice is
    higher than every mean of a later one. Each slice is ranked on its own,
    and a table of distinct-mean counts per (month, slice), small and
    bounded by the calendar, gives each slice its offset. The rank is exact
    whatever the quantiles' accuracy; only the balance of the slices
    depends on it. The cut points are stored, so that the ranks and the
    offsets see the same ones.
    """
    keyed = avg.select("month_start", "char_code", "avg_rate", _exact_mean(avg).alias("__mean"))
    if slices > 1:
        probs = [i / slices for i in range(1, slices)]
        cuts = keyed.groupBy("month_start").agg(F.percentile_approx("__mean", probs, 10000).alias("__cuts"))
        work_root(avg.sparkSession)
        sliced = keyed.join(cuts.checkpoint(), "month_start").withColumn(
            "__slice", F.size(F.filter("__cuts", lambda c: c > F.col("__mean"))))
    else:
        sliced = keyed.withColumn("__slice", F.lit(0))
    in_slice = Window.partitionBy("month_start", "__slice").orderBy(F.col("__mean").desc())
    local = sliced.withColumn("__local", F.dense_rank().over(in_slice))
    counts = sliced.groupBy("month_start", "__slice").agg(F.countDistinct("__mean").alias("__n"))
    before = Window.partitionBy("month_start").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("month_start", "__slice", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return local.join(offsets, ["month_start", "__slice"]).select(
        "month_start", "char_code", "avg_rate", (F.col("__offset") + F.col("__local")).cast("int").alias("rank_in_month"))


def top_k_with_ties(avg: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Ranks 1..k of each month; ties share a rank, so a month may hold more than k rows.

    The filter on a dense rank over the month plans as a window group limit:
    every task keeps only the rows within the top k ranks of each month it
    sees before the shuffle, so no task receives more than k ranks of
    candidates per month and input task.
    """
    w = Window.partitionBy("month_start").orderBy(_exact_mean(avg).desc())
    ranked = avg.select("month_start", "char_code", "avg_rate", F.dense_rank().over(w).cast("int").alias("rank_in_month"))
    return ranked.where(F.col("rank_in_month") <= k)


def mart_rows(star: DataFrame, as_of: dt.date, run_ts: dt.datetime, k: int = DEFAULT_K,
              months_back: int = 4) -> DataFrame:
    """The freshly computed mart months from the cutoff on, stamped ``run_ts``."""
    ranked = top_k_with_ties(monthly_avg(trailing_months(star, as_of, months_back)), k)
    return ranked.withColumn("refreshed_at", F.lit(run_ts).cast("timestamp"))


def mart_replace(top_rates: DataFrame, fresh: DataFrame, cutoff: dt.date) -> DataFrame:
    """Months before ``cutoff`` stay frozen; every month from it on is replaced."""
    kept = top_rates.where(F.col("month_start") < F.lit(cutoff))
    return kept.unionByName(fresh.select(*top_rates.columns))


def refresh_top_mart(top_rates: DataFrame, fact: DataFrame, dim_date: DataFrame,
                     dim_currency: DataFrame, as_of: dt.date, run_ts: dt.datetime,
                     k: int = DEFAULT_K, months_back: int = 4) -> DataFrame:
    """The whole mart after one refresh."""
    star = star_join(recent_facts(fact, trailing_cutoff(as_of, months_back)), dim_date, dim_currency)
    fresh = mart_rows(star, as_of, run_ts, k, months_back)
    return mart_replace(top_rates, fresh, trailing_cutoff(as_of, months_back))


def previous_in_history(rows: DataFrame, by: str | list[str], order: str, value: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the ``value`` of the row of the same ``by`` with the next smaller ``order``.

    A group holds one row per calendar day at most, so the window needs no further split.
    """
    return rows.withColumn(out, F.lag(value).over(Window.partitionBy(by).orderBy(order)))


def previous_rate(fact: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Every stored rate with its currency's previous stored rate, over all history."""
    rows = facts_with_codes(fact, dim_currency).select("rate_date_key", "char_code", "rate_value")
    return previous_in_history(rows, "char_code", "rate_date_key", "rate_value", "prev_rate")


def relative_change(prev: DataFrame, scale: int = 8) -> DataFrame:
    """Exact relative change, rounded to ``scale`` places; null without a nonzero predecessor."""
    change = ratio_round(F.col("rate_value") - F.col("prev_rate"), F.col("prev_rate"), scale)
    return prev.select("rate_date_key", "char_code", "rate_value", "prev_rate",
                       change.cast(f"decimal(38,{scale})").alias("change"))


def jump_filter(prev: DataFrame, dim_date: DataFrame,
                threshold: Decimal = DEFAULT_THRESHOLD) -> DataFrame:
    """Rises of at least ``threshold`` over the previous stored rate, across all history."""
    rises = prev.where(at_least_ratio(F.col("rate_value"), F.col("prev_rate"), Decimal(threshold)))
    dd = dim_date.select(F.col("date_key").alias("rate_date_key"), F.col("full_date").alias("rate_date"))
    change = ratio_round(F.col("rate_value") - F.col("prev_rate"), F.col("prev_rate"), 4)
    return rises.join(dd, "rate_date_key").select(
        "rate_date", "char_code", change.cast("decimal(38,4)").alias("change_pct"),
        F.col("prev_rate").alias("prev_value"), F.col("rate_value").alias("new_value"))


def unstored_alerts(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame, rate_alerts: DataFrame,
                    threshold: Decimal = DEFAULT_THRESHOLD) -> DataFrame:
    """Rises in all history that are not stored yet, as ``not_stored`` gives them."""
    return not_stored(jump_filter(previous_rate(fact, dim_currency), dim_date, threshold), rate_alerts)


def not_stored(flagged: DataFrame, rate_alerts: DataFrame) -> DataFrame:
    """Rises that are not stored yet for their (rate_date, char_code).

    A change too large for ``decimal(12,4)`` is an error, so that the run fails before anything is written.
    """
    fresh = flagged.join(rate_alerts.select("rate_date", "char_code").distinct(),
                         ["rate_date", "char_code"], "left_anti")
    fits = F.abs(F.col("change_pct")) < F.lit(Decimal("100000000"))
    pct = F.when(fits, F.col("change_pct").cast("decimal(12,4)")).otherwise(
        F.raise_error(F.lit("alert change does not fit decimal(12,4)")).cast("decimal(12,4)"))
    return fresh.withColumn("change_pct", pct)


def month_edges(fact: DataFrame) -> DataFrame:
    """Each currency's first and last stored rate in every month of ``fact``: all that other months need of it."""
    day, rate = F.col("rate_date_key"), F.col("rate_value")
    return fact.groupBy("currency_key", month_of("rate_date_key").alias(MONTH)).agg(
        F.min(day).alias("first_date_key"), F.min_by(rate, day).alias("first_rate"),
        F.max(day).alias("last_date_key"), F.max_by(rate, day).alias("last_rate"))


def previous_rate_in_months(fact: DataFrame, edges: DataFrame, months: list[int], dim_currency: DataFrame) -> DataFrame:
    """The rows of ``previous_rate`` that ``months`` have a part in, as the rate or as its previous one.

    ``fact`` holds the rows of these months only, and ``edges`` the month edges of all history.
    """
    inside = previous_in_history(fact.withColumn(MONTH, month_of("rate_date_key")), ["currency_key", MONTH],
                                 "rate_date_key", "rate_value", "prev_rate").where("prev_rate is not null")
    across = previous_in_history(previous_in_history(edges, "currency_key", MONTH, "last_rate", "prev_rate"),
                                 "currency_key", MONTH, MONTH, "prev_month")
    across = across.where(F.col(MONTH).isin(months) | F.col("prev_month").isin(months)).select(
        F.col("first_date_key").alias("rate_date_key"), "currency_key", F.col("first_rate").alias("rate_value"), "prev_rate")
    rows = inside.select(*across.columns).unionByName(across)
    return facts_with_codes(rows, dim_currency).select("rate_date_key", "char_code", "rate_value", "prev_rate")


def numbered_alerts(fresh: DataFrame, rate_alerts: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """``fresh`` as rows of the alert table, with new ids. It is read twice."""
    keyed = assign_keys(fresh, ["rate_date", "char_code"], "alert_id",
                        start_after=max_key(rate_alerts, "alert_id"))
    return keyed.select("alert_id", "rate_date", "char_code", "change_pct",
                        "prev_value", "new_value", F.lit(run_ts).cast("timestamp").alias("created_at"))


def new_alerts(fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame,
               rate_alerts: DataFrame, run_ts: dt.datetime,
               threshold: Decimal = DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts this run adds. Stored alerts are never changed."""
    return numbered_alerts(unstored_alerts(fact, dim_date, dim_currency, rate_alerts, threshold), rate_alerts, run_ts)


def alert_append(rate_alerts: DataFrame, added: DataFrame) -> DataFrame:
    """The stored alerts, unchanged, followed by this run's new ones."""
    return rate_alerts.unionByName(added.select(*rate_alerts.columns))
