"""What official rates are used for: converting amounts, movements over time, other base currencies, revaluation.

A rate is quoted for ``nominal`` units of a currency, so every use here divides by
it. A stored value of 0 means that the feed had none; such a row is no quote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstar.functions.exact import ratio_round
from fxstar.operators.asof import as_of_join, in_force_daily

# How far back the movements look, as SQL expressions over the day ``as_of``.
LOOK_BACKS = {
    "change_day": "date_sub(as_of, 1)",
    "change_week": "date_sub(as_of, 7)",
    "change_month": "cast(add_months(as_of, -1) as date)",
    "change_year": "cast(add_months(as_of, -12) as date)",
}


def quotes(rates: DataFrame) -> DataFrame:
    """The rows of ``rates`` that hold a usable quote."""
    return rates.where("value > 0 and nominal > 0").select("char_code", "rate_date", "value", "nominal")


def convert_amounts(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """``payments`` (``char_code``, ``paid_on``, ``amount``) with the ``home_amount`` at the rate in force on the payment day.

    ``rate_date`` is the day of the quote used: the latest one on the payment day
    or before. Without one, or with a null code or day, both are null.
    """
    found = as_of_join(payments, quotes(rates), "char_code", "paid_on", "rate_date", ["value", "nominal"])
    home = F.col("amount") * F.col("value").cast("double") / F.col("nominal")
    return found.select(*payments.columns, "rate_date", home.alias("home_amount"))


def rate_movements(rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Each currency's rate per unit on ``as_of``, and its relative changes over a day, a week, a month and a year.

    One pass picks a currency's last quote before each of the days looked back to,
    with partial results before the shuffle. A day that a month lacks becomes its last day.
    """
    def latest(until: str) -> Column:
        known = F.expr(f"rate_date <= {until.replace('as_of', f'date {as_of.isoformat()!r}')}")
        return F.max_by(F.when(known, F.struct("rate_date", "value", "nominal")), F.when(known, F.col("rate_date")))

    found = quotes(rates).groupBy("char_code").agg(latest("as_of").alias("now"), *[latest(day).alias(name) for name, day in LOOK_BACKS.items()])

    def change(name: str) -> Column:
        # (v1 / n1) / (v0 / n0) - 1, as one fraction of exact products.
        new, old = F.col("now.value") * F.col(f"{name}.nominal"), F.col(f"{name}.value") * F.col("now.nominal")
        return ratio_round(new - old, old, 8).cast("decimal(38,8)").alias(name)

    return found.where("now is not null").select(
        "char_code", F.col("now.rate_date").alias("rate_date"),
        ratio_round(F.col("now.value"), F.col("now.nominal"), 10).cast("decimal(28,10)").alias("unit_rate"),
        *[change(name) for name in LOOK_BACKS])


def cross_rates(rates: DataFrame, base: str) -> DataFrame:
    """Every stored rate as the number of units of ``base`` that one unit of the currency costs on the same day.

    Null where either has no quote on that day.
    """
    unit = F.when((F.col("value") > 0) & (F.col("nominal") > 0), F.col("value").cast("double") / F.col("nominal"))
    of_base = rates.where(F.col("char_code") == base).select("rate_date", unit.alias("__base"))
    return rates.select("rate_date", "char_code", unit.alias("__unit")).join(of_base, "rate_date", "left").select(
        "rate_date", "char_code", F.lit(base).alias("base_code"),
        F.when(F.col("char_code") == base, F.col("__unit") / F.col("__unit"))
        .otherwise(F.col("__unit") / F.col("__base")).alias("cross_rate"))


def most_quoted(rates: DataFrame) -> str | None:
    """The currency with the most rows, among equals the first in byte order."""
    first = rates.groupBy("char_code").count().orderBy(F.desc("count"), "char_code").first()
    return first and first["char_code"]


def revalue_balances(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Each currency's running balance at the end of every month, in the home currency at that day's rate.

    ``payments`` are (``char_code``, ``paid_on``, ``amount``); those without a rate in
    force do not count. Amounts are rounded to cents first, and all else is exact. A
    currency has a row for each month from its first payment to the last one of
    ``rates``. ``fx_difference`` is what the balance gained by rates alone.
    """
    cents = "decimal(38,2)"
    known = quotes(rates)
    paid = as_of_join(payments.select("char_code", "paid_on", F.round(F.col("amount").cast("decimal(30,10)"), 2).cast("decimal(18,2)").alias("amount"))
                      .where("amount is not null"), known, "char_code", "paid_on", "rate_date", ["value", "nominal"])
    home = ratio_round(F.col("amount") * F.col("value"), F.col("nominal"), 2).cast(cents)
    # Partial sums come before the shuffle, so a currency with most payments is no heavier than others.
    monthly = (paid.where("rate_date is not null").groupBy("char_code", F.last_day("paid_on").alias("month_end"))
               .agg(F.sum("amount").cast(cents).alias("amount"), F.sum(home).cast(cents).alias("home_paid")))
    last = rates.agg(F.last_day(F.max("rate_date"))).first()[0]
    months = (monthly.groupBy("char_code").agg(F.min("month_end").alias("first")).where(F.col("first") <= F.lit(last).cast("date"))
              .select("char_code", F.explode(F.expr(
                  f"transform(sequence(trunc(first, 'month'), date '{last}', interval 1 month), m -> last_day(m))")).alias("month_end")))
    history = Window.partitionBy("char_code").orderBy("month_end")
    balances = months.join(monthly, ["char_code", "month_end"], "left").select(
        "char_code", "month_end", F.coalesce("home_paid", F.lit(0)).cast(cents).alias("home_paid"),
        F.sum(F.coalesce("amount", F.lit(0))).over(history).cast(cents).alias("balance"))
    valued = as_of_join(balances, known, "char_code", "month_end", "rate_date", ["value", "nominal"]).withColumn(
        "home_balance", ratio_round(F.col("balance").cast("decimal(24,2)") * F.col("value"), F.col("nominal"), 2).cast(cents))
    before = F.coalesce(F.lag("home_balance").over(history), F.lit(0))
    return valued.select("char_code", "month_end", "balance", "rate_date", "home_balance", "home_paid",
                         (F.col("home_balance") - before - F.col("home_paid")).cast(cents).alias("fx_difference"))
