"""Exact decimal arithmetic helpers.

Spark decimal division keeps a bounded number of fraction digits, so a
quotient rounded twice (once by the division, once to the stored scale) can
land on the wrong side of a half. These helpers round ``num / den`` in one
step using only exact operations: multiplication, remainder and a division
whose result is known to be an integer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_round(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded to ``scale`` places, halves away from zero.

    Null when ``den`` is 0 or either side is null. The result type is
    ``decimal(38, scale)``; a quotient with more than ``37 - 2*scale``
    integer digits gives null.
    """
    shift = F.lit(Decimal(10) ** scale)
    a = F.abs(num) * shift
    b = F.abs(den)
    x = a * 2 + b
    y = b * 2
    whole = ((x - x % y) / y).try_cast(f"decimal({37 - scale},0)")
    unit = F.lit(Decimal(1).scaleb(-scale))
    magnitude = (whole * unit).cast(f"decimal(38,{scale})")
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (magnitude != 0), -magnitude).otherwise(magnitude)
    return F.when(den != 0, signed)


def at_least_ratio(value: Column, prev: Column, threshold: Decimal) -> Column:
    """``(value - prev) / prev >= threshold`` for ``prev > 0``, with no division."""
    return (prev > 0) & (value >= prev * F.lit(Decimal(1) + Decimal(threshold)))
