"""Stable surrogate keys without a global sort.

New rows are numbered in two levels: rows are spread over hash buckets of
their natural key, numbered inside each bucket, and every bucket is offset
by the sizes of the buckets before it. Only the per-bucket counts (one row
per bucket, a fixed number) meet in one place. Keys start after the largest
existing key, so they never reuse one; the same input always gives the same
keys, and gaps are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def assign_keys(new_rows: DataFrame, natural_key: Sequence[str], key_col: str,
                start_after: int, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``key_col`` to ``new_rows``: unique integers greater than ``start_after``.

    ``natural_key`` must identify the rows and fixes their order inside a
    bucket, so a re-run on the same input gives the same keys.
    """
    natural_key = list(natural_key)
    bucketed = new_rows.withColumn(
        "__bucket", F.pmod(F.xxhash64(*[F.col(c) for c in natural_key]), F.lit(buckets)))
    local = bucketed.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__bucket").orderBy(*natural_key)))
    sizes = bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # One row per non-empty bucket: a bounded table, so the running total
    # over it may share one partition; its join back is left to the planner,
    # which broadcasts it once its size is known to be small.
    offsets = sizes.select(
        "__bucket",
        (F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    keyed = local.join(offsets, "__bucket")
    return keyed.withColumn(
        key_col,
        (F.lit(int(start_after)) + F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")).cast("long"),
    ).drop("__bucket", "__local", "__offset")


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest existing key, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0
