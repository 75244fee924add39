"""Keyed upserts and per-key picks.

Plain Parquet has no ``MERGE INTO``. A keyed upsert is therefore one full
outer join of the target with the (already deduplicated) source on the key,
choosing every column by a presence flag: ``coalesce`` would silently ignore
an update to null. Per-key picks use ``max_by``/``min_by`` aggregates, which
Spark computes partially before the shuffle, so a key carrying a large share
of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SRC = "__src"
_TGT = "__tgt"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 cols: Sequence[str] | None = None, latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple.

    ``order`` must be unique within a key for the pick to be deterministic.
    Returns the key columns followed by ``cols`` (default: all other columns).
    """
    keys = list(keys)
    cols = [c for c in (cols if cols is not None else df.columns) if c not in keys]
    ordering = F.struct(*[_as_col(o) for o in order])
    payload = F.struct(*[F.col(c) for c in cols])
    agg = F.max_by if latest else F.min_by
    picked = df.groupBy(*keys).agg(agg(payload, ordering).alias("__pick"))
    return picked.select(*keys, *[F.col(f"__pick.{c}").alias(c) for c in cols])


def keyed_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 update: Mapping[str, Column | str] | None = None,
                 insert: Mapping[str, Column | str] | None = None,
                 condition: Column | None = None) -> DataFrame:
    """``INSERT ... ON CONFLICT (keys) DO UPDATE`` as a DataFrame.

    After the join, target columns are visible as ``t_<name>`` and source
    columns as ``s_<name>``; expressions below may use both, and a plain
    string ``"x"`` stands for ``s_x``.

    * ``source`` must hold at most one row per key.
    * ``update`` maps target columns to their new value for a matched key;
      every other target column keeps its value.
    * ``insert`` maps target columns to their value for a new key; target
      columns not listed take the source column of the same name, or null.
    * ``condition`` restricts which matched keys are updated.

    Nothing is deleted. The result has the target's columns in its order.
    """
    keys = list(keys)
    update = dict(update or {})
    insert = dict(insert or {})
    tcols = [c for c in target.columns if c not in keys]

    def resolve(e: Column | str) -> Column:
        return F.col(f"s_{e}") if isinstance(e, str) else e

    src = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in source.columns if c not in keys],
                        F.lit(True).alias(_SRC))
    tgt = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in tcols], F.lit(True).alias(_TGT))
    joined = tgt.join(src, keys, "full_outer")

    hit = F.col(_SRC).isNotNull()
    had = F.col(_TGT).isNotNull()
    matched = hit & had
    if condition is not None:
        matched = matched & F.coalesce(condition, F.lit(False))
    out = []
    for c in tcols:
        old = F.col(f"t_{c}")
        if c in insert:
            ins = resolve(insert[c])
        elif c in source.columns:
            ins = F.col(f"s_{c}")
        else:
            ins = F.lit(None)
        upd = resolve(update[c]) if c in update else old
        dtype = target.schema[c].dataType
        out.append(F.when(~had, ins).when(matched, upd).otherwise(old).cast(dtype).alias(c))
    return joined.select(*keys, *out).select(*target.columns)
