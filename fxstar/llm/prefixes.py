"""Keys under which all similar sets must meet.

Two sets that share ``percent`` of their union share one of the first elements of
each, in any fixed order of all elements. The more similar they must be, the
fewer elements it takes: a quarter for 75 %. Shingles that many texts hold
go last in the order, so hardly anything but similar texts meets.

A shorter stretch does for the smaller set of a pair: the keys in it are marked, and
one side at least must hold the common key there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.llm.shingles import shingle_set
from fxstar.llm.tables import blocks

# A shingle is common if about this share of all texts holds it; there are at most twice the mean
# size of a set divided by it, however many texts there are.
COMMON_SHARE = 1 / 1000
TEXT_BYTES = 4 << 20
OFTEN = pa.list_(pa.struct([("key", pa.int64()), ("n", pa.int64())]))


def often_column(sets: list[np.ndarray]) -> pa.Array:
    """One row per set; the first lists the shingles that several of the sets hold, with their counts."""
    keys, numbers = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64),) * 2
    frequent = numbers >= max(2, COMMON_SHARE * len(sets) / 2)
    often = pa.StructArray.from_arrays([pa.array(keys[frequent].view(np.int64)), pa.array(numbers[frequent].astype(np.int64))],
                                       ["key", "n"])
    return pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, len(often)], pa.int32()), often).cast(OFTEN),
                             pa.nulls(max(len(sets) - 1, 0), OFTEN)])[:len(sets)]


def frequent_shingles(texts: DataFrame, size: int) -> DataFrame:
    """The column ``often`` for ``texts`` (``text``)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", TEXT_BYTES):
            yield pa.RecordBatch.from_arrays(
                [often_column([shingle_set(text, size) for text in batch.column("text").to_pylist()])], ["often"])

    return texts.select("text").mapInArrow(find, "often array<struct<key: bigint, n: bigint>>")


def common_shingles(found: DataFrame) -> np.ndarray:
    """The shingles that many texts hold, in ascending order, from the column ``often`` of one row per text.

    They only decide the order of keys, so that counts below half the share in a
    batch may be left out: texts meet with any order.
    """
    least = max(4, COMMON_SHARE / 2 * found.count())
    rows = (found.where("often is not null").select(F.explode("often").alias("o"))
            .groupBy("o.key").agg(F.sum("o.n").alias("n")).where(f"n >= {least}"))
    return np.sort(rows.select("key").toPandas()["key"].to_numpy(dtype=np.int64).view(np.uint64))


def prefix_keys(texts: DataFrame, common: np.ndarray, percent: int, size: int) -> DataFrame:
    """``(key, id, leads, early)``: the shingles under which each text (``id``, ``text``) must meet all similar ones.

    Those in ``common`` go last. Of two similar texts, one at least ``leads`` under a
    key that they share. The first two keys of each text are ``early``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for batch in blocks(batches, "text", TEXT_BYTES):
            found, leads = [], []
            for text in batch.column("text").to_pylist():
                own = shingle_set(text, size)
                if len(often):
                    last = often[np.minimum(np.searchsorted(often, own), len(often) - 1)] == own
                    own = np.concatenate([own[~last], own[last]])
                found.append(own[:len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0].view(np.int64))
                leads.append(np.arange(len(found[-1])) <= len(own) - -(-2 * percent * len(own) // (100 + percent)))
            ids = np.repeat(batch.column("id").to_numpy(zero_copy_only=False), [len(x) for x in found])
            early = np.concatenate([np.arange(len(x)) < 2 for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids, pa.int64()), pa.array(np.concatenate(leads)),
                                              pa.array(early)], ["key", "id", "leads", "early"])

    return texts.select("id", "text").mapInArrow(keys, "key long, id long, leads boolean, early boolean")
