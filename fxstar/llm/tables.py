"""Reading corpus tables, batching them for Python tasks, and storing intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.session import work_root
from fxstar.storage import new_folder, remove_own_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, with its lineage cut.

    Spark removes the files once nothing refers to them any more, where
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


ONE_TASK_ROWS = 200_000  # of a few numbers each


def compact(df: DataFrame) -> DataFrame:
    """``df`` stored; in one partition if it was counted to have ``ONE_TASK_ROWS`` at most, so that small steps need no shuffle."""
    held = stored(df)
    return held.coalesce(1) if held.count() <= ONE_TASK_ROWS else held


class Written(NamedTuple):
    """A table that this run wrote to the shared folder, and its path."""

    rows: DataFrame
    path: str

    def drop(self) -> None:
        """Remove the table, once nothing reads it any more."""
        remove_own_folder(self.rows.sparkSession, self.path)


def written(df: DataFrame, name: str) -> Written:
    """``df`` computed once into a new Parquet table in the shared folder; later reads take only the columns they need."""
    path = new_folder(work_root(df.sparkSession), name)
    df.write.parquet(path)
    return Written(df.sparkSession.read.schema(df.schema).parquet(path), path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def blocks(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most_bytes`` of ``column`` (one row at least)."""
    for batch in batches:
        start, held = 0, 0
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist() \
            if batch.get_total_buffer_size() > most_bytes else []
        for row, size in enumerate(sizes):
            if row > start and held + size > most_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)


MEMBER_BITS = 1 << 26


def member_bits(df: DataFrame, column: str) -> np.ndarray:
    """A table of ``MEMBER_BITS`` bits, of which those are set that the numbers in ``column`` fall on.

    It sorts out most other numbers before a join, and has the same size however many there are.
    """
    place = F.pmod(column, F.lit(MEMBER_BITS))
    rows = (df.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    # Buckets count from 1, except for place 0, and hold the places up to a multiple of their size.
    size = 8 * 4096
    found = np.zeros(MEMBER_BITS // 8 + 2 * size // 8, dtype=np.uint8)
    for bucket, bits in rows:
        found[bucket * size // 8:(bucket + 1) * size // 8] = np.frombuffer(bits, dtype=np.uint8)
    return found


def may_be_member(numbers: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each number falls on a bit that is set."""
    place = numbers.astype(np.int64) % MEMBER_BITS
    size = 8 * 4096
    bucket, bit = np.where(place > 0, (place - 1) // size + 1, 0), np.where(place > 0, (place - 1) % size, 0)
    return (bits[(bucket * size + bit) // 8] >> (bit % 8).astype(np.uint8)) & 1 == 1


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` hinted for broadcast if it was counted to have ``most_rows`` at most, else as it is.

    ``df`` should be stored, or it is computed twice.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
