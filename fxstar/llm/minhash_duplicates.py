"""Near-duplicate documents by MinHash, with table keys combined from few hash values.

Plain banding needs fresh hash functions for each of its tables. Here there are
two small collections of bands, and every band of the first is combined with every
band of the second. So ``BANDS`` bands on each side give ``BANDS ** 2`` tables. Two
documents meet in some table exactly if they agree in a band of each side. Those
with 85 % similarity do so with 99.9 % probability, more similar ones nearly always.

Documents that meet are compared by their whole sets of word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.llm.linking import Corpus, linked_groups, merged
from fxstar.llm.near_duplicates import equal_sets
from fxstar.llm.pretokens import BASE, scramble
from fxstar.llm.shingles import shingle_set
from fxstar.llm.sketches import sketch_columns
from fxstar.llm.tables import blocks, read, stored, written

SHINGLE_WORDS, SIMILAR_PERCENT = 3, 85
BANDS, ROWS = 6, 2
TEXT_BYTES = 4 << 20

SEEDS = scramble(np.arange(2 * BANDS * ROWS)) | np.uint64(1)


def band_values(own: np.ndarray) -> np.ndarray:
    """One number for each of the ``2 * BANDS`` bands of a set, made from ``ROWS`` MinHash values; none for an empty set."""
    if not len(own):
        return np.zeros(0, dtype=np.int64)
    mixed = own ^ (own >> np.uint64(32))
    lowest = np.array([(mixed * seed).min() for seed in SEEDS], dtype=np.uint64).reshape(-1, ROWS)
    return scramble(lowest @ (np.uint64(BASE) ** np.arange(ROWS, dtype=np.uint64))).view(np.int64)


def hashed_documents(texts: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, n_shingles, digest, sketch, bands)`` of each text (``id``, ``text``)."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", TEXT_BYTES):
            sets = [shingle_set(text, size) for text in batch.column("text").to_pylist()]
            columns = {"id": batch.column("id"), **dict(sketch_columns(sets)),
                       "bands": pa.array([band_values(s) for s in sets], pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return texts.mapInArrow(hashed, "id long, n_shingles long, digest binary, sketch binary, bands array<long>")


def table_keys(hashed: DataFrame) -> DataFrame:
    """``(key, id, leads)``: the keys of each document in all tables, one per pair of bands from the two sides."""
    left = hashed.select("id", "bands", F.posexplode(F.slice("bands", 1, BANDS)).alias("one", "first"))
    both = left.select("id", "one", "first", F.posexplode(F.slice("bands", BANDS + 1, BANDS)).alias("two", "second"))
    return both.select(F.xxhash64("one", "first", "two", "second").alias("key"), "id", F.lit(True).alias("leads"))


def duplicate_groups(docs: DataFrame, percent: int = SIMILAR_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: each row of ``docs`` (``doc_id``, ``text``) with its group's smallest id.

    Null and empty texts have no shingles and are similar to nothing. A text with
    fewer words than a shingle counts as one shingle. Rows with a null id form no
    group. Rows that share an id are one document: the group holds what is similar to any of them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    hashed = stored(hashed_documents(texts))
    sets = hashed.where("id is not null and n_shingles > 0")
    # Equal sets are linked at once, and one of them meets the others.
    copies, folded = equal_sets(sets)
    single = sets.join(folded, "id", "left_anti")
    keys = written(table_keys(single), "minhash-keys")
    groups = linked_groups(keys.rows, Corpus(texts.where("id is not null"), sets, percent, size), merged(None, copies))
    keys.drop()
    found = hashed.select("id", "n_shingles").join(groups, "id", "left")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group, and whether it is the one that stays of it."""
    return (duplicate_groups(read(spark, folder, "documents"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
