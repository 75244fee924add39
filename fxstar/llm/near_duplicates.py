"""Near-duplicate documents: an exact Jaccard join over sets of word shingles.

Documents meet under the keys of ``prefixes``: two that share three quarters of
their shingles must share one of the first quarter of each, rare ones first. The
documents of a key form a region around a pivot. Those near the pivot are linked
through it, and regions whose documents are linked are dropped; the others form
new regions around other pivots until all are linked or told apart (``linking``).

Documents with equal sets count as one. The first two keys of each document come
first: they link most copies, so that later few regions are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.llm.linking import Corpus, linked_groups, linked_once, merged, still_open
from fxstar.llm.prefixes import TEXT_BYTES, common_shingles, often_column, prefix_keys
from fxstar.llm.regions import MOST_BROADCAST_ROWS
from fxstar.llm.shingles import SIMILAR_PERCENT, SIZE, shingle_set
from fxstar.llm.sketches import sketch_columns
from fxstar.llm.tables import blocks, broadcast_if_small, read, stored


def sketches(texts: DataFrame, size: int = SIZE) -> DataFrame:
    """``(id, n_shingles, digest, sketch, often)`` of every text (``id``, ``text``); equal sets have the same digest."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", TEXT_BYTES):
            sets = [shingle_set(text, size) for text in batch.column("text").to_pylist()]
            columns = {"id": batch.column("id"), **dict(sketch_columns(sets)), "often": often_column(sets)}
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return texts.mapInArrow(sketch, "id long, n_shingles long, digest binary, sketch binary, "
                                    "often array<struct<key: bigint, n: bigint>>")


def equal_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links (``a``, ``b``) of equal sets (``id``, ``digest``) to the first of each, and the ids that another one stands for.

    No other one stands for an id with several rows unless all of them are equal.
    """
    several = stored(sets.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                     .where("first < last").select("digest", "first"))
    copies = stored(sets.select("id", "digest").join(broadcast_if_small(several, MOST_BROADCAST_ROWS), "digest")
                    .where("first < id").select("first", "id", "digest").distinct())
    ids = broadcast_if_small(stored(copies.select("id").distinct()), MOST_BROADCAST_ROWS)
    others = (sets.select("id", "digest").join(ids, "id", "left_semi")
              .join(copies.select("id", "digest"), ["id", "digest"], "left_anti").select("id"))
    return copies.select(F.col("first").alias("a"), F.col("id").alias("b")), copies.select("id").distinct().join(others, "id", "left_anti")


def document_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null and text is not null")


def duplicate_groups(texts: DataFrame, sketched: DataFrame, percent: int = SIMILAR_PERCENT, size: int = SIZE) -> DataFrame:
    """``(id, component)`` of all texts (``id``, ``text``) that are similar to another one.

    A component is called by its smallest id. Empty texts are similar to nothing.
    """
    copies, folded = equal_sets(sketched.where("n_shingles > 0"))
    single = texts.join(broadcast_if_small(stored(folded), MOST_BROADCAST_ROWS), "id", "left_anti")
    # Most keys have one text and are needed once: making them again for the first turn takes less room than keeping them all.
    keys = prefix_keys(single, common_shingles(sketched), percent, size)
    corpus = Corpus(texts, sketched, percent, size)
    groups = merged(None, copies)
    groups = linked_once(still_open(keys.where("early").drop("early"), groups), 0, corpus, groups)
    groups = linked_groups(keys.drop("early"), corpus, groups)
    return groups


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the first of each group of similar ones; all other rows and columns stay.

    Rows whose text is null or empty, or whose id is null, are similar to nothing.
    """
    texts = document_texts(docs)
    groups = duplicate_groups(texts, stored(sketches(texts)))
    later = stored(groups.where("id <> component").select(F.col("id").alias("doc_id")).distinct())
    return docs.join(broadcast_if_small(later, MOST_BROADCAST_ROWS), "doc_id", "left_anti")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and its group of near-duplicates, itself if it has none."""
    texts = document_texts(read(spark, folder, "documents").withColumn("text", F.coalesce("text", F.lit(""))))
    sketched = stored(sketches(texts))
    groups = duplicate_groups(texts, sketched)
    return (sketched.join(groups, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")))
