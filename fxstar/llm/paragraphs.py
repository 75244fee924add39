"""Removing passages that were seen before, up to small changes.

A paragraph is a line of ``LEAST_WORDS`` words or more. In those that stay,
passages are looked for that were pasted from within another one: they are cut
after every sentence of ``LEAST_WORDS`` words or more, shorter ones stay with the
next. As the cuts depend on the sentence alone, a passage is cut in the same way
wherever it was pasted. Equal paragraphs fold into one by a hash, and so do passages.
MinHash bands bring similar ones together: with ``BANDS`` bands of ``ROWS``
values each, paragraphs that share three quarters of their shingles meet with
98 % probability, and more similar ones nearly always. Colliding paragraphs are
compared exactly; of each connected group the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxstar.llm.pretokens import BASE, piece_hashes, scramble
from fxstar.llm.regions import MOST_BROADCAST_ROWS, components, pivot_pairs, similar_links
from fxstar.llm.shingles import SIZE, sequence_hashes, word_bounds
from fxstar.llm.tables import blocks, broadcast_if_small, may_be_member, member_bits, read, stored, written

LEAST_WORDS = 8
BANDS, ROWS = 5, 2
TEXT_BYTES = 4 << 20
SPLIT_BYTES = 1 << 20  # the arrays made for a split take many times as much

CLOSING = np.zeros(256, dtype=bool)
CLOSING[list(b".!?")] = True


class Paragraphs(NamedTuple):
    """Paragraphs of some texts, then the passages in them: the text's number, start and stop in its bytes, a hash, and MinHash band keys.

    ``lines`` has the start of the paragraph around each, -1 for passages of shorter lines.
    """

    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    bands: np.ndarray
    lines: np.ndarray
    whole: np.ndarray


def paragraphs(texts: list[bytes], with_bands: bool = False) -> Paragraphs:
    """The paragraphs and passages with ``LEAST_WORDS`` words or more; the letters A-Z count as lower-case.

    All texts are split at once, as lines of one long text, since most are too short to be worth a pass of their own.
    """
    letters, begin, end = word_bounds(b"\n".join(texts).lower())
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]
    breaks = np.searchsorted(begin, np.flatnonzero(letters == 0x0A))
    lines = np.unique(np.concatenate([[0], breaks, [len(begin)]]))
    sentences = np.union1d(np.flatnonzero(CLOSING[letters[end - 1]]) + 1, lines[1:])
    starts, stops = long_stretches(lines)
    # No passage reaches beyond the text, or the paragraph, that it starts in.
    first, stop = long_stretches(np.unique(np.concatenate([
        sentences[np.diff(sentences, prepend=0) >= LEAST_WORDS], starts, stops, np.searchsorted(begin, offsets), [len(begin)]])))
    around = np.searchsorted(starts, first, side="right") - 1
    inside = around >= 0
    inside[inside] = first[inside] < stops[around[inside]]
    shingles = sequence_hashes(piece_hashes(letters, begin, end))
    # Every other stretch of the edges holds the shingles within one paragraph or passage.
    edges = [np.column_stack([a, b - SIZE + 1]).ravel() for a, b in ((starts, stops), (first, stop))]
    edges = [e[:-1] if len(e) and e[-1] >= len(shingles) else e for e in edges]

    def within(values: np.ndarray, what: np.ufunc) -> np.ndarray:
        return np.concatenate([what.reduceat(values, e)[::2] if len(e) else values[:0] for e in edges])

    whole = np.arange(len(starts) + len(first)) < len(starts)
    kind = whole.astype(np.uint64) << np.uint64(32)  # paragraphs meet paragraphs, and passages passages
    around = np.concatenate([starts, np.where(inside, np.append(starts, 0)[around], -1)])
    first, stop = np.concatenate([starts, first]), np.concatenate([stops, stop])
    hashes = scramble(within(scramble(shingles), np.add) + (stop - first).astype(np.uint64) + kind)
    bands = np.zeros((len(first), BANDS), dtype=np.uint64)
    for band in range(BANDS if with_bands else 0):
        for row in range(ROWS):
            seed = np.uint64((2 * (band * ROWS + row) + 3) * BASE % (1 << 64) | 1)
            lowest = within((shingles ^ (shingles >> np.uint64(29))) * seed, np.minimum)
            bands[:, band] = bands[:, band] * np.uint64(BASE) + lowest
        bands[:, band] = scramble(bands[:, band] + np.uint64(band) + kind)
    number = np.searchsorted(offsets, begin[first], side="right") - 1
    offset = offsets[number]
    return Paragraphs(number, begin[first] - offset, end[stop - 1] - offset, hashes, bands,
                      np.where(around >= 0, np.append(begin, 0)[around] - offset, -1), whole)


def long_stretches(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches between neighbouring ``edges`` start and stop that have ``LEAST_WORDS`` words or more."""
    long = np.diff(edges) >= LEAST_WORDS
    return edges[:-1][long], edges[1:][long]


def split_texts(batches: Iterator[pa.RecordBatch], with_bands: bool = False) -> Iterator[tuple[pa.RecordBatch, list[bytes], Paragraphs]]:
    """Blocks of rows of bounded size, with their texts' bytes and the paragraphs in them; a null text counts as empty."""
    for batch in blocks(batches, "text", SPLIT_BYTES):
        texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
        yield batch, texts, paragraphs(texts, with_bands)


def band_keys(texts: DataFrame) -> DataFrame:
    """``(key, id)``: the band keys of all paragraphs; ``id`` is a paragraph's hash."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, found in split_texts(batches, with_bands=True):
            hashes, first = np.unique(found.hashes, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.bands[first].ravel().view(np.int64)),
                                              pa.array(np.repeat(hashes, BANDS).view(np.int64))], ["key", "id"])

    return texts.select("text").mapInArrow(keys, "key long, id long")


def occurrences(texts: DataFrame) -> DataFrame:
    """``(id, copy, hash, start, stop, line, whole)`` of every paragraph and passage in ``texts`` (``id``, ``copy``, ``text``), in bytes."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found in split_texts(batches):
            columns = {c: pa.array(batch.column(c).to_numpy()[found.texts], pa.int64()) for c in ("id", "copy")}
            columns |= {"hash": pa.array(found.hashes.view(np.int64)), "start": pa.array(found.starts), "stop": pa.array(found.stops),
                        "line": pa.array(found.lines), "whole": pa.array(found.whole)}
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return texts.mapInArrow(places, "id long, copy long, hash long, start long, stop long, line long, whole boolean")


def paragraph_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(id, text)`` of the paragraphs whose hash is in ``wanted`` (``id``)."""
    bits = texts.sparkSession.sparkContext.broadcast(member_bits(wanted, "id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, letters, found in split_texts(batches):
            # Equal paragraphs fold into one before they are sent on.
            hashes, first = np.unique(found.hashes, return_index=True)
            chosen = may_be_member(hashes.view(np.int64), bits.value)
            places = zip(*(values[first[chosen]].tolist() for values in (found.texts, found.starts, found.stops)), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[chosen].view(np.int64)),
                                              pa.array([letters[n][a:b].decode() for n, a, b in places], pa.string())], ["id", "text"])

    return (texts.select("text").mapInArrow(cut, "id long, text string").join(wanted, "id", "left_semi")
            .groupBy("id").agg(F.min("text").alias("text")))


def seen_before(docs: DataFrame) -> DataFrame:
    """The paragraphs of ``docs`` (``doc_id``, ``text``) that repeat an earlier one, exactly or nearly, and passages in the others.

    Returns ``(doc_id, copy, start, stop, group, first_doc_id)``: places in the bytes of
    the text, the group of similar paragraphs, and the document whose occurrence
    stays, the one with the smallest id. Null and short texts have no paragraphs.
    ``copy`` is a hash of the text: rows with one id and different texts are different
    documents. Equal rows are one document, so that their text stays in each of them.
    """
    texts = (docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("copy"), "text")
             .where("id is not null and text is not null"))
    pairs = stored(pivot_pairs(band_keys(texts)))
    wanted = broadcast_if_small(stored(pairs.select(F.explode(F.array("pivot", "id")).alias("id")).distinct()),
                                MOST_BROADCAST_ROWS)
    groups = stored(components(similar_links(pairs, stored(paragraph_texts(texts, wanted)))).distinct())
    named = broadcast_if_small(groups.select(F.col("id").alias("hash"), "component"), MOST_BROADCAST_ROWS)
    places = written(occurrences(texts), "paragraph-places").rows
    order = Window.partitionBy("group").orderBy("id", "copy", "start")

    def later(found: DataFrame) -> DataFrame:
        return (found.join(named, "hash", "left").withColumn("group", F.coalesce("component", "hash"))
                .withColumn("place", F.dense_rank().over(order)).withColumn("first_doc_id", F.first("id").over(order))
                .where("place > 1").select(F.col("id").alias("doc_id"), "copy", "start", "stop", "group", "first_doc_id").distinct())

    gone = stored(later(places.where("whole")))
    # A passage of a paragraph that goes does not count as its first occurrence, or no copy would stay.
    lines = gone.select(F.col("doc_id").alias("id"), "copy", F.col("start").alias("line")).distinct()
    kept = places.where("not whole").join(broadcast_if_small(lines, MOST_BROADCAST_ROWS), ["id", "copy", "line"], "left_anti")
    return gone.unionByName(later(kept))


def without_seen_paragraphs(docs: DataFrame, length_column: str = "n_chars") -> DataFrame:
    """``docs`` with paragraphs that repeat an earlier one cut out of their texts.

    All rows and columns stay; ``length_column``, if there, is brought up to date.
    """
    spans = "_".join(["spans", *docs.columns])  # no column has this name
    found = (seen_before(docs).groupBy(F.col("doc_id").alias("__of"), F.col("copy").alias("__copy"))
             .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias(spans)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", TEXT_BYTES):
            texts = []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column(spans).to_pylist(), strict=True):
                if gone:
                    letters, at, kept = text.encode(), 0, []
                    for span in gone:
                        kept.append(letters[at:span["start"]])
                        at = span["stop"]
                    text = b"".join([*kept, letters[at:]]).decode().strip()
                texts.append(text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type)).drop_columns([spans])

    same = (docs["doc_id"] == found["__of"]) & (F.xxhash64(docs["text"]) == found["__copy"])
    left = docs.join(found, same, "left").select(*[docs[c] for c in docs.columns], spans).mapInArrow(cut, docs.schema)
    if length_column in docs.columns:
        left = left.withColumn(length_column, F.length("text").cast(docs.schema[length_column].dataType))
    return left


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that was seen before, and the document that keeps it."""
    return seen_before(read(spark, folder, "documents"))
