"""Removing long byte strings that occurred before, anywhere in the corpus, with suffix arrays.

A string of ``LENGTH`` bytes is dealt to a shard by an anchor within it: the
string of ``ANCHOR`` bytes with the smallest hash. Equal strings have the same
anchor at the same place, so they always meet. Neighbouring strings mostly share
their anchor and travel together as one piece of text.

Pieces whose anchor occurs once are unique and stay where they are. Equal pieces
beyond the second fare like the second. All others go into the suffix array of
their shard, whose common prefixes show every string that occurs earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxstar.llm.pretokens import BASE, BASE_INVERSE, powers, scramble, scrambled
from fxstar.llm.suffixes import common_prefixes, joined, suffix_array
from fxstar.llm.tables import read, stored

LENGTH, ANCHOR = 100, 24
WINDOW = LENGTH - ANCHOR + 1  # anchors to choose from
SHARD_BYTES = 1 << 20

# A piece's place: its start in the document, and how much longer than LENGTH it is.
PLACE_BITS = 8


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def pieces(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, hash and place of the pieces that hold all strings of ``LENGTH`` bytes of ``text``."""
    size = len(text)
    if size < LENGTH:
        return (np.zeros(0, dtype=np.uint64),) * 2 + (np.zeros(0, dtype=np.int64),)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(scrambled(256)[np.frombuffer(text, dtype=np.uint8)] * powers(BASE, size), out=sums[1:])
    inverse = powers(BASE_INVERSE, size)
    grams = (sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:size - ANCHOR + 1]
    # The upper half orders anchors, the lower half makes the first of equal ones win and tells its place.
    ordered = ((grams * np.uint64(BASE)) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_minimum(ordered, WINDOW) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    ends = np.append(starts[1:], len(anchor)) + LENGTH - 1
    hashes = scramble((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return scramble(grams[anchor[starts]]), hashes, (starts << PLACE_BITS) | (ends - starts - LENGTH)


def earlier_strings(texts: list[bytes], order: np.ndarray) -> list[tuple[int, int, int]]:
    """``(piece, from, to)`` for all bytes of strings that also start earlier; ``order`` ranks the pieces."""
    text = joined(texts)
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
    array = suffix_array(text)
    prefixes = common_prefixes(text, array, starts, LENGTH + WINDOW + 1)  # longer than any piece with its end
    piece = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    piece = np.append(piece, len(texts) - 1)
    offset = np.arange(len(text)) - starts[piece]
    whole = offset + LENGTH <= np.array([len(t) for t in texts])[piece]
    groups = np.cumsum(prefixes[array] < LENGTH)
    chosen = whole[array]
    suffixes, groups = array[chosen], groups[chosen]
    when = (order[piece[suffixes]] << PLACE_BITS) + offset[suffixes]
    heads = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    first = np.repeat(np.minimum.reduceat(when, heads), np.diff(np.append(heads, len(groups))))
    repeated = np.zeros(len(text) + 1, dtype=np.int8)
    repeated[suffixes[when > first]] = 1
    steps = np.diff(repeated, prepend=0)
    return [(int(piece[a]), int(offset[a]), int(offset[b - 1]) + LENGTH)
            for a, b in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1), strict=True)]


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``(id, start, stop)`` of bytes in ``texts`` (``id``, ``text``) covered by strings that also start earlier."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pieces(text.encode()) for text in batch.column("text").to_pylist()]
            ids = np.repeat(batch.column("id").to_numpy(zero_copy_only=False), [len(x[0]) for x in found])
            keys, hashes, places = (np.concatenate([x[n] for x in found]) for n in range(3))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(hashes.view(np.int64)),
                                              pa.array(ids, pa.int64()), pa.array(places)], ["key", "piece", "id", "place"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, places, found = [], [], [], []
            for id_, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "wanted")), strict=True):
                text = text.encode()
                for item in wanted:
                    start = item["place"] >> PLACE_BITS
                    found.append(text[start:start + LENGTH + (item["place"] & ((1 << PLACE_BITS) - 1))])
                    keys.append(item["key"])
                    ids.append(id_)
                    places.append(start)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.int64()),
                                              pa.array(places, pa.int64()), pa.array(found, pa.binary())],
                                             ["key", "id", "start", "bytes"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Rows sorted by key in portions of about ``SHARD_BYTES`` that keep each key together."""
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                held.append(part)
                size += (LENGTH + WINDOW // 2) * part.num_rows
                if size >= SHARD_BYTES:
                    table = pa.Table.from_batches(held)
                    keys = table.column("key").to_numpy()
                    edge = int(np.searchsorted(keys == keys[-1], True))
                    if edge:
                        yield table.slice(0, edge)
                        held = table.slice(edge).to_batches()
                        size = (LENGTH + WINDOW // 2) * (len(keys) - edge)
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in shards(batches):
            if not table.num_rows:
                continue
            ids, starts = table.column("id").to_numpy(), table.column("start").to_numpy()
            order = np.empty(len(ids), dtype=np.int64)
            order[np.lexsort((starts, ids))] = np.arange(len(ids))
            found = earlier_strings(table.column("bytes").to_pylist(), order)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(ids[n]) for n, _, _ in found], pa.int64()),
                 pa.array([int(starts[n]) + a for n, a, _ in found], pa.int64()),
                 pa.array([int(starts[n]) + b for n, _, b in found], pa.int64())], ["id", "start", "stop"])

    by_piece = Window.partitionBy("key").orderBy("piece", "id", "place")
    dealt = stored(texts.mapInArrow(cut, "key long, piece long, id long, place long")
                   .withColumn("copy", (F.col("piece") == F.lag("piece").over(by_piece))
                               & (F.col("piece") == F.lag("piece", 2).over(by_piece)))
                   .withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
                   .select("key", "id", "place", F.coalesce("copy", F.lit(False)).alias("copy")))
    wanted = dealt.where("not copy").groupBy("id").agg(F.collect_list(F.struct("key", "place")).alias("wanted"))
    within = (texts.join(wanted, "id").select("id", "text", "wanted")
              .mapInArrow(fetch, "key long, id long, start long, bytes binary")
              .repartition("key").sortWithinPartitions("key")
              .mapInArrow(search, "id long, start long, stop long"))
    start = F.shiftright("place", PLACE_BITS)
    return within.unionByName(dealt.where("copy").select(
        "id", start.alias("start"), (start + LENGTH + F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)).alias("stop")))


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """What is left of each document (``doc_id``, ``text``): ``(doc_id, n_bytes, n_removed, n_spans, kept binary)``.

    Every byte goes that lies in a string of 100 bytes which also starts earlier,
    in a document with a smaller id or further up in the same one. A null text
    counts as empty. Rows with one id and different texts are different documents.
    Equal rows are one document, so that their text stays in each of them. Rows
    without an id are left out.
    """
    # Both joins with the texts are written alike, so that Spark shuffles the texts once.
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text")
                        ).where("id is not null")
    most = texts.groupBy("id").count().agg(F.max("count")).first()[0] or 1
    if most > 1:
        # Room for the different texts of an id, in the order of ids.
        rank = F.dense_rank().over(Window.partitionBy("id").orderBy(F.xxhash64("text"), "text")) - 1
        texts = stored(texts.select((F.col("id") * most + rank).alias("id"), "text"))
    ranges = repeated_ranges(texts.dropDuplicates(["id"]) if most > 1 else texts).groupBy("id").agg(
        F.collect_list(F.struct("start", "stop")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                letters = np.frombuffer(text.encode(), dtype=np.uint8)
                if not ranges:
                    rows.append((len(letters), 0, 0, letters.tobytes()))
                    continue
                steps = np.zeros(len(letters) + 1, dtype=np.int64)
                np.add.at(steps, [r["start"] for r in ranges], 1)
                np.add.at(steps, [min(r["stop"], len(letters)) for r in ranges], -1)
                gone = np.cumsum(steps[:-1]) > 0
                rows.append((len(letters), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)),
                             letters[~gone].tobytes()))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    left = (texts.join(ranges, "id", "left").select("id", "text", "ranges")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
    return left.withColumn("doc_id", F.floor(F.col("doc_id") / most)) if most > 1 else left


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it occurred before, and a digest of the rest."""
    return without_repeated_strings(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
