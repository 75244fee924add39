"""Compressing vectors to short codes, with codebooks learned by Lloyd's algorithm.

A vector is cut into equal parts. Each part position has a codebook, and the
code of a vector names the nearest entry for each of its parts. A round assigns
all parts and then moves each entry to the mean of its parts.

Most entries soon stop moving. So every part keeps its entry and the exact
distance to it: if that entry stayed where it was, only the entries that moved
can be nearer, and only they are compared. Parts whose own entry moved are
compared with all. All numbers are whole, so the results are those of a full
comparison, whatever the order of the rows.

Each round is one pass that writes the rows with their new codes, and one row of
sums per task. Only codebooks and their sums, of a fixed size, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.llm.tables import broadcast_if_small, read, written
from fxstar.llm.topk import exact_type

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
MOST_BROADCAST_LABELS = 200_000

STATE = "id long, vector array<double>, label string, codes binary, distances array<long>, sums array<long>"


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vectors`` (``id``, ``vector``, ...) with each component as the floor of ``scale`` times it.

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Doubles from 2**52 on are whole already, and need not fit a long.
    scaled = F.transform("vector", lambda x: F.when(F.abs(x * float(scale)) < 2.0 ** 52, F.floor(x * float(scale)).cast("double"))
                         .otherwise(x * float(scale)))
    return vectors.withColumn("vector", F.col("vector").cast("array<double>")).where(
        F.coalesce(finite, F.lit(False))).withColumn("vector", scaled)


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows of ``parts`` to all ``entries``."""
    return (parts ** 2).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries ** 2).sum(axis=1)


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, nearest: np.ndarray) -> int:
    """Bring ``codes`` and their distances ``nearest`` up to date after the ``moved`` entries changed.

    Of equally near entries the first counts. Returns how many distances were computed.
    """
    lost = moved[codes]
    active = np.flatnonzero(moved)
    compared = 0
    if lost.any():
        found = distances(parts[lost], entries)
        codes[lost] = best = found.argmin(axis=1)
        nearest[lost] = found[np.arange(len(found)), best]
        compared += found.size
    stay = np.flatnonzero(~lost)
    if len(active) and len(stay):
        found = distances(parts[stay], entries[active])
        best = found.argmin(axis=1)
        value, entry = found[np.arange(len(found)), best], active[best]
        nearer = (value < nearest[stay]) | (value == nearest[stay]) & (entry < codes[stay])
        codes[stay[nearer]], nearest[stay[nearer]] = entry[nearer], value[nearer]
        compared += found.size
    return compared


def assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """One round over ``rows``: their new codes and distances, and a last row per task with the ``sums`` of each entry.

    ``books`` holds the entries by part, ``moved`` tells which of them changed since the codes were made.
    """
    parts, entries, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, schema = np.zeros((parts, entries, width + 1), dtype=object), None
        for batch in batches:
            count, schema = batch.num_rows, batch.schema
            if not count:
                continue
            flat = batch.column("vector").flatten().to_numpy()
            if len(flat) != count * parts * width:
                raise ValueError(f"every vector must have {parts * width} components")
            largest = max(np.abs(flat).max(initial=1), np.abs(books).max(initial=1))
            kind = exact_type(4.0 * float(largest) ** 2 * width * count)
            to_kind = (lambda x: np.array([int(v) for v in x.ravel()], dtype=object).reshape(x.shape)) \
                if kind is object else (lambda x: x.astype(kind))
            vectors, tables = to_kind(flat.reshape(count, parts, width)), to_kind(books)
            known = batch.column("codes").null_count == 0
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), dtype=np.uint8).reshape(count, parts).astype(np.int64) \
                if known else np.zeros((count, parts), dtype=np.int64)
            nearest = to_kind(batch.column("distances").flatten().to_numpy().reshape(count, parts)) \
                if known else np.zeros((count, parts), dtype=kind)
            for part in range(parts):
                own, code, value = vectors[:, part], codes[:, part].copy(), nearest[:, part].copy()
                reassign(own, tables[part], moved[part] if known else np.ones(entries, dtype=bool), code, value)
                codes[:, part], nearest[:, part] = code, value
                chosen = (code[:, None] == np.arange(entries)).astype(kind)
                sums[part, :, :width] += to_ints(chosen.T @ own)
                sums[part, :, width] += to_ints(chosen.sum(axis=0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), batch.column("label"),
                 pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()),
                 pa.array(to_ints(nearest).tolist(), pa.list_(pa.int64())), pa.nulls(count, pa.list_(pa.int64()))],
                ["id", "vector", "label", "codes", "distances", "sums"])
        if schema is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.float64())), pa.nulls(1, pa.string()), pa.nulls(1, pa.binary()),
                 pa.nulls(1, pa.list_(pa.int64())), pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))],
                ["id", "vector", "label", "codes", "distances", "sums"])

    return rows.mapInArrow(assign, STATE)


def to_ints(values: np.ndarray) -> np.ndarray:
    """The same whole numbers as Python integers, which have no largest value."""
    return values if values.dtype == object else values.astype(np.int64).astype(object)


def first_entries(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids; of rows with equal ids, those with the smaller vector first."""
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0))
    if len(first[0][0]) % parts:
        raise ValueError(f"vectors of {len(first[0][0])} components cannot be cut into {parts} equal parts")
    return np.array([row[0] for row in first]).reshape(len(first), parts, -1).swapaxes(0, 1)


def moved_entries(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after each entry went to the floor of the mean of its parts; unused entries stay."""
    parts, entries, width = books.shape
    rows = (state.where("sums is not null").select(F.posexplode("sums").alias("place", "value"))
            .groupBy("place").agg(F.sum("value").alias("value")).collect())
    sums = np.zeros(parts * entries * (width + 1), dtype=object)
    for place, value in rows:
        sums[place] = int(value)
    sums = sums.reshape(parts, entries, width + 1)
    after = books.copy()
    for part, entry in np.argwhere(sums[:, :, width] > 0):
        after[part, entry] = [value // sums[part, entry, width] for value in sums[part, entry, :width]]
    return after


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``(id, label, codes, distances)`` of ``vectors`` (``id``, ``vector`` of whole numbers, ``label``), and the codebooks.

    ``codes`` has one byte per part, ``distances`` the squared distance of each part
    to its entry. All vectors must have the same length, a multiple of ``parts``.
    Rows may repeat and ids may be null. With fewer vectors than ``entries`` the
    codebooks are that much smaller; without any, the result is empty.
    """
    rows = vectors.select(F.col("id").cast("long").alias("id"), "vector", F.col("label").cast("string").alias("label"),
                          F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("array<long>").alias("distances"))
    books = first_entries(rows, parts, min(entries, 256))
    if not books.size:
        return rows.select("id", "label", "codes", "distances").limit(0), books
    moved, before = np.ones(books.shape[:2], dtype=bool), None
    for turn in range(rounds + 1):
        state = written(assigned(rows, books, moved), "vector-codes")
        if before:
            before.drop()
        rows, before = state.rows.where("sums is null"), state
        after = books if turn == rounds else moved_entries(state.rows, books)
        moved = (after != books).any(axis=2)
        if not moved.any():
            break
        books = after
    return rows.select("id", "label", "codes", "distances"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with the same label.

    The hash covers all codebooks, so that equal hashes mean equal codes.
    """
    vectors = read(spark, folder, "embeddings").selectExpr("vec_id as id", "embedding as vector", "label")
    coded, books = compress(whole_numbers(vectors))
    listed = ",".join(str(int(x)) for x in books.ravel())
    rows = coded.select(F.col("id").alias("vec_id"), "label", F.lower(F.hex("codes")).alias("code"),
                        F.aggregate("distances", F.lit(0).cast("long"), lambda a, x: a + x).alias("error"))
    totals = broadcast_if_small(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")),
                                MOST_BROADCAST_LABELS)
    return (rows.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256")))
