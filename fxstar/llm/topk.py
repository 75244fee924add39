"""Exact search for the vectors with the largest inner products, by the threshold algorithm.

Vectors lie in blocks. In a block every dimension has a list of the rows
sorted by value, read from both ends at once, so that it serves queries of
either sign. Rows are scored in the order in which the lists reach them. What
no list has reached lies between the values read last, which bounds its score;
a query stops as soon as that bound is below its kth best score. The best of
every block then compete for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxstar.llm.tables import read, stored

SCALE = 256
BLOCK_ROWS, QUERY_ROWS = 8192, 1024
FIRST_ROWS = 512  # scored before the first test; doubles with each test


def exact_type(largest: float) -> type:
    """A number type in which sums up to ``largest`` are exact."""
    return np.float64 if largest < 2 ** 53 else object


def reach(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the sorted lists must be read to meet each row, and the lists' values by depth."""
    order = np.argsort(matrix, axis=0, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(len(matrix))[:, None], axis=0)
    depth = np.minimum(ranks, len(matrix) - 1 - ranks).min(axis=1, initial=len(matrix))
    return depth, np.take_along_axis(matrix, order, axis=0)


def best_matches(ids: np.ndarray, matrix: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, int]]:
    """``(query id, id, score)`` of the k best rows for each query, its own row left out, ties to smaller ids."""
    order = np.argsort(ids)
    ids, matrix = ids[order], matrix[order]
    count, dimensions = matrix.shape
    kind = exact_type(float(np.abs(matrix.astype(float)).max(initial=1)) * float(np.abs(queries.astype(float)).max(initial=1))
                      * max(dimensions, 1) * count)
    matrix, queries = matrix.astype(kind), queries.astype(kind)
    depth, values = reach(matrix)
    rows = np.argsort(depth, kind="stable")
    none = -float("inf")
    # One number per score and row: larger scores first, then smaller ids.
    best = np.full((k, len(queries)), none, dtype=kind)
    active, done, size = np.arange(len(queries)), 0, FIRST_ROWS
    while done < count and len(active):
        chosen = rows[done:done + size]
        keys = (matrix[chosen] @ queries[active].T) * count + (count - 1 - chosen)[:, None]
        keys[ids[chosen][:, None] == query_ids[active]] = none
        keys = np.concatenate([best[:, active], keys])
        best[:, active] = np.sort(keys, axis=0)[-k:] if kind is object else np.partition(keys, len(keys) - k, axis=0)[-k:]
        done, size = done + len(chosen), size * 2
        if done < count:
            low, high = values[depth[rows[done]]], values[count - 1 - depth[rows[done]]]
            bound = np.maximum(queries[active] * low, queries[active] * high).sum(axis=1)
            active = active[best[:, active].min(axis=0) < (bound + 1) * count]
    for column, query in enumerate(query_ids.tolist()):
        for key in best[:, column].tolist():
            if key != none:
                score, place = divmod(int(key), count)
                yield query, int(ids[count - 1 - place]), score


def packed_rows(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of ``id`` and ``vector`` in blocks of about ``size``: ``(dimensions, <name>, <name>_rows)``."""
    parts = max(1, -(-rows.count() // size))
    return rows.groupBy("dimensions", F.expr(f"pmod(xxhash64(id), {parts})").alias(name)).agg(
        F.collect_list(F.struct("id", "vector")).alias(f"{name}_rows"))


def top_matches(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
                vector_column: str = "embedding") -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each query: ``(query_id, rank, vec_id, score)``.

    Components count as ``floor(256 * x)``. Vectors that are null or hold a null
    or a number that is not finite take no part, and only vectors of equal length
    are compared. Of rows with the same id one counts. Ties go to the smaller id.
    """
    finite = F.expr("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = stored(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
                  .where("id is not null and vector is not null").where(finite)
                  .withColumn("vector", F.expr(f"transform(vector, x -> floor({SCALE} * double(x)))"))
                  .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
                  .withColumn("dimensions", F.size("vector")))
    held = stored(packed_rows(rows, BLOCK_ROWS, "block"))
    asked = packed_rows(rows.where("asks"), QUERY_ROWS, "query")
    # The stated queries meet all rows, block by block.
    pairs = (held.select("dimensions", "block").join(asked.select("dimensions", "query"), "dimensions")
             .join(asked, ["dimensions", "query"]).join(held, ["dimensions", "block"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [batch.column(c).slice(row, 1).flatten() for c in ("block_rows", "query_rows")]
                arrays = [x for s in sides for x in (
                    s.field("id").to_numpy(zero_copy_only=False),
                    s.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(s), -1))]
                found = list(zip(*best_matches(*arrays, k), strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.select("block_rows", "query_rows").mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth."""
    return top_matches(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
