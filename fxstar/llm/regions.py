"""Exact similarity join of texts in regions around pivots, and the connected components of its links.

The Jaccard distance is a metric. Texts that may be similar share a key (a
rare shingle or a MinHash band). The first text of each key is a pivot, and
its region holds all texts that share a key with it; a text on the boundary of
several regions is copied to each. The distance of every text to its pivots is
computed first. Two texts that are both near the pivot are linked through it and
need no comparison. What is left are texts further away: by the triangle
inequality their partners lie in a window of distances, and those few are joined
exactly within the region.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstar.llm.shingles import SIMILAR_PERCENT, SIZE, distance, shingle_set, similar
from fxstar.llm.tables import ONE_TASK_ROWS, broadcast_if_small, compact, stored

MOST_BROADCAST_ROWS = 200_000  # of one number each


def pivot_pairs(keys: DataFrame, turn: int = 0) -> DataFrame:
    """``(pivot, id)`` for texts that share a key (``key``, ``id``) with a pivot, the first id of that key.

    The smallest id comes first, and in each further ``turn`` another one.
    """
    order = [F.xxhash64("id", F.lit(turn)), "id"] if turn else ["id"]
    first = F.first("id").over(Window.partitionBy("key").orderBy(*order))
    return keys.select(first.alias("pivot"), "id").where("pivot <> id").distinct()


def local_links(ids: list[int], sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets of one region.

    Each set is listed under its rarest shingles, as many as it cannot do
    without when similar to another. Sets already connected are not compared.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    _, number, counts = np.unique(flat, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((number, counts[number], owner))
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    needed = sizes - -(-percent * sizes // 100) + 1
    listed = order[(place < needed[owner]) & (counts[number[order]] > 1)]
    listed = listed[np.lexsort((owner[listed], number[listed]))]
    root = list(range(len(sets)))

    def top(n: int) -> int:
        while root[n] != n:
            root[n] = n = root[root[n]]
        return n

    for group in np.split(owner[listed], np.flatnonzero(np.diff(number[listed])) + 1):
        parts: dict[int, list[int]] = defaultdict(list)
        for n in group.tolist():
            own = top(n)
            for other in [part for part in parts if part != own]:
                if any(similar(sets[n], sets[m], percent) for m in parts[other]):
                    yield ids[parts[other][0]], ids[n]
                    root[own] = other
                    parts[other] += parts.pop(own, [])
                    own = other
            parts[own].append(n)


def distances(pairs: DataFrame, texts: DataFrame, percent: int = SIMILAR_PERCENT, size: int = SIZE) -> DataFrame:
    """The exact Jaccard ``distance`` of each pair (``pivot``, ``id``) of texts, and whether they are similar (``near``)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, held = None, None
        for batch in batches:
            found, near = [], []
            for name, around, text in zip(*(batch.column(c).to_pylist() for c in ("pivot", "pivot_text", "text")), strict=True):
                if name != pivot:
                    pivot, held = name, shingle_set(around, size)
                own = shingle_set(text, size)
                found.append(distance(held, own))
                near.append(similar(held, own, percent))
            yield pa.RecordBatch.from_arrays([batch.column("pivot"), batch.column("id"), pa.array(found, pa.float64()),
                                              pa.array(near, pa.bool_())], ["pivot", "id", "distance", "near"])

    wanted = broadcast_if_small(stored(pairs.select(F.explode(F.array("pivot", "id")).alias("id")).distinct()),
                                MOST_BROADCAST_ROWS)
    held = texts.join(wanted, "id", "left_semi")
    around = held.select(F.col("id").alias("pivot"), F.col("text").alias("pivot_text"))
    return stored(pairs.select("pivot", "id").join(held, "id").join(around, "pivot")
                  .select("pivot", "pivot_text", "id", "text")
                  .mapInArrow(measure, "pivot long, id long, distance double, near boolean"))


def left_over(measured: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Members (``pivot``, ``id``, ``near``, ``members`` of the region) that may be similar to one another but not both to the pivot.

    ``measured`` has each member's distance from its pivot, or a lower bound if
    that proves that the member is further away than twice the radius.
    """
    radius = 1 - percent / 100
    nearest_far = measured.where("not near").groupBy("pivot").agg(F.min("distance").alias("far_from"))
    # A tiny margin keeps rounding from closing the window.
    left = stored(measured.join(nearest_far, "pivot")
                  .where(f"not near or distance > 0 and distance >= far_from - {radius} - 1e-9")
                  .select("pivot", "id", "near"))
    return stored(left.join(left.groupBy("pivot").agg(F.count("*").alias("members")).where("members > 1"), "pivot"))


def as_links(measured: DataFrame) -> DataFrame:
    return measured.where("near").select(F.col("pivot").alias("a"), F.col("id").alias("b"))


def similar_links(pairs: DataFrame, texts: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Links ``(a, b)`` that connect all similar short texts (``id``, ``text``) within the regions of ``pairs``."""
    def join_region(table: pa.Table) -> pa.Table:
        found = list(local_links(table.column("id").to_pylist(), [shingle_set(t) for t in table.column("text").to_pylist()],
                                 percent))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    measured = distances(pairs, texts, percent)
    left = left_over(measured, percent)
    wanted = broadcast_if_small(stored(left.select("id").distinct()), MOST_BROADCAST_ROWS)
    within = (left.join(texts.join(wanted, "id", "left_semi"), "id").groupBy("pivot")
              .applyInArrow(join_region, "a long, b long"))
    return as_links(measured).unionByName(within)


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, component)`` for the ends of all edges (``u``, ``v``) in ``batches``."""
    above: dict[int, int] = {}

    def top(n: int) -> int:
        above.setdefault(n, n)
        while above[n] != n:
            above[n] = n = above[above[n]]
        return n

    for batch in batches:
        for u, v in zip(batch.column("u").to_pylist(), batch.column("v").to_pylist(), strict=True):
            one, two = top(u), top(v)
            above[max(one, two)] = min(one, two)
    yield pa.RecordBatch.from_arrays([pa.array([*above], pa.int64()), pa.array([top(n) for n in [*above]], pa.int64())], ["id", "component"])


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (``a``, ``b``): the smallest id that it reaches.

    Up to ``ONE_TASK_ROWS`` edges are joined in one task. With more, each step hangs the larger neighbours of every id on its smallest one, then
    the smaller ones, until nothing changes; that takes about as many steps as
    the longest chain has binary digits.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    if edges.count() <= ONE_TASK_ROWS:
        return edges.coalesce(1).mapInArrow(joined, "id long, component long")
    before = None
    # Both ends of each edge in one row keep a small graph in the one partition that it is stored in.
    ends = F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")
    while True:
        both = edges.select(ends).select("e.u", "e.v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        edges = compact(small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
                        .union(lowest.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.col("v").alias("component")),
                                          F.struct(F.col("v").alias("id"), F.col("v").alias("component")))).alias("e")
                        ).select("e.id", "e.component").distinct()
