"""Groups of similar texts, given keys under which all similar texts meet.

Comparing all texts of a key with one another would take time with the square of
a group's size. But only the groups matter, and a pair whose texts are connected
already adds nothing. So each turn compares the texts of a key with one of them,
its pivot, and then drops every key whose texts are all in one group. A large
group of copies is gone after a turn or two. What is left when a turn no longer
drops much are texts that share a key without being similar. Few of them are told
apart by sketches, and only what the sketches leave open is compared. Where many
share a key, they get new ones that leave out what is common among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstar.llm.prefixes import TEXT_BYTES, common_shingles, frequent_shingles, prefix_keys
from fxstar.llm.regions import MOST_BROADCAST_ROWS, as_links, components, distances
from fxstar.llm.shingles import shingle_set
from fxstar.llm.sketches import least_distance, least_distances, sketch_bytes, sketch_counts
from fxstar.llm.tables import blocks, broadcast_if_small, compact, stored, written

MOST_MEMBERS = 1000  # of a key, in one block of texts to be told apart
LEAST_PROGRESS = 2 / 3  # a turn goes on if it leaves at most this share of the rows


class Corpus(NamedTuple):
    """Texts (``id``, ``text``), their sketches (``id``, ``sketch``, ...), and when two of them are similar."""

    texts: DataFrame
    sketched: DataFrame
    percent: int
    size: int

    @property
    def radius(self) -> float:
        return 1 - self.percent / 100


def stacked(sketches: pa.Array) -> np.ndarray:
    return np.stack([sketch_counts(x) for x in sketches.to_pylist()])


def ids_of(pairs: DataFrame) -> DataFrame:
    return broadcast_if_small(stored(pairs.select(F.explode(F.array("pivot", "id")).alias("id")).distinct()), MOST_BROADCAST_ROWS)


def possible(pairs: DataFrame, sketched: DataFrame, radius: float) -> DataFrame:
    """The ``pairs`` (``pivot``, ``id``) that the sketches (``id``, ``sketch``) do not prove to be further apart than ``radius``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("pivot_sketch").to_pylist(), batch.column("sketch").to_pylist(), strict=True)
            yield batch.select(["pivot", "id"]).filter(pa.array([least_distance(a, b) <= radius + 1e-9 for a, b in both], pa.bool_()))

    own = stored(sketched.select("id", "sketch"))
    return (pairs.join(own, "id").join(own.select(F.col("id").alias("pivot"), F.col("sketch").alias("pivot_sketch")), "pivot")
            .select("pivot", "id", "sketch", "pivot_sketch").mapInArrow(check, "pivot long, id long"))


def finer_sketches(texts: DataFrame, size: int) -> DataFrame:
    """``(id, sketch)`` of ``texts`` (``id``, ``text``), larger for long ones but still much smaller than the text."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", TEXT_BYTES):
            found = [sketch_bytes(shingle_set(text, size), finer=True) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "sketch"])

    return texts.select("id", "text").mapInArrow(sketch, "id long, sketch binary")


def similar_pairs(pairs: DataFrame, corpus: Corpus) -> DataFrame:
    """The links (``a``, ``b``) among ``pairs`` (``pivot``, ``id``): those whose whole texts are similar."""
    pairs = compact(pairs)
    return confirmed(possible(pairs, corpus.sketched.join(ids_of(pairs), "id", "left_semi"), corpus.radius), corpus)


def confirmed(pairs: DataFrame, corpus: Corpus) -> DataFrame:
    """The links (``a``, ``b``) among ``pairs`` that the sketches have left open."""
    return as_links(distances(compact(pairs), corpus.texts, corpus.percent, corpus.size))


def merged(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """``groups`` (``id``, ``component``) after also joining the ends of ``links`` (``a``, ``b``)."""
    if groups is None:
        return compact(components(links))
    of = groups.select(F.col("id").alias("of"), "component")
    ends = (links.join(of, F.col("a") == F.col("of"), "left").select(F.coalesce("component", "a").alias("a"), "b")
            .join(of, F.col("b") == F.col("of"), "left").select("a", F.coalesce("component", "b").alias("b")))
    found = compact(components(ends)).select(F.col("id").alias("old"), F.col("component").alias("new"))
    # Ends that had no group are called by their own id in ``found``.
    alone = found.join(groups, F.col("old") == F.col("id"), "left_anti").select(F.col("old").alias("id"), F.col("new").alias("component"))
    return compact(groups.join(found, F.col("component") == F.col("old"), "left")
                  .select("id", F.coalesce("new", "component").alias("component")).unionByName(alone))


def still_open(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``keys`` (``key``, ``id``, ``leads``) whose texts are in several components, with the ``component`` of each text.

    An id without a group is its own component. Where no text leads, none are similar.
    """
    held = groups.select(F.col("id").alias("of"), "component")
    named = (keys.join(broadcast_if_small(held, MOST_BROADCAST_ROWS), F.col("id") == F.col("of"), "left")
             .select("key", "id", "leads", "component"))
    # Most keys have one text. A window finds them in the one shuffle that also brings the others together. There the component
    # of an id without a group is still null, which takes no room.
    whole = Window.partitionBy("key")
    several = named.select("*", F.min("component").over(whole).alias("lowest"), F.max("component").over(whole).alias("highest"),
                           F.min("id").over(whole).alias("first"), F.max("id").over(whole).alias("last"),
                           F.count("component").over(whole).alias("grouped"), F.count("*").over(whole).alias("members"),
                           F.max("leads").over(whole).alias("led"))
    parted = several.where("led and (lowest < highest or grouped = 0 and first < last or grouped > 0 and grouped < members)")
    return compact(parted.select("key", "id", "leads", F.coalesce("component", "id").alias("component")))


def around_pivots(rows: DataFrame, turn: int) -> DataFrame:
    """``(pivot, id)``: a pivot for each key of ``rows``, with all texts of the key that are in other components.

    In turn 0 the pivot is the smallest id, so that keys of one group mostly agree on it; later it is any other.
    """
    order = F.xxhash64("id", F.lit(turn)) if turn else F.col("id")
    pivots = rows.groupBy("key").agg(F.min_by(F.struct("id", "component"), F.struct(order, "id")).alias("pivot"))
    return (rows.join(pivots, "key").where("component <> pivot.component")
            .select(F.col("pivot.id").alias("pivot"), "id").distinct())


def whole_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups with the number of each row's group, from batches in which rows equal in ``by`` follow one another."""
    held: list[pa.RecordBatch] = []

    def numbered() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        columns = [table.column(c).to_numpy() for c in by]
        return table, np.concatenate([[0], np.cumsum(np.any([c[1:] != c[:-1] for c in columns], axis=0))])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            table, group = numbered()
            last = int(np.searchsorted(group, group[-1]))
            if last:
                yield table.slice(0, last), group[:last]
            held = table.slice(last).to_batches()
    if held:
        yield numbered()


def near_in_groups(group: np.ndarray, linked: np.ndarray, leads: np.ndarray, counts: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The places of two rows each that share a ``group`` but not a component, one of which leads, and whose sketches may be similar."""
    sizes = counts.sum(axis=1)
    order = np.lexsort((sizes, group))
    group, linked, leads, counts, sizes = (x[order] for x in (group, linked, leads, counts, sizes))
    # Similar sets differ little in size: in the order of sizes a row's partners follow it without a gap.
    most, first, found = sizes / (1 - radius) + 1e-6, np.arange(len(group)), [np.zeros((2, 0), dtype=np.int64)]
    for step in count(1):
        first = first[first + step < len(group)]
        first = first[(group[first] == group[first + step]) & (sizes[first + step] <= most[first])]
        if not len(first):
            break
        one = first[(linked[first] != linked[first + step]) & (leads[first] | leads[first + step])]
        one = one[least_distances(counts[one], counts[one + step]) <= radius + 1e-9]
        found.append(np.stack([order[one], order[one + step]]))
    one, two = np.concatenate(found, axis=1)
    return one, two


def apart(rows: DataFrame, corpus: Corpus) -> DataFrame:
    """Pairs (``pivot``, ``id``) of one key but different components that the sketches do not tell apart, one of which leads.

    A key with more than ``MOST_MEMBERS`` texts is dealt to blocks, and every two blocks meet in a task.
    """
    radius, met_by = corpus.radius, ["key", "one", "two"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, met_by):
            ids, linked, leads = (table.column(c).to_numpy() for c in ("id", "component", "leads"))
            one, two = near_in_groups(group, linked, leads, stacked(table.column("sketch")), radius)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[one], ids[two])), pa.array(np.maximum(ids[one], ids[two]))],
                                             ["pivot", "id"])

    sized = members_of(rows).withColumn("blocks", F.ceil(F.col("members") / MOST_MEMBERS)).select("key", "blocks")
    met = (rows.join(sized, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("key", "id", "leads", "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")))
    return (met.join(corpus.sketched.select("id", "sketch"), "id").repartition(*met_by).sortWithinPartitions(*met_by)
            .mapInArrow(compare, "pivot long, id long").where("pivot < id").distinct())


def links_apart(rows: DataFrame, corpus: Corpus) -> DataFrame:
    """The links (``a``, ``b``) between texts of one key but different components.

    Most pairs that small sketches leave open are long texts that are not similar. Finer ones sort them out before whole texts are moved.
    """
    pairs = compact(apart(rows, corpus))
    finer = finer_sketches(corpus.texts.join(ids_of(pairs), "id", "left_semi"), corpus.size)
    return confirmed(possible(pairs, finer, corpus.radius).distinct(), corpus)


def members_of(rows: DataFrame) -> DataFrame:
    """``(key, members)``: how many texts each key has. Of keys with the same texts, as a shared passage has many, one is enough."""
    sizes = rows.groupBy("key").agg(F.count("*").alias("members"), F.sum(F.xxhash64("id", "leads").cast("decimal(38,0)")).alias("of"))
    return sizes.groupBy("members", "of").agg(F.min("key").alias("key")).select("key", "members")


def linked_once(rows: DataFrame, turn: int, corpus: Corpus, groups: DataFrame) -> DataFrame:
    """``groups`` after comparing the texts of each key in ``rows`` with one of them."""
    return merged(groups, similar_pairs(around_pivots(rows, turn), corpus))


def linked_groups(keys: DataFrame, corpus: Corpus, groups: DataFrame, least: int | None = None) -> DataFrame:
    """``groups`` (``id``, ``component``) after joining all similar texts that share one of the ``keys`` (``key``, ``id``, ``leads``).

    A component is called by its smallest id. Texts similar to no other have no row.
    ``least`` is how many rows were left when the keys were last made anew.
    """
    before = None
    for turn in count():
        rows = still_open(keys, groups)
        size = rows.count()
        if not size:
            return groups
        if before and size > LEAST_PROGRESS * before:
            break
        groups = linked_once(rows, turn, corpus, groups)
        keys, before = rows.drop("component"), size
    chosen = stored(members_of(rows))
    few = rows.join(chosen.where(f"members <= {MOST_MEMBERS}").select("key"), "key", "left_semi")
    many = stored(rows.join(chosen.where(f"members > {MOST_MEMBERS}").select("key"), "key", "left_semi"))
    left = many.count()
    if not left or least and left > LEAST_PROGRESS * least:
        return merged(groups, links_apart(rows, corpus))
    # What so many unlike texts share is common among them, and goes last when they get keys anew.
    groups = merged(groups, links_apart(few, corpus))
    own = corpus.texts.join(broadcast_if_small(stored(many.select("id").distinct()), MOST_BROADCAST_ROWS), "id", "left_semi")
    fresh = prefix_keys(own, common_shingles(stored(frequent_shingles(own, corpus.size))), corpus.percent, corpus.size)
    anew = written(fresh.drop("early"), "prefix-keys")
    groups = linked_groups(anew.rows, corpus, groups, left)
    anew.drop()
    return groups
