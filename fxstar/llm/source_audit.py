"""How far the sources of a language differ in their use of words.

Words are counted per group of documents, a group being one source in one
language. Only terms that enough documents of the language hold are kept. A
group gives each of them a smoothed share, and two groups differ by the sum of
the differences of their shares.

A share depends on the count alone, and many terms have the same count. So terms
are numbered in blocks, and for each group and count a bitmap tells which terms
of the block have that count. For two groups, the common bits of two bitmaps give
the number of terms with that pair of counts (a cell), and one multiplication
with the difference of the shares does for all of them. Terms that a group lacks
follow from the block's size. Terms of similar frequency share a block, so
that rare terms have few bitmaps and frequent ones short bitmaps.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxstar.llm.tables import blocks, broadcast_if_small, read, written

LEAST_DOCUMENTS = 30
SMOOTHING, UNIT = 5, 1_000_000_000
MOST_TERMS = 50  # reported per group
BLOCK_TERMS = 1024
BLOCK_SOURCES = 64
MOST_BROADCAST_TERMS = 200_000
TEXT_BYTES = 16 << 20

# Terms are runs of the letters A-Z, lower-cased, and of characters beyond ASCII.
TO_TERMS = bytes(c if c >= 0x80 or chr(c).islower() else 0x20 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, documents)``: how often each group has a term, and in how many documents.

    A group has one row per task and term, and one with a null term, so that groups without any term are listed too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", TEXT_BYTES):
            texts = defaultdict(list)
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
                texts[lang, source].append(text.encode().lower().translate(TO_TERMS).split())
            for (lang, source), found in texts.items():
                often, documents = Counter(), Counter()
                for terms in found:
                    often.update(terms)
                    documents.update(set(terms))
                size = len(often) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), size), pa.repeat(pa.scalar(source, pa.string()), size),
                     pa.array([*often, None], pa.binary()).cast(pa.string()), pa.array([*often.values(), 0], pa.int64()),
                     pa.array([*map(documents.__getitem__, often), len(found)], pa.int64())],
                    ["lang", "source", "term", "n", "documents"])

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return filled.mapInArrow(count, "lang string, source string, term string, n long, documents long")


def numbered_terms(counts: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, term, total, block, place)`` of the terms that ``least_documents`` documents of their language hold.

    A block holds about ``BLOCK_TERMS`` terms whose totals have the same number of binary digits.
    """
    kept = (counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= least_documents).withColumn("level", F.length(F.bin("total"))))
    terms = written(kept, "audit-kept-terms").rows
    sizes = terms.groupBy("lang", "level").agg(F.ceil(F.count("*") / BLOCK_TERMS).alias("shards"))
    dealt = terms.join(sizes, ["lang", "level"]).withColumn(
        "block", F.col("level").cast("long") * (1 << 40) + F.pmod(F.xxhash64("term"), "shards"))
    place = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")) - 1
    return dealt.select("lang", "term", "total", "block", place.alias("place"))


def share(count, total, terms):
    """The smoothed share of a term, in whole units: SQL text from column names."""
    return F.expr(f"1 + (cast({UNIT} as decimal(20,0)) * ({count} + {SMOOTHING})) div ({total} + {SMOOTHING} * {terms})")


def bitmaps(cells: DataFrame) -> DataFrame:
    """Per group and block, the counts that occur and for each the bitmap of its terms (``counts``, ``bits``).

    ``cells`` has a row (``lang``, ``source``, ``block``, ``place``, ``n``) per term that the group holds.
    """
    def build(table: pa.Table) -> pa.Table:
        places = table.column("place").to_numpy()
        counts, level = np.unique(table.column("n").to_numpy(), return_inverse=True)
        bits = np.zeros((len(counts), -(-(int(places.max()) + 1) // 64) * 64), dtype=bool)
        bits[level, places] = True
        return pa.table({**{c: table.column(c).slice(0, 1) for c in ("lang", "source", "block")},
                         "counts": pa.array([counts.tolist()], pa.list_(pa.int64())),
                         "bits": pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())})

    return (cells.groupBy("lang", "source", "block")
            .applyInArrow(build, "lang string, source string, block long, counts array<long>, bits binary"))


def joint_differences(one: tuple[np.ndarray, np.ndarray], others: list[tuple[np.ndarray, np.ndarray]], size: int) -> list[int]:
    """The summed differences of shares between one group and each of ``others`` over a block of ``size`` terms.

    A group is its shares, for count 0 and then for each count that occurs, and the bitmaps of those counts.
    """
    shares, bits = one
    flat = np.concatenate([b for _, b in others])
    cells = np.zeros((len(bits) + 1, len(flat)), dtype=np.int64)
    for level, row in enumerate(bits, start=1):
        cells[level] = np.bitwise_count(flat & row).sum(axis=1)
    own = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    cells[0] = np.bitwise_count(flat).sum(axis=1) - cells.sum(axis=0)
    found, at = [], 0
    for other_shares, other_bits in others:
        joint = np.zeros((len(bits) + 1, len(other_bits) + 1), dtype=np.int64)
        joint[:, 1:] = cells[:, at:at + len(other_bits)]
        joint[1:, 0] = own - joint[1:, 1:].sum(axis=1)
        joint[0, 0] = size - joint.sum()
        found.append(int((joint * np.abs(shares[:, None] - other_shares)).sum()))
        at += len(other_bits)
    return found


def pair_differences(maps: DataFrame, terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: how far each two sources of a language differ, over all terms.

    ``groups`` has each group's ``total`` count and its language's number of ``terms``. Sources meet
    in pairs of chunks of about ``BLOCK_SOURCES``, each block of terms for itself.
    """
    def compare(table: pa.Table) -> pa.Table:
        rows, size = table.to_pylist(), table.column("size")[0].as_py()
        width, sides = -(-size // 64) * 8, ([], [])
        for row in rows:
            scale = row["total"] + SMOOTHING * row["terms"]
            counts = [0, *(row["counts"] or [])]
            wide = np.zeros((len(counts) - 1, width), dtype=np.uint8)
            if len(wide):
                bits = np.frombuffer(row["bits"], dtype=np.uint8).reshape(len(wide), -1)
                wide[:, :bits.shape[1]] = bits
            group = np.array([1 + UNIT * (c + SMOOTHING) // scale for c in counts]), wide.view(np.uint64)
            sides[row["chunk"] == row["two"]].append((row["source"], group))
        inside = rows[0]["one"] == rows[0]["two"]
        left, right = (sides[1], sides[1]) if inside else sides
        found = []
        for name, group in left:
            values = joint_differences(group, [g for _, g in right], size)
            found += [(name, other, value) for (other, _), value in zip(right, values, strict=True) if name != other]
        if not inside:
            found += [(b, a, value) for a, b, value in found]
        return pa.table({"lang": pa.array([rows[0]["lang"]] * len(found), pa.string()),
                         **{c: pa.array([f[n] for f in found], kind) for n, (c, kind) in enumerate(
                             (("source", pa.string()), ("item", pa.string()), ("value", pa.int64())))}})

    sizes = terms.groupBy("lang", "block").agg(F.count("*").alias("size"))
    chunks = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).alias("chunks"))
    placed = groups.join(chunks, "lang").withColumn("chunk", F.pmod(F.xxhash64("source"), "chunks"))
    # Each group takes part in every block of its language, also where it has none of the terms.
    met = (placed.join(sizes, "lang").join(maps, ["lang", "source", "block"], "left")
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
           .withColumn("one", F.least("chunk", "other")).withColumn("two", F.greatest("chunk", "other")))
    sums = (met.select("lang", "source", "block", "total", "terms", "size", "chunk", "one", "two", "counts", "bits")
            .groupBy("lang", "block", "one", "two").applyInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    return pairs.join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))


def ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    """``rows`` with their rank in the group, largest value first, then by item."""
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int")
    found = rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), place.alias("rank"))
    return found.where(F.col("rank") <= most) if most else found


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """How each source of ``docs`` (``text``, ``lang``, ``source``) differs from the others of its language.

    Rows of part ``pair`` name each other source with the summed difference, rows of
    part ``term`` the terms that the source uses more than its language does. Nulls
    count as empty strings. Where a language keeps no term, all differences are 0.
    Without documents the result is empty.
    """
    counts = written(term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")),
                     "audit-counts").rows
    terms = written(numbered_terms(counts, least_documents), "audit-terms").rows
    cells = written(counts.where("term is not null").select("lang", "source", "term", "n")
                    .join(broadcast_if_small(terms, MOST_BROADCAST_TERMS), ["lang", "term"]), "audit-cells").rows
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = written(counts.where("term is null").select("lang", "source").join(languages, "lang", "left")
                     .join(totals, ["lang", "source"], "left").na.fill(0, ["terms", "lang_total", "total"]), "audit-groups").rows
    maps = written(bitmaps(cells.select("lang", "source", "block", "place", "n")), "audit-bitmaps").rows
    pairs = ranked(pair_differences(maps, terms, groups), "pair")
    rises = (cells.select("lang", "source", F.col("term").alias("item"), "n", F.col("total").alias("of_lang"))
             .join(groups, ["lang", "source"])
             .withColumn("value", share("n", "total", "terms") - share("of_lang", "lang_total", "terms")).where("value > 0"))
    return pairs.unionByName(ranked(rises, "term", most_terms))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over all documents."""
    return divergence(read(spark, folder, "documents"))
