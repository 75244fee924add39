"""Finding and repairing what the replication to staging lost.

``unapplied_changes`` tells, before a resume, which newest changes staging
lacks and whether resuming brings them. ``staging_repairs`` gives the rows
that bring staging back in line with the raw table; months whose digests
agree in both tables are left out before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.operators.cdc import BUSINESS, RATE_KEY, latest_images
from fxstar.operators.upsert import keyed_upsert

MONTH_DIGEST = ["n", "digest_a", "digest_b"]
OFFSETS_PER_BLOCK = 1000


def month_digests(rates: DataFrame) -> DataFrame:
    """Per month of ``rate_date``: the row count and two sums of row hashes, the same in whatever order the rows are stored."""
    cols = [*RATE_KEY, *BUSINESS]
    # Hashing skips nulls, so which columns are null is hashed as well.
    given = [*[F.col(c) for c in cols], *[F.col(c).isNull() for c in BUSINESS]]
    rows = rates.select(F.trunc("rate_date", "month").alias("month_start"), F.xxhash64(F.lit(1), *given).alias("a"),
                        F.xxhash64(F.lit(2), *given).alias("b"))
    return rows.groupBy("month_start").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("a").cast("decimal(20,0)")).alias("digest_a"),
                                           F.sum(F.col("b").cast("decimal(20,0)")).alias("digest_b"))


def differing_months(left: DataFrame, right: DataFrame) -> DataFrame:
    """The months (``month_start``) in which two rate tables differ in a key or a business column."""
    digest = F.struct(*MONTH_DIGEST)
    a = month_digests(left).select("month_start", digest.alias("a"))
    b = month_digests(right).select("month_start", digest.alias("b"))
    return a.join(b, "month_start", "full_outer").where(~F.col("a").eqNullSafe(F.col("b"))).select("month_start")


def staging_repairs(raw: DataFrame, stg: DataFrame, read_lsn: int | None) -> DataFrame:
    """Raw rows that staging lacks or holds with other values, with the log position ``read_lsn`` at which they were read.

    A staging row from a later position than that is newer and needs no repair.
    """
    business = F.struct(*BUSINESS)
    have = stg.select(*RATE_KEY, business.alias("have"), "source_lsn")
    rows = raw.select(*RATE_KEY, *BUSINESS, business.alias("want")).join(have, RATE_KEY, "left")
    position = F.lit(read_lsn).cast("long")
    newer = F.coalesce(F.col("source_lsn") > position, F.lit(False))
    return (rows.where(F.col("have").isNull() | ~F.col("have").eqNullSafe(F.col("want")) & ~newer)
            .select(*RATE_KEY, *BUSINESS, position.alias("lsn")))


def repair_staging(stg: DataFrame, repairs: DataFrame, run_ts) -> DataFrame:
    """Staging with ``repairs`` written: new keys get ``run_ts`` as their event time, known keys keep theirs."""
    return keyed_upsert(stg, repairs, RATE_KEY, update={**{c: c for c in BUSINESS}, "source_lsn": "lsn"},
                        insert={"event_ts": F.lit(run_ts).cast("timestamp"), "source_lsn": "lsn"})


def covered_records(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ``records`` whose offset lies in a range recorded as applied.

    Records and ranges meet by blocks of offsets, so that no task holds a whole
    partition of the topic and no record is compared with far ranges.
    """
    place = ["topic", "kafka_partition"]
    blocks = ranges.select(*place, "first_offset", "last_offset", F.explode(F.sequence(
        F.expr(f"first_offset div {OFFSETS_PER_BLOCK}"), F.expr(f"last_offset div {OFFSETS_PER_BLOCK}"))).alias("block"))
    r, b = records.withColumn("block", F.expr(f"kafka_offset div {OFFSETS_PER_BLOCK}")).alias("r"), blocks.alias("b")
    meets = [F.col(f"r.{c}") == F.col(f"b.{c}") for c in [*place, "block"]]
    inside = F.col("r.kafka_offset").between(F.col("b.first_offset"), F.col("b.last_offset"))
    return r.join(b, [*meets, inside], "left_semi").drop("block")


def unapplied_changes(candidates: DataFrame, ranges: DataFrame, stg: DataFrame) -> DataFrame:
    """Each key whose newest passed change staging lacks, and what resuming from the recorded offsets would do.

    ``not_stored``: the change was recorded as applied, so its write was lost.
    ``pending``: a copy of it lies after its partition's position, so resuming
    applies it. ``skipped``: resuming never comes to it. ``candidates`` is read
    twice and should be stored.
    """
    business = F.struct(*BUSINESS)
    have = stg.select(*RATE_KEY, business.alias("have"), "source_lsn")
    newer = F.coalesce(F.col("source_lsn") > F.col("lsn"), F.lit(False))
    lacking = (latest_images(candidates).select(*RATE_KEY, "lsn", business.alias("want")).join(have, RATE_KEY, "left")
               .where(F.col("have").isNull() | ~F.col("have").eqNullSafe(F.col("want")) & ~newer).select(*RATE_KEY, "lsn"))

    # Redelivered copies of a change count like its first record.
    c, k = candidates.where("passed").alias("c"), lacking.alias("k")
    same_change = [F.col("c.rate_date") == F.col("k.rate_date"), F.col("c.char_code") == F.col("k.char_code"),
                   F.col("c.lsn").eqNullSafe(F.col("k.lsn"))]
    records = c.join(k, same_change, "left_semi").select(*RATE_KEY, "lsn", "topic", "kafka_partition", "kafka_offset")
    positions = ranges.groupBy("topic", "kafka_partition").agg(F.max("last_offset").alias("position"))
    ahead = F.col("position").isNull() | (F.col("kafka_offset") > F.col("position"))
    seen = records.join(positions, ["topic", "kafka_partition"], "left").select(
        *RATE_KEY, "lsn", ahead.alias("ahead"), F.lit(False).alias("covered"))
    applied = covered_records(records, ranges).select(*RATE_KEY, "lsn", F.lit(False).alias("ahead"), F.lit(True).alias("covered"))
    status = F.when(F.bool_or("covered"), "not_stored").when(F.bool_or("ahead"), "pending").otherwise("skipped")
    return (seen.unionByName(applied).groupBy(*RATE_KEY, "lsn").agg(status.alias("status"))
            .select("rate_date", "char_code", "status", "lsn"))
