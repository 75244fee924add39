"""Structured Streaming jobs over landed files: the change topic and the feed.

Each job reads landed files as a stream with a declared schema and applies
every micro-batch with ``foreachBatch`` to a :class:`Warehouse` table. All
state lives in the tables, not in a streaming state store:

* the landing job keeps one row per record key, matched against the
  landing days present in the batch only;
* staging keeps, per rate key, the log position (``source_lsn``) of the
  change it holds, and only a newer change may replace it;
* the streaming ingest keeps, per rate key, the ``(fetched_at, doc_id, pos)``
  of the element that wrote it, and only a later element may replace it.

So a micro-batch replayed after a failure, a record delivered twice, or
batches split and ordered in any way all give the same tables. The
checkpoint records which landed files were processed, so a restart resumes
where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fxstar import schemas
from fxstar.functions.calendar import utc_day
from fxstar.operators import cdc
from fxstar.operators.upsert import keyed_upsert, pick_per_key
from fxstar.plans import jobs
from fxstar.plans.warehouse import MONTH, Warehouse, month_of
from fxstar.sources import feed
from fxstar.sources.changes import change_candidates
from fxstar.storage import hadoop_fs

RATE_KEY = ["rate_date", "char_code"]
LANDED_KEY = ["topic", "kafka_partition", "kafka_offset"]
CAUGHT_UP = {"availableNow": True}


def read_landed(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """The table landing at ``path`` as a stream of rows with a declared schema.

    ``path`` is the folder that part files land in, or a single file; it must
    exist. ``max_files_per_trigger`` bounds a micro-batch.
    """
    fs, place = hadoop_fs(spark, path)
    if not fs.exists(place):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(place).isFile():
        # Streams read folders only: take the one file from its own.
        return reader.option("pathGlobFilter", str(place.getName())).load(str(place.getParent()))
    return reader.load(path)


def as_stream(spark: SparkSession, source: str | DataFrame, schema: StructType,
              max_files_per_trigger: int | None) -> DataFrame:
    """``source`` if it is a stream already (from Kafka, say), else the table landing at that path."""
    if isinstance(source, DataFrame):
        return source
    return read_landed(spark, source, schema, max_files_per_trigger)


def run_until_caught_up(stream: DataFrame, apply: Callable[[DataFrame, int], None],
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Process everything landed so far, batch by batch, then stop.

    The default trigger honours the per-trigger limits, so a large backlog
    still runs as bounded micro-batches. With another one, such as
    ``{"processingTime": "1 minute"}``, the job runs until it is stopped. A
    later call with the same checkpoint resumes after the last committed batch.
    """
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    query = writer.trigger(**(trigger or CAUGHT_UP)).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ---------------------------------------------------------------- change topic landing

def land_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Append the batch's records that the landed table does not hold yet.

    A record is identified by ``(topic, kafka_partition, kafka_offset)``.
    Copies of a record carry the same ``kafka_ts``, so they fall on the
    same landing day, and only the days present in the batch are read back
    from the day-partitioned table.
    """
    records = (batch.dropDuplicates(LANDED_KEY)
               .withColumn("land_date", utc_day(F.col("kafka_ts"))))
    days = [r[0] for r in records.select("land_date").distinct().collect()]
    if not days:
        return
    stored = wh.read("landed_changes").where(F.col("land_date").isin(days))
    fresh = records.join(stored.select(*LANDED_KEY, "land_date"), [*LANDED_KEY, "land_date"], "left_anti")
    wh.append("landed_changes", fresh, partition_by=["land_date"])


def land_changes(spark: SparkSession, source: str | DataFrame, wh: Warehouse, checkpoint: str,
                 max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Land the change topic's records into ``landed_changes``; return the table."""
    stream = as_stream(spark, source, schemas.RATE_CHANGES, max_files_per_trigger)
    run_until_caught_up(stream, lambda batch, _: land_batch(wh, batch), checkpoint, trigger)
    return wh.read("landed_changes").select(*[f.name for f in schemas.RATE_CHANGES.fields])


# ---------------------------------------------------------------- change replication

def replicate_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Apply one micro-batch of landed change records to staging.

    Per key, the passed change with the greatest log position is applied
    when staging holds an older one; a newly inserted key takes the landing
    time of that change as ``event_ts``.
    """
    wh.change_staging(cdc.latest_images(change_candidates(batch), extra=("kafka_ts",)))
    wh.drop_stages()


def replicate_changes(spark: SparkSession, source: str | DataFrame, wh: Warehouse, checkpoint: str,
                      max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Run the change replication until it has caught up; return staging."""
    wh.lay_out_by_month("stg_rates")
    stream = as_stream(spark, source, schemas.RATE_CHANGES, max_files_per_trigger)
    run_until_caught_up(stream, lambda batch, _: replicate_batch(wh, batch), checkpoint, trigger)
    wh.apply_waiting()
    wh.drop_stages()
    return wh.read("stg_rates")


# ---------------------------------------------------------------- feed ingest

WRITE_ORDER = ["fetched_at", "doc_id", "pos"]


def upsert_raw_ordered(raw: DataFrame, rows: DataFrame) -> DataFrame:
    """Write each key's latest element unless the stored row came from a later one.

    ``rows`` holds one element per key with its ``fetched_at``, ``doc_id``
    and ``pos``; the written row is stamped with its ``fetched_at``. Rows
    that predate the ordering columns (null order) are always replaced.
    """
    stored = F.struct(F.col("t_w_fetched_at"), F.col("t_w_doc_id"), F.col("t_w_pos"))
    offered = F.struct(F.col("s_fetched_at"), F.col("s_doc_id"), F.col("s_pos"))
    newer = F.col("t_w_fetched_at").isNull() | (offered > stored)
    written = {c: c for c in jobs.RAW_BUSINESS}
    written.update({"load_ts": "fetched_at", "w_fetched_at": "fetched_at", "w_doc_id": "doc_id",
                    "w_pos": "pos"})
    return keyed_upsert(raw, rows, RATE_KEY, update=written, insert=written, condition=newer)


def ingest_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Judge, archive, quarantine and load one micro-batch of landed fetches."""
    judged = wh.stage("stream_judged", feed.judged_documents(batch))
    if judged.isEmpty():
        wh.drop_stages()
        return
    jobs.quarantine_rejected(wh, judged)
    jobs.archive_payloads(wh, jobs.archive_rows(judged, F.col("fetched_at")), only_newer=True)
    rows = wh.stage("stream_rows", pick_per_key(feed.accepted_rows(judged), RATE_KEY, WRITE_ORDER,
                                                [*jobs.RAW_BUSINESS, *WRITE_ORDER]))
    wh.upsert_months("raw_rates_ordered", rows, upsert_raw_ordered)
    wh.drop_stages()


def start_ordered_raw(wh: Warehouse) -> None:
    """Seed the write-ordered raw table from ``raw_rates``, by month, when it has none yet."""
    if wh.location("raw_rates_ordered") is None:
        seeded = wh.read("raw_rates").select(
            "*", F.lit(None).cast("timestamp").alias("w_fetched_at"),
            F.lit(None).cast("long").alias("w_doc_id"), F.lit(None).cast("int").alias("w_pos"))
        wh.write("raw_rates_ordered", seeded.withColumn(MONTH, month_of("rate_date")), partition_by=[MONTH],
                 sort_within=RATE_KEY)


def feed_stream_ingest(spark: SparkSession, source: str | DataFrame, wh: Warehouse, checkpoint: str,
                       max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Ingest landed fetches until caught up; return raw_rates."""
    start_ordered_raw(wh)
    stream = as_stream(spark, source, schemas.RATE_DOCS, max_files_per_trigger)
    run_until_caught_up(stream, lambda batch, _: ingest_batch(wh, batch), checkpoint, trigger)
    return wh.read("raw_rates_ordered").select(*[f.name for f in schemas.RAW_RATES.fields])
