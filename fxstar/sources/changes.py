"""The landed change topic of the raw rates table.

A landed record is ``(topic, kafka_partition, kafka_offset, kafka_ts,
msg_key, msg_value)``; ``msg_value`` is a JSON change envelope with
``before``/``after`` row images, ``source`` (schema, table, lsn, ...), and
``op`` (``r`` snapshot read, ``c``, ``u``, ``d``). An envelope may arrive
bare or wrapped as ``{"schema": ..., "payload": envelope}``. Parsing is a
narrow per-record stage with ``from_json`` against a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fxstar.schemas import CHANGE_MESSAGE, RATE_CHANGES

RAW_TABLE = "raw.daily_rates"
END_MARK = "end of message"
RECORD_KEY = ["kafka_partition", "kafka_offset"]
IMAGE_COLS = ["rate_date", "val_id", "num_code", "char_code", "nominal", "name", "value", "load_ts"]

UNWRAP_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "op", "lsn", "src_table",
                  *IMAGE_COLS]


def distinct_records(changes: DataFrame) -> DataFrame:
    """One row per landed record; whole records landed twice collapse."""
    return changes.dropDuplicates(RECORD_KEY)


def parse_records(changes: DataFrame, distinct: bool = True) -> DataFrame:
    """Every record (each distinct one once) with its parsed envelope and typed image.

    Extra columns: ``parsed`` (a valid envelope), ``has_image`` (the image
    carries its key), ``tombstone`` (null value). ``distinct=False`` skips
    collapsing copies, for callers that pick per key anyway and so need no
    shuffle of whole records.
    """
    # Parsed as a list with an end mark, which is only found in its place if nothing else follows the object.
    listed = F.from_json(F.concat(F.lit("["), F.col("msg_value"), F.lit(f', {{"op": "{END_MARK}"}}]')), ArrayType(CHANGE_MESSAGE),
                         {"mode": "PERMISSIVE"})
    whole = F.transform(F.array(listed), lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, 1)["op"] == END_MARK), F.get(found, 0)))
    msg = F.get(whole, 0)
    recs = changes.withColumn("__m", msg)
    env = F.when(F.col("__m.payload").isNotNull(), F.col("__m.payload")).otherwise(
        F.struct(*[F.col(f"__m.{f}") for f in ["before", "after", "source", "op", "ts_ms"]]))
    recs = recs.withColumn("__e", env)
    op = F.col("__e.op")
    parsed = F.col("msg_value").isNotNull() & F.col("__m").isNotNull() & op.isin("r", "c", "u", "d")
    img = F.when(op == "d", F.col("__e.before")).otherwise(F.col("__e.after"))
    recs = recs.withColumn("__i", img)
    i = F.col("__i")
    src = F.col("__e.source")
    out = recs.select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts",
        F.coalesce(parsed, F.lit(False)).alias("parsed"),
        F.col("msg_value").isNull().alias("tombstone"),
        op.alias("op"),
        src["lsn"].alias("lsn"),
        src["ts_ms"].alias("source_ts_ms"),
        F.concat(src["schema"], F.lit("."), src["table"]).alias("src_table"),
        F.date_from_unix_date(i["rate_date"].try_cast("int")).alias("rate_date"),
        i["val_id"].alias("val_id"),
        i["num_code"].alias("num_code"),
        i["char_code"].alias("char_code"),
        i["nominal"].try_cast("int").alias("nominal"),
        i["name"].alias("name"),
        i["value"].try_cast("decimal(18,4)").alias("value"),
        i["load_ts"].try_cast("timestamp").alias("load_ts"),
        (F.col("__e.after").isNotNull() & F.col("__e.after.rate_date").isNotNull()
         & F.col("__e.after.char_code").isNotNull()).alias("has_image"),
    )
    # Copies collapse after the parse: a later filter on the parsed columns
    # then sits above the aggregate and cannot be pushed under the parse.
    return distinct_records(out) if distinct else out


def cdc_unwrap(changes: DataFrame) -> DataFrame:
    """Typed rows of the records that hold a change envelope."""
    return parse_records(changes).where("parsed").select(*UNWRAP_COLUMNS)


def filter_reason(parsed: DataFrame) -> DataFrame:
    """Adds ``reason``: why a record may not reach staging, or ``passed``."""
    reason = (F.when(F.col("tombstone"), "tombstone")
              .when(~F.col("parsed"), "unparseable")
              .when(~F.coalesce(F.col("src_table") == F.lit(RAW_TABLE), F.lit(False)), "other_table")
              .when(F.col("op") == "d", "delete")
              .when(~F.col("has_image"), "no_image")
              .otherwise("passed"))
    return parsed.withColumn("reason", reason)


def cdc_filter(changes: DataFrame) -> DataFrame:
    return filter_reason(parse_records(changes)).select(*RECORD_KEY, "reason")


def change_candidates(changes: DataFrame, distinct: bool = False) -> DataFrame:
    """Every landed record's typed image with a ``passed`` flag, unfiltered.

    Feeds a per-key pick that orders passed records first; filtering before
    the pick would make Spark evaluate the JSON parse again inside the
    pushed-down predicate. ``distinct`` keeps each record once, for counts.
    """
    return filter_reason(parse_records(changes, distinct=distinct)).withColumn(
        "passed", F.col("reason") == "passed")


def read_kafka_stream(spark, bootstrap_servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The change topic read straight from Kafka, in the landed-record shape.

    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"))


def write_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish ``(topic, msg_key, msg_value)`` records to Kafka, each to its own topic.

    Needs the Kafka connector on the classpath; without a broker, records are
    written as JSON lines instead (see ``fxstar.plans.queries.cdc_publish``).
    """
    (records.select("topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
