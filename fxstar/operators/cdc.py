"""Change capture and apply.

Events are applied by log position, not by arrival: for each key the change
with the greatest ``lsn`` wins, and staging stores that position
(``source_lsn``) so a replayed older change can never undo a newer one.
State lives in the table, so applying events needs no streaming state
store, and any split, order or repetition of the events gives the same
table. Deletes are dropped before the pick and never remove a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.operators.keys import assign_keys, max_key
from fxstar.operators.upsert import keyed_upsert, pick_per_key
from fxstar.sources.changes import RAW_TABLE, change_candidates, parse_records

RATE_KEY = ["rate_date", "char_code"]
BUSINESS = ["val_id", "num_code", "nominal", "name", "value"]
LSN_ORDER = ["lsn", "kafka_ts", "kafka_partition", "kafka_offset"]


def latest_images(candidates: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Newest passed image per key, with its ``lsn``.

    ``candidates`` carry a boolean ``passed``; records that did not pass
    order before every passed one, so a key's pick is its newest passed
    change when it has one, and keys with none are dropped after the pick.
    Copies of a record give the same pick, so none need removing first.
    ``extra`` names further columns of the picked change to keep.
    """
    picked = pick_per_key(candidates, RATE_KEY, ["passed", *LSN_ORDER], ["passed", *BUSINESS, "lsn", *extra])
    return picked.where(F.col("passed")).select(
        *RATE_KEY, "val_id", "num_code", "nominal", "name", "value", "lsn", *extra)


def latest_change_per_key(changes: DataFrame) -> DataFrame:
    return latest_images(change_candidates(changes))


def apply_to_staging(stg: DataFrame, latest: DataFrame, run_ts: dt.datetime | None = None,
                     event_ts_col: str | None = None) -> DataFrame:
    """Apply per-key newest images to staging.

    A new key is inserted with ``event_ts`` (``run_ts``, or the column
    ``event_ts_col`` of ``latest``); a known key is updated only when its
    stored ``source_lsn`` is null or older. ``event_ts`` never changes.
    """
    ts = F.col(f"s_{event_ts_col}") if event_ts_col else F.lit(run_ts).cast("timestamp")
    newer = F.col("t_source_lsn").isNull() | (F.col("t_source_lsn") < F.col("s_lsn"))
    return keyed_upsert(
        stg, latest, RATE_KEY,
        update={**{c: c for c in BUSINESS}, "source_lsn": "lsn"},
        insert={"event_ts": ts, "source_lsn": "lsn"},
        condition=newer)


def apply_in_order(stg: DataFrame, images: DataFrame) -> DataFrame:
    """Staging after applying ``images`` one ``batch`` after the other, each with one image per key and its ``kafka_ts``."""
    # A stored position gives way to a greater one only, a missing one to any.
    order = F.struct("lsn", F.when(F.col("lsn").isNull(), F.col("batch")).otherwise(-F.col("batch")))
    picked = images.groupBy(*RATE_KEY).agg(F.max_by(F.struct(*BUSINESS, "lsn"), order).alias("image"),
                                           F.min_by("kafka_ts", "batch").alias("kafka_ts"))
    return apply_to_staging(stg, picked.select(*RATE_KEY, "image.*", "kafka_ts"), event_ts_col="kafka_ts")


def staging_upsert(stg: DataFrame, changes: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return apply_to_staging(stg, latest_change_per_key(changes), run_ts)


def _iso_micros(ts) -> F.Column:
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def cdc_snapshot(raw: DataFrame) -> DataFrame:
    """Every raw row as a snapshot-read event image in the stream's row format."""
    return raw.select(
        F.lit("r").alias("op"),
        F.unix_date("rate_date").alias("rate_date"),
        "val_id", "num_code", "char_code", "nominal", "name",
        F.col("value").cast("double").alias("value"),
        _iso_micros(F.col("load_ts")).alias("load_ts"))


def cdc_publish(raw: DataFrame, prefix: str = "rawsrc", snapshot_lsn: int = 0,
                ts_ms: int = 0) -> DataFrame:
    """Snapshot events as keyed JSON records for the change topic.

    Decimals travel as doubles and dates as days since 1970-01-01; all
    snapshot reads share one log position.
    """
    snap = cdc_snapshot(raw)
    schema_name, table_name = RAW_TABLE.split(".")
    image = F.struct(*[F.col(c) for c in
                       ["rate_date", "val_id", "num_code", "char_code", "nominal", "name", "value", "load_ts"]])
    source = F.struct(F.lit(prefix).alias("name"), F.lit(schema_name).alias("schema"),
                      F.lit(table_name).alias("table"), F.lit(snapshot_lsn).cast("long").alias("lsn"),
                      F.lit(ts_ms).cast("long").alias("ts_ms"), F.lit("true").alias("snapshot"))
    envelope = F.struct(F.lit(None).cast("string").alias("before"),
                        image.alias("after"), source.alias("source"), F.lit("r").alias("op"),
                        F.lit(ts_ms).cast("long").alias("ts_ms"))
    opts = {"ignoreNullFields": "false"}
    return snap.select(
        F.lit(f"{prefix}.{RAW_TABLE}").alias("topic"),
        F.to_json(F.struct("rate_date", "char_code"), opts).alias("msg_key"),
        F.to_json(envelope, opts).alias("msg_value"))


def cdc_capture(old: DataFrame, new: DataFrame) -> DataFrame:
    """Change events between two versions of the raw table, by key.

    ``c`` for keys only in ``new``, ``d`` for keys only in ``old``, ``u``
    for keys whose row differs in any column (nulls equal to nulls). The
    image is the new row, or the old one for ``d``.
    """
    cols = [c for c in new.columns if c not in RATE_KEY]
    o = old.select(*RATE_KEY, *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("__o"))
    n = new.select(*RATE_KEY, *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("__n"))
    j = o.join(n, RATE_KEY, "full_outer")
    in_o, in_n = F.col("__o").isNotNull(), F.col("__n").isNotNull()
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    op = F.when(in_n & ~in_o, "c").when(in_o & ~in_n, "d").when(~same, "u")
    img = {c: F.when(in_n, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in cols}
    return (j.select(*RATE_KEY, op.alias("op"), *img.values())
            .where(F.col("op").isNotNull())
            .select("rate_date", "char_code", "op", "val_id", "num_code", "nominal", "name", "value", "load_ts"))


def load_events(old: DataFrame, loaded: DataFrame, with_before: bool = False) -> DataFrame:
    """The change events of upserting ``loaded`` (one row per key) into the raw table ``old``.

    The same rows as :func:`cdc_capture` gives for the table before and after
    the load: a load deletes nothing, so only the loaded keys can differ. If
    asked for, ``before`` is a struct of the row's other columns before the load.
    """
    cols = [*BUSINESS, "load_ts"]
    typed = loaded.select(*RATE_KEY, *[F.col(c).cast(old.schema[c].dataType).alias(c) for c in cols])
    before = old.select(*RATE_KEY, F.struct(*cols).alias("before"))
    op = F.when(F.col("before").isNull(), "c").when(~F.struct(*cols).eqNullSafe(F.col("before")), "u")
    return (typed.join(before, RATE_KEY, "left").withColumn("op", op).where(F.col("op").isNotNull())
            .select("rate_date", "char_code", "op", "val_id", "num_code", "nominal", "name", "value", "load_ts",
                    *(["before"] if with_before else [])))


def last_position(changes: DataFrame) -> int:
    """The greatest log position among landed change records, 0 if there is none."""
    return max_key(parse_records(changes, distinct=False), "lsn")


def change_records(events: DataFrame, run_ts: dt.datetime, after_lsn: int, prefix: str = "rawsrc") -> DataFrame:
    """Captured ``events`` (with ``before``) as records of the change topic.

    Each gets a log position of its own above ``after_lsn``, the same one whenever
    the same events are published after the same position. ``events`` is read twice.
    """
    schema_name, table_name = RAW_TABLE.split(".")

    def image(of: str) -> F.Column:
        return F.struct(F.unix_date("rate_date").alias("rate_date"), F.col(f"{of}val_id"), F.col(f"{of}num_code"), "char_code",
                        F.col(f"{of}nominal"), F.col(f"{of}name"), F.col(f"{of}value").cast("double").alias("value"),
                        _iso_micros(F.col(f"{of}load_ts")).alias("load_ts"))

    at = F.lit(int(run_ts.timestamp() * 1000)).cast("long").alias("ts_ms")
    source = F.struct(F.lit(prefix).alias("name"), F.lit(schema_name).alias("schema"), F.lit(table_name).alias("table"),
                      "lsn", at, F.lit("false").alias("snapshot"))
    envelope = F.struct(F.when(F.col("before").isNotNull(), image("before.")).alias("before"), image("").alias("after"),
                        source.alias("source"), "op", at)
    opts = {"ignoreNullFields": "false"}
    return assign_keys(events, RATE_KEY, "lsn", start_after=after_lsn).select(
        *RATE_KEY, "op", "lsn", F.lit(f"{prefix}.{RAW_TABLE}").alias("topic"),
        F.to_json(F.struct(F.unix_date("rate_date").alias("rate_date"), "char_code"), opts).alias("msg_key"),
        F.to_json(envelope, opts).alias("msg_value"))


def as_landed(records: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Published ``records`` in the shape in which a topic with one partition lands."""
    return records.select("topic", F.lit(0).alias("kafka_partition"), F.col("lsn").alias("kafka_offset"),
                          F.lit(run_ts).cast("timestamp").alias("kafka_ts"), "msg_key", "msg_value")


def replication_reconcile(raw: DataFrame, stg: DataFrame) -> DataFrame:
    """Keys missing from staging, extra in staging, or different in a business column."""
    r = raw.select(*RATE_KEY, *[F.col(c).alias(f"r_{c}") for c in BUSINESS], F.lit(True).alias("__r"))
    s = stg.select(*RATE_KEY, *[F.col(c).alias(f"s_{c}") for c in BUSINESS], F.lit(True).alias("__s"))
    j = r.join(s, RATE_KEY, "full_outer")
    in_r, in_s = F.col("__r").isNotNull(), F.col("__s").isNotNull()
    same = F.lit(True)
    for c in BUSINESS:
        same = same & F.col(f"r_{c}").eqNullSafe(F.col(f"s_{c}"))
    status = (F.when(in_r & ~in_s, "missing_in_staging").when(in_s & ~in_r, "extra_in_staging")
              .when(~same, "different"))
    return (j.select(*RATE_KEY, status.alias("status"), F.col("r_value").alias("raw_value"),
                     F.col("s_value").alias("stg_value"))
            .where(F.col("status").isNotNull()))
