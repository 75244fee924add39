"""Declared schemas of every warehouse table and of the change envelope.

Schemas are always declared, never inferred. Tables are combined by column
name because column order differs between layers (staging and the
operational store list the same business columns in different orders).
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 4)          # stored rate values
PCT = T.DecimalType(12, 4)          # stored alert change, a fraction (0.05 is 5%)

RATE_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])

RAW_RATES = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("val_id", T.StringType()),
    T.StructField("num_code", T.StringType()),
    T.StructField("char_code", T.StringType()),
    T.StructField("nominal", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", DEC),
    T.StructField("load_ts", T.TimestampType()),
])

RATE_CHANGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])

# Offsets that the replication recorded as applied to staging, both ends included.
APPLIED_RANGES = T.StructType([
    T.StructField("range_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()),
    T.StructField("applied_at", T.TimestampType()),
])

STG_RATES = T.StructType([
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("val_id", T.StringType()),
    T.StructField("num_code", T.StringType()),
    T.StructField("char_code", T.StringType()),
    T.StructField("nominal", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", DEC),
    T.StructField("source_lsn", T.LongType()),
])

ODS_RATES = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("char_code", T.StringType()),
    T.StructField("num_code", T.StringType()),
    T.StructField("val_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nominal", T.IntegerType()),
    T.StructField("value", DEC),
    T.StructField("load_ts", T.TimestampType()),
])

DIM_CURRENCY = T.StructType([
    T.StructField("currency_key", T.LongType()),
    T.StructField("char_code", T.StringType()),
    T.StructField("num_code", T.StringType()),
    T.StructField("val_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nominal", T.IntegerType()),
    T.StructField("effective_from", T.DateType()),
    T.StructField("effective_to", T.DateType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("month_start", T.DateType()),
    T.StructField("year_num", T.IntegerType()),
    T.StructField("month_num", T.IntegerType()),
])

FACT_RATE = T.StructType([
    T.StructField("rate_date_key", T.IntegerType()),
    T.StructField("currency_key", T.LongType()),
    T.StructField("rate_value", DEC),
    T.StructField("load_ts", T.TimestampType()),
])

RATE_ALERTS = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("char_code", T.StringType()),
    T.StructField("change_pct", PCT),
    T.StructField("prev_value", DEC),
    T.StructField("new_value", DEC),
    T.StructField("created_at", T.TimestampType()),
])

TOP_RATES = T.StructType([
    T.StructField("month_start", T.DateType()),
    T.StructField("char_code", T.StringType()),
    T.StructField("avg_rate", DEC),
    T.StructField("rank_in_month", T.IntegerType()),
    T.StructField("refreshed_at", T.TimestampType()),
])

# The payload archive also keeps the fetch time of the archived document, so
# that a fetch landing after a later one for the same date cannot replace it.
PAYLOADS = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("load_ts", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Rejected fetches with their verdict.
FEED_QUARANTINE = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("n_elements", T.IntegerType()),
])

# raw_rates as kept by the streaming ingest: each row also records the
# (fetched_at, doc_id, pos) of the element that wrote it, so documents may
# land in any order and the latest-fetched one still wins.
RAW_RATES_ORDERED = T.StructType(list(RAW_RATES.fields) + [
    T.StructField("w_fetched_at", T.TimestampType()),
    T.StructField("w_doc_id", T.LongType()),
    T.StructField("w_pos", T.IntegerType()),
])

# Landed change records as kept by the streaming landing job, partitioned
# by the landing day so that a redelivered file is matched against the
# few days it covers only.
LANDED_CHANGES = T.StructType(list(RATE_CHANGES.fields) + [
    T.StructField("land_date", T.DateType()),
])

# State of the live monthly ranking: the latest change of each rate key, and the sums made from it.
# Newest images of each batch of changes that staging has not taken in yet.
STAGING_CHANGES = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("char_code", T.StringType()),
    T.StructField("val_id", T.StringType()),
    T.StructField("num_code", T.StringType()),
    T.StructField("nominal", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", DEC),
    T.StructField("lsn", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("batch", T.IntegerType()),
])

LATEST_VALUES = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("char_code", T.StringType()),
    T.StructField("value", DEC),
    T.StructField("lsn", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
])

MONTHLY_SUMS = T.StructType([
    T.StructField("month_start", T.DateType()),
    T.StructField("char_code", T.StringType()),
    T.StructField("n_rates", T.LongType()),
    T.StructField("sum_value", T.DecimalType(38, 4)),
])

FIRST_CHANGES = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("char_code", T.StringType()),
    T.StructField("first_lsn", T.LongType()),
])

LIVE_ALERTS = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("char_code", T.StringType()),
    T.StructField("lsn", T.LongType()),
    T.StructField("change_pct", T.DecimalType(38, 4)),
    T.StructField("prev_value", DEC),
    T.StructField("new_value", DEC),
])

MONTH_EDGES = T.StructType([
    T.StructField("currency_key", T.LongType()),
    T.StructField("first_date_key", T.IntegerType()),
    T.StructField("first_rate", DEC),
    T.StructField("last_date_key", T.IntegerType()),
    T.StructField("last_rate", DEC),
])

TABLES: dict[str, T.StructType] = {
    "rate_docs": RATE_DOCS,
    "raw_rates": RAW_RATES,
    "rate_changes": RATE_CHANGES,
    "applied_ranges": APPLIED_RANGES,
    "stg_rates": STG_RATES,
    "ods_rates": ODS_RATES,
    "dim_currency": DIM_CURRENCY,
    "dim_date": DIM_DATE,
    "fact_rate": FACT_RATE,
    "rate_alerts": RATE_ALERTS,
    "top_rates": TOP_RATES,
    "payloads": PAYLOADS,
    "feed_quarantine": FEED_QUARANTINE,
    "raw_rates_ordered": RAW_RATES_ORDERED,
    "landed_changes": LANDED_CHANGES,
    "latest_values": LATEST_VALUES,
    "monthly_sums": MONTHLY_SUMS,
    "value_versions": LATEST_VALUES,
    "first_changes": FIRST_CHANGES,
    "live_alerts": LIVE_ALERTS,
    "month_edges": MONTH_EDGES,
}

# Primary keys of the keyed tables.
KEYS: dict[str, list[str]] = {
    "rate_docs": ["doc_id"],
    "raw_rates": ["rate_date", "char_code"],
    "stg_rates": ["rate_date", "char_code"],
    "ods_rates": ["rate_date", "char_code"],
    "dim_currency": ["currency_key"],
    "dim_date": ["date_key"],
    "fact_rate": ["rate_date_key", "currency_key"],
    "rate_alerts": ["alert_id"],
    "top_rates": ["month_start", "char_code"],
    "payloads": ["rate_date"],
    "latest_values": ["rate_date", "char_code"],
    "monthly_sums": ["month_start", "char_code"],
}

# Row image carried by a change event. Dates travel as days since
# 1970-01-01, decimals as doubles and timestamps as ISO-8601 text.
CHANGE_ROW = T.StructType([
    T.StructField("rate_date", T.LongType()),
    T.StructField("val_id", T.StringType()),
    T.StructField("num_code", T.StringType()),
    T.StructField("char_code", T.StringType()),
    T.StructField("nominal", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("load_ts", T.StringType()),
])

CHANGE_SOURCE = T.StructType([
    T.StructField("schema", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("lsn", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()),
])

CHANGE_ENVELOPE = T.StructType([
    T.StructField("before", CHANGE_ROW),
    T.StructField("after", CHANGE_ROW),
    T.StructField("source", CHANGE_SOURCE),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

# A landed record may hold the envelope bare or wrapped as
# {"schema": ..., "payload": envelope}; one parse schema covers both.
CHANGE_MESSAGE = T.StructType(
    list(CHANGE_ENVELOPE.fields) + [T.StructField("payload", CHANGE_ENVELOPE)]
)

BUSINESS_COLS = ["val_id", "num_code", "nominal", "name", "value"]
